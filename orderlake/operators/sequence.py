"""Ordered running totals per group that stay balanced when one group is huge.

A ranking or running window over ``partitionBy(group)`` puts a whole group
into one task.  When one restaurant holds a third of the rows that task
holds a third of the data.  ``running_totals`` instead splits each group
into buckets that follow the ordering (an hour of event time, say):

1. inside every (group, bucket) a window gives the local row number and
   local running sums; a bucket is bounded by time, not by data volume;
2. a per-(group, bucket) aggregate is small, and a running sum over it
   (one row per bucket) gives each bucket's offset within its group;
3. adding the offsets gives the group-wide row index and running sums.

With those, a trailing frame of ``n`` rows is a difference of two running
sums, found by an equi-join on (group, index - n - 1), which spreads over
all tasks however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.session import materialize


def _default_for(data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_seconds(F.lit(0)).cast(data_type)
    if isinstance(data_type, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, T.BinaryType):
        return F.lit(b"")
    return F.lit(0).cast(data_type)


def with_key_columns(df: DataFrame, cols: list[str], tag: str) -> tuple[DataFrame, list[str]]:
    """Add a non-NULL stand-in and a NULL flag for each of ``cols``.

    Plain equality on the pairs is NULL-safe equality on the originals, so
    NULL stays one group and joins on the pairs keep their hash partitioning.
    """
    names: list[str] = []
    out = df
    for i, c in enumerate(cols):
        k, n = f"_{tag}k{i}", f"_{tag}n{i}"
        out = out.withColumn(k, F.coalesce(F.col(c), _default_for(df.schema[c].dataType)))
        out = out.withColumn(n, F.col(c).isNull())
        names += [k, n]
    return out, names


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    bucket: Column,
    measures: dict[str, Column],
    tag: str = "rt",
) -> tuple[DataFrame, list[str]]:
    """Row index ``_seq`` (1-based) and inclusive running sums ``_cum_<m>``.

    ``order_cols`` must order rows within a group completely (ties make the
    index arbitrary among the tied rows) and ``bucket`` must not decrease
    along that order.  Each row also gets ``_m_<m>``, its own measure.
    Returns the frame and the names of the group key columns it added.
    """
    withb = df.withColumn("_bkt", bucket)
    withb, gkeys = with_key_columns(withb, group_cols, tag)
    withb, bkeys = with_key_columns(withb, ["_bkt"], f"{tag}b")
    for name, m in measures.items():
        withb = withb.withColumn(f"_m_{name}", m.cast("long"))

    local = Window.partitionBy(*gkeys, *bkeys).orderBy(*order_cols)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    withb = withb.withColumn("_lseq", F.row_number().over(local))
    for name in measures:
        withb = withb.withColumn(f"_lcum_{name}", F.sum(f"_m_{name}").over(upto))

    totals = withb.groupBy(*gkeys, *bkeys).agg(
        F.count(F.lit(1)).alias("_bn"),
        *[F.sum(f"_m_{name}").alias(f"_bs_{name}") for name in measures],
    )
    bucket_null, bucket_key = bkeys[1], bkeys[0]
    before = (
        Window.partitionBy(*gkeys)
        .orderBy(F.col(bucket_null).desc(), F.col(bucket_key).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *gkeys,
        *bkeys,
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
        *[
            F.coalesce(F.sum(f"_bs_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
            for name in measures
        ],
    )
    out = withb.join(offsets, on=gkeys + bkeys, how="inner")
    out = out.withColumn("_seq", F.col("_off_n") + F.col("_lseq"))
    for name in measures:
        out = out.withColumn(f"_cum_{name}", F.col(f"_off_{name}") + F.col(f"_lcum_{name}"))
    drop = ["_bkt", "_lseq", "_off_n", *bkeys]
    drop += [f"_lcum_{n}" for n in measures] + [f"_off_{n}" for n in measures]
    return out.drop(*drop), gkeys


def next_in_group(
    df: DataFrame,
    group_cols: list[str],
    ts: str,
    bucket: Column,
    out_col: str,
    tag: str = "nx",
) -> DataFrame:
    """The next greater ``ts`` of the same group, NULL for the last row.

    Equal to ``lead(ts)`` over ``partitionBy(group).orderBy(ts)`` when
    ``ts`` is unique within a group.  Inside each (group, bucket) a window
    gives the next time; a bucket's last row takes the first time of the
    group's next non-empty bucket from a per-bucket table (one row per
    bucket), so no task sorts a whole group.
    """
    withb = df.withColumn("_bkt", bucket)
    withb, gkeys = with_key_columns(withb, group_cols, tag)
    withb, bkeys = with_key_columns(withb, ["_bkt"], f"{tag}b")
    local = Window.partitionBy(*gkeys, *bkeys).orderBy(ts)
    withb = withb.withColumn("_next_local", F.lead(ts).over(local))
    bucket_null, bucket_key = bkeys[1], bkeys[0]
    per_group = Window.partitionBy(*gkeys).orderBy(F.col(bucket_null).desc(), F.col(bucket_key).asc())
    firsts = withb.groupBy(*gkeys, *bkeys).agg(F.min(ts).alias("_first"))
    following = firsts.select(*gkeys, *bkeys, F.lead("_first").over(per_group).alias("_next_bucket"))
    out = withb.join(following, on=gkeys + bkeys, how="inner")
    return out.withColumn(out_col, F.coalesce("_next_local", "_next_bucket")).select(*df.columns, out_col)


def trailing_mean(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    bucket: Column,
    value: Column,
    rows: int,
    out_col: str,
) -> DataFrame:
    """Mean of an integer ``value`` over the ``rows`` rows just before each row.

    The row itself is excluded.  A NULL value takes a slot but is not
    averaged; with nothing averaged the result is NULL.  The same as
    ``avg(value).over(partitionBy(group).orderBy(order).rowsBetween(-rows, -1))``
    but balanced across tasks for very large groups.
    """
    seq, gkeys = running_totals(
        df,
        group_cols,
        order_cols,
        bucket,
        {"s": F.coalesce(value, F.lit(0)), "c": value.isNotNull().cast("long")},
        tag="tm",
    )
    seq = materialize(seq)
    back = seq.select(
        *gkeys,
        (F.col("_seq") + rows + 1).alias("_seq"),
        F.col("_cum_s").alias("_back_s"),
        F.col("_cum_c").alias("_back_c"),
    )
    joined = seq.join(back, on=gkeys + ["_seq"], how="left")
    total = F.col("_cum_s") - F.col("_m_s") - F.coalesce(F.col("_back_s"), F.lit(0))
    count = F.col("_cum_c") - F.col("_m_c") - F.coalesce(F.col("_back_c"), F.lit(0))
    result = joined.withColumn(out_col, F.when(count > 0, total / count))
    return result.select(*df.columns, out_col)
