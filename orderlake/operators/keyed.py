"""Keyed tables: latest row per key, upserts and high-water-mark loads.

``latest_per_key`` is a grouped ``max`` over a struct whose leading fields
are the ordering columns.  Unlike a ranking window it aggregates partially
on the map side, so a key holding a large share of the rows (a placeholder
order id, say) is reduced in every task before the shuffle instead of being
sorted in one task.  The remaining columns follow in the struct, which makes
the choice deterministic even when the ordering columns tie.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH_1900 = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key (NULL is a key value): the greatest by ``order_cols``.

    Ties on ``order_cols`` are broken by the remaining columns in order, so
    the result does not depend on how the input is partitioned.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    top = df.groupBy(*keys).agg(F.max(F.struct(*order_cols, *rest)).alias("_top"))
    return top.select(*keys, *[F.col("_top")[c].alias(c) for c in order_cols + rest]).select(
        *df.columns
    )


def _null_safe_match(left_cols: list[Column], right_cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [lc.eqNullSafe(rc) for lc, rc in zip(left_cols, right_cols)])


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key occurs in ``source``; insert the rest.

    Keys match NULL-safely and exactly otherwise.  Target rows with other
    keys stay as they are, repeats included; nothing else is deleted.  The
    source keys side is usually small and adaptive execution broadcasts it.
    """
    source_keys = source.select(*[F.col(k).alias(f"_src_{k}") for k in keys]).distinct()
    kept = target.join(
        source_keys,
        _null_safe_match([target[k] for k in keys], [source_keys[f"_src_{k}"] for k in keys]),
        "left_anti",
    )
    return kept.unionByName(source.select(*target.columns))


def high_water_mark(df: DataFrame, ts: str, default: dt.datetime = EPOCH_1900) -> Column:
    """The greatest ``ts`` of ``df`` (``default`` when empty) as a scalar subquery."""
    return df.agg(F.coalesce(F.max(ts), F.lit(default).cast("timestamp"))).scalar()


def rows_after_mark(source: DataFrame, target: DataFrame, ts: str, default: dt.datetime = EPOCH_1900) -> DataFrame:
    """Source rows strictly later than the target's high-water mark."""
    return source.filter(F.col(ts) > high_water_mark(target, ts, default))


def incremental_merge(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    ts: str,
    default: dt.datetime = EPOCH_1900,
) -> DataFrame:
    """Load source rows past the target's mark and upsert them by ``keys``."""
    return upsert(target, rows_after_mark(source, target, ts, default), keys)


def merge_keep_latest(
    target: DataFrame, source: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Upsert where a key keeps whichever row is greater by ``order_cols``, at a tie the source's.

    Used by loads that re-read a lookback period: a re-read older row never
    replaces a newer one already in the target, but a revised row does.
    """
    both = target.withColumn("_loaded", F.lit(0)).unionByName(source.select(*target.columns).withColumn("_loaded", F.lit(1)))
    return latest_per_key(both, keys, [*order_cols, "_loaded"]).drop("_loaded")
