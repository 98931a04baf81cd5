"""Lookups and interval joins that keep NULL keys and hot keys balanced.

In a left join every left row with a NULL key is shuffled to the same
reducer although it can never match.  Order events with no driver yet are
about a third of all rows, so lookups give such rows a spread column that
sends them to many reducers; a NULL key still never equals anything.  Hot
non-NULL keys meet a single right row each, which adaptive execution splits
(skew join) or avoids (broadcast of a right side it measured as small).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.timeparse import bucket_start

NULL_SPREAD = 512


def _stand_in(df: DataFrame, key: str, spread: int) -> Column:
    """``key``, or for a NULL key a row-hash value of the key's type.

    The stand-in only spreads NULL-key rows over reducers; a separate NULL
    test in the join condition keeps such rows from matching anything.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    data_type = df.schema[key].dataType
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        filler = F.timestamp_micros(salt).cast(data_type)
    else:
        filler = salt.cast(data_type)
    return F.coalesce(F.col(key), filler)


def lookup(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    value_cols: list[str],
    spread: int = NULL_SPREAD,
) -> DataFrame:
    """Left join ``right``'s ``value_cols`` on ``keys``; NULL keys never match.

    One output row per left row when ``right`` is unique on ``keys``;
    several right rows for a key give several output rows.  Left rows with
    a NULL key are hashed by a stand-in value, so they spread over reducers.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    l_side = left.select(
        *left.columns,
        *[_stand_in(left, k, spread).alias(f"_jl{i}") for i, k in enumerate(keys)],
        any_null.alias("_jnull"),
    )
    r_side = right.filter(~reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])).select(
        *[F.col(k).alias(f"_jr{i}") for i, k in enumerate(keys)], *value_cols
    )
    cond = reduce(
        lambda a, b: a & b, [l_side[f"_jl{i}"] == r_side[f"_jr{i}"] for i in range(len(keys))]
    ) & ~l_side["_jnull"]
    joined = l_side.join(r_side, cond, "left")
    return joined.select(*[l_side[c] for c in left.columns], *[r_side[c] for c in value_cols])


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ts: str,
    start: str,
    end: str,
    value_cols: list[str],
    bucket_seconds: int = 3600,
    closed: str = "both",
    spread: int = NULL_SPREAD,
) -> DataFrame:
    """Left join each row to the ``right`` intervals of its key holding ``ts``.

    ``closed`` is ``both`` (start <= ts <= end) or ``left`` (start <= ts < end).
    Instead of comparing every row with every interval of its key, both sides
    are keyed by time bucket: an interval is listed under each bucket it
    touches and a row looks only in its own bucket, so the join is an
    equi-join on (key, bucket) with the range as a residual test.  Rows with
    no match appear once with NULL values.
    """
    if closed not in ("both", "left"):
        raise ValueError("closed must be 'both' or 'left'")
    step = F.expr(f"INTERVAL {bucket_seconds} SECONDS")
    r_side = right.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_ik"),
        F.explode(
            F.sequence(bucket_start(F.col(start), bucket_seconds), bucket_start(F.col(end), bucket_seconds), step)
        ).alias("_ib"),
        F.col(start).alias("_is"),
        F.col(end).alias("_ie"),
        *value_cols,
    )
    l_side = left.select(
        *left.columns,
        _stand_in(left, key, spread).alias("_lk"),
        F.col(key).isNull().alias("_lnull"),
        bucket_start(F.col(ts), bucket_seconds).alias("_lb"),
    )
    upper = (F.col(ts) <= F.col("_ie")) if closed == "both" else (F.col(ts) < F.col("_ie"))
    cond = (
        (l_side["_lk"] == r_side["_ik"])
        & (l_side["_lb"] == r_side["_ib"])
        & ~l_side["_lnull"]
        & (F.col(ts) >= F.col("_is"))
        & upper
    )
    joined = l_side.join(r_side, cond, "left")
    return joined.select(*[l_side[c] for c in left.columns], *[r_side[c] for c in value_cols])
