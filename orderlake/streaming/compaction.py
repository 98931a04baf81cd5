"""A keyed table kept as an upsert log, folded now and then into a snapshot.

The log is stored by batch number, a range of batches in a folder, so a reader opens
only the ranges it needs.  Of a batch only the latest attempt counts.  A key's
row is the one from its greatest batch.

Folding resolves all batches up to a chosen one on top of the snapshot before and
writes the result as a new snapshot, whose number records the last batch it holds.
It counts only once it is completely written: a fold that fails changes nothing, and
folding again is harmless.  Folded batches must be final; the log's own files stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.keyed import latest_per_key, upsert
from orderlake.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from orderlake.sources.lake import append_partitions, read_table, versions, write_version
from orderlake.streaming.refine import LANDING_ORDER, SILVER_KEYS

RANGE_BATCHES = 100_000
LOG_SCHEMA = T.StructType(
    [
        *SILVER_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.IntegerType()),
        T.StructField("batch_range", T.LongType()),
    ]
)


def _range_of(batch: int | Column) -> Column:
    return F.floor((batch if isinstance(batch, Column) else F.lit(batch)) / RANGE_BATCHES).cast("long")


def append_to_log(rows: DataFrame, root: str) -> None:
    """Append accepted rows, with the batch_id and attempt that wrote them, to the log below ``root``."""
    ranged = rows.withColumn("batch_range", _range_of(F.col("batch_id")))
    append_partitions(ranged.select(*LOG_SCHEMA.fieldNames()), f"{root}/log", ["batch_range"])


def _snapshot(spark: SparkSession, root: str, through: int | None = None) -> tuple[DataFrame | None, int | None]:
    """The newest snapshot (holding no batch after ``through``) and the last batch in it."""
    found = {n: path for n, path in versions(spark, f"{root}/snapshots").items() if through is None or n <= through}
    return (read_table(spark, found[max(found)], schema=SILVER_SCHEMA), max(found)) if found else (None, None)


def accepted_rows(spark: SparkSession, root: str, after: int | None = None, through: int | None = None) -> DataFrame:
    """Rows of the latest attempts of the log's batches later than ``after``, up to ``through``."""
    log = read_table(spark, f"{root}/log", schema=LOG_SCHEMA)
    if after is not None:
        log = log.filter((F.col("batch_range") >= _range_of(after)) & (F.col("batch_id") > after))
    if through is not None:
        log = log.filter((F.col("batch_range") <= _range_of(through)) & (F.col("batch_id") <= through))
    attempts = log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return log.join(attempts, ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_current(spark: SparkSession, root: str, through: int | None = None) -> DataFrame:
    """Current Silver (as of batch ``through``): the newest snapshot with only newer batches resolved on top."""
    base, folded = _snapshot(spark, root, through)
    valid = accepted_rows(spark, root, folded, through)
    newer = latest_per_key(valid, SILVER_KEYS, ["batch_id", *LANDING_ORDER]).select(*SILVER_COLUMNS)
    return newer if base is None else upsert(base, newer, SILVER_KEYS)


def fold(spark: SparkSession, root: str, through: int) -> None:
    """Fold all batches up to ``through`` into one snapshot."""
    if through not in versions(spark, f"{root}/snapshots"):
        write_version(read_current(spark, root, through), f"{root}/snapshots", through)
