"""Silver refining: Bronze micro-batches to a keyed Silver table and a Quarantine.

Each micro-batch is tagged once by the row contract and persisted; valid
rows are reduced to the latest landed row per (order_id, status) and
rejected rows keep their reasons.  Both sides are appended to batch logs
under the micro-batch id, so a retried batch replaces its own earlier
output and nothing else.

Silver is resolved when read: the latest row per key across all batches
(later batches win, whatever their event time).  A batch therefore costs
its own size instead of a merge against the whole table, replays change
nothing, and :func:`compact_silver` folds the batches into a snapshot when
reads get slow.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.rules import Rule
from orderlake.operators.contracts import rejected_rows, tag_rows, valid_rows
from orderlake.operators.keyed import latest_per_key, upsert
from orderlake.schemas import BRONZE_SCHEMA, QUARANTINE_SCHEMA, SILVER_SCHEMA
from orderlake.sources.lake import append_batch, read_batch_log, replace_table
from orderlake.sources.streams import table_stream

REFINE_TRIGGER = "30 seconds"
SILVER_KEYS = ["order_id", "status"]
LANDING_ORDER = ["_ingested_at", "kafka_ts", "partition", "offset"]


def refine(bronze: DataFrame, rules: list[Rule] | None = None) -> tuple[DataFrame, DataFrame]:
    """Batch refine: (Silver rows, Quarantine rows) from Bronze rows.

    Silver holds the latest landed valid row per (order_id, status), NULL
    status being one value; Quarantine holds every rejected row.
    """
    tagged = tag_rows(bronze, rules)
    return latest_per_key(valid_rows(tagged), SILVER_KEYS, LANDING_ORDER), rejected_rows(tagged)


class RefineBatchWriter:
    """``foreachBatch`` callback writing both sides of one micro-batch."""

    def __init__(self, silver_log: str, quarantine_log: str, rules: list[Rule] | None = None):
        self.silver_log = silver_log
        self.quarantine_log = quarantine_log
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tagged = tag_rows(batch, self.rules).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = latest_per_key(valid_rows(tagged), SILVER_KEYS, LANDING_ORDER)
            rejected = rejected_rows(tagged)
            if not valid.isEmpty():
                append_batch(valid, self.silver_log, batch_id)
            if not rejected.isEmpty():
                append_batch(rejected, self.quarantine_log, batch_id)
        finally:
            tagged.unpersist()


def start_refine(
    spark: SparkSession,
    bronze_path: str,
    silver_log: str,
    quarantine_log: str,
    checkpoint: str,
    trigger: str | None = REFINE_TRIGGER,
    max_files_per_trigger: int | None = None,
    rules: list[Rule] | None = None,
) -> StreamingQuery:
    """Start refining the Bronze table at ``bronze_path`` as a stream.

    ``trigger`` None runs a finite catch-up and stops.
    """
    bronze = table_stream(
        spark, bronze_path, BRONZE_SCHEMA, max_files_per_trigger=max_files_per_trigger,
    )
    writer = (
        bronze.writeStream.foreachBatch(RefineBatchWriter(silver_log, quarantine_log, rules))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def _log_or_empty(spark: SparkSession, path: str, schema: T.StructType, keep_batch: bool) -> DataFrame:
    try:
        return read_batch_log(spark, path, schema, keep_batch=keep_batch)
    except AnalysisException:
        fields = list(schema.fields) + ([T.StructField("_batch", T.LongType())] if keep_batch else [])
        return spark.createDataFrame([], T.StructType(fields))


def read_silver(
    spark: SparkSession,
    silver_log: str,
    base: DataFrame | None = None,
    after_batch: int | None = None,
) -> DataFrame:
    """Current Silver: the latest row per key over the batches, upserted onto ``base``.

    ``after_batch`` skips batches already folded into ``base`` by
    :func:`compact_silver`.
    """
    batches = _log_or_empty(spark, silver_log, SILVER_SCHEMA, keep_batch=True)
    if after_batch is not None:
        batches = batches.filter(F.col("_batch") > after_batch)
    latest = latest_per_key(batches, SILVER_KEYS, ["_batch", *LANDING_ORDER]).drop("_batch")
    return latest if base is None else upsert(base, latest, SILVER_KEYS)


def compact_silver(
    spark: SparkSession,
    silver_log: str,
    snapshot_base: str,
    name: str = "silver_orders",
    base: DataFrame | None = None,
    after_batch: int | None = None,
) -> tuple[DataFrame, int | None]:
    """Fold the batch log into a new Silver snapshot published under ``name``.

    Returns the snapshot and the last batch folded into it; later reads pass
    both to :func:`read_silver` so that only newer batches are resolved on
    top.  Folding does not touch the log, so a failure leaves reads as they were.
    """
    log = _log_or_empty(spark, silver_log, SILVER_SCHEMA, keep_batch=True)
    if after_batch is not None:
        log = log.filter(F.col("_batch") > after_batch)
    # Fix the batches to fold first, so batches committed meanwhile stay for later.
    last = log.agg(F.max("_batch")).first()[0]
    if last is None:
        last = after_batch
    else:
        log = log.filter(F.col("_batch") <= last)
    latest = latest_per_key(log, SILVER_KEYS, ["_batch", *LANDING_ORDER]).drop("_batch")
    folded = latest if base is None else upsert(base, latest, SILVER_KEYS)
    return replace_table(spark, name, folded.select(*SILVER_SCHEMA.fieldNames()), snapshot_base), last


def read_quarantine(spark: SparkSession, quarantine_log: str) -> DataFrame:
    """Every rejected row once, however often its batch was retried."""
    return _log_or_empty(spark, quarantine_log, QUARANTINE_SCHEMA, keep_batch=False)
