"""Runnable streaming jobs: each runs its stream to completion and reads the result.

Each job streams an input table of ``data_dir``, stored as a folder or as one
file, with its own checkpoint below a fresh work folder, and returns the output table read back.  The streams run as finite
catch-up runs here; in production the same functions run on their
processing-time triggers (10 s landing, 30 s refining).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA
from orderlake.session import ensure_utc, work_dir
from orderlake.sources.lake import read_table
from orderlake.sources.streams import message_stream, table_stream
from orderlake.streaming.landing import LANDING_TRIGGER, land_available, start_landing, start_stream
from orderlake.streaming.metrics import read_hourly_metrics, start_hourly_metrics
from orderlake.streaming.refine import compact_silver, read_quarantine, read_silver, start_refine
from orderlake.streaming.stalls import STALL_LIMIT, read_stall_alerts, start_stall_alerts

MESSAGES = "order_messages.parquet"
BRONZE = "bronze_orders.parquet"
SILVER = "silver_orders.parquet"


def _wait_for_batch(query, timeout_s: float = 600.0) -> None:
    """Block until the query has committed at least one micro-batch."""
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        progress = query.lastProgress
        if progress is not None and progress.get("batchId", -1) >= 0:
            return
        if query.exception() is not None:
            raise query.exception()
        time.sleep(0.2)
    raise TimeoutError("no micro-batch committed in time")


def message_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the message log as a stream into a table; return every row read."""
    ensure_utc(spark)
    root = work_dir(spark, "message_stream_source")
    stream = message_stream(spark, f"{data_dir}/{MESSAGES}")
    start_stream(stream, f"{root}/messages", f"{root}/_checkpoints/messages", None).awaitTermination()
    return read_table(spark, f"{root}/messages", schema=MESSAGE_SCHEMA)


def stream_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the message stream to a fresh table, restart it, read the table back.

    The second run on the same checkpoint finds nothing new, so each row is
    in the table exactly once.
    """
    ensure_utc(spark)
    root = work_dir(spark, "stream_append_sink")
    for _ in range(2):
        stream = message_stream(spark, f"{data_dir}/{MESSAGES}")
        start_stream(stream, f"{root}/messages", f"{root}/_checkpoints/messages", None).awaitTermination()
    return read_table(spark, f"{root}/messages", schema=MESSAGE_SCHEMA)


def table_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze table as a stream with its declared schema; return all rows."""
    ensure_utc(spark)
    root = work_dir(spark, "table_stream_source")
    stream = table_stream(spark, f"{data_dir}/{BRONZE}", BRONZE_SCHEMA)
    start_stream(stream, f"{root}/bronze", f"{root}/_checkpoints/bronze", None).awaitTermination()
    return read_table(spark, f"{root}/bronze", schema=BRONZE_SCHEMA)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every message as a Bronze row; return the Bronze table."""
    ensure_utc(spark)
    root = work_dir(spark, "bronze_ingest")
    land_available(spark, f"{data_dir}/{MESSAGES}", f"{root}/bronze", f"{root}/_checkpoints/bronze")
    return read_table(spark, f"{root}/bronze", schema=BRONZE_SCHEMA)


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land on a 10 s timer, stop after a batch, resume, then catch up; return Bronze."""
    ensure_utc(spark)
    root = work_dir(spark, "stream_checkpoint_resume")
    bronze, checkpoint = f"{root}/bronze", f"{root}/_checkpoints/bronze"
    for _ in range(2):
        query = start_landing(
            spark, f"{data_dir}/{MESSAGES}", bronze, checkpoint, LANDING_TRIGGER, max_files_per_trigger=1
        )
        _wait_for_batch(query)
        query.stop()
    land_available(spark, f"{data_dir}/{MESSAGES}", bronze, checkpoint)
    return read_table(spark, bronze, schema=BRONZE_SCHEMA)


def _refine_stream(spark: SparkSession, data_dir: str, job: str) -> str:
    ensure_utc(spark)
    root = work_dir(spark, job)
    start_refine(
        spark, f"{data_dir}/{BRONZE}", f"{root}/silver", f"{root}/quarantine", f"{root}/_checkpoints/refine", None
    ).awaitTermination()
    return root


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the Bronze stream into Silver and Quarantine; return final Silver.

    The run ends by folding its batch log into a snapshot, published as the
    table ``silver_orders`` for readers that know nothing of the log.
    """
    root = _refine_stream(spark, data_dir, "silver_refine")
    return compact_silver(spark, f"{root}/silver", f"{root}/snapshots")[0]


def stream_upsert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Bronze stream across batches into the keyed Silver table."""
    root = _refine_stream(spark, data_dir, "stream_upsert_dedup")
    return read_silver(spark, f"{root}/silver")


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan each Bronze micro-batch out to Silver and Quarantine; return Quarantine."""
    root = _refine_stream(spark, data_dir, "stream_fanout")
    return read_quarantine(spark, f"{root}/quarantine")


def messages_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land messages into Bronze, refine Bronze into Silver; return final Silver.

    Each stage has its own checkpoint; the refining stream reads the landed
    Bronze files through the landing sink's commit log.
    """
    ensure_utc(spark)
    root = work_dir(spark, "messages_to_silver")
    land_available(spark, f"{data_dir}/{MESSAGES}", f"{root}/bronze", f"{root}/_checkpoints/bronze")
    start_refine(
        spark, f"{root}/bronze", f"{root}/silver", f"{root}/quarantine", f"{root}/_checkpoints/refine", None
    ).awaitTermination()
    return read_silver(spark, f"{root}/silver")


def land_into(spark: SparkSession, data_dir: str, bronze_path: str, checkpoint: str) -> None:
    """Land the message log of ``data_dir`` into a Bronze table at ``bronze_path``."""
    ensure_utc(spark)
    land_available(spark, f"{data_dir}/{MESSAGES}", bronze_path, checkpoint)


def refine_into(spark: SparkSession, bronze_path: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Refine a landed Bronze table as a stream; return (Silver, Quarantine)."""
    start_refine(
        spark, bronze_path, f"{root}/silver", f"{root}/quarantine", f"{root}/_checkpoints/refine", None
    ).awaitTermination()
    return read_silver(spark, f"{root}/silver"), read_quarantine(spark, f"{root}/quarantine")


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly restaurant metrics from the Silver stream; return the table."""
    ensure_utc(spark)
    root = work_dir(spark, "stream_hourly_metrics")
    start_hourly_metrics(
        spark, f"{data_dir}/{SILVER}", f"{root}/metrics", f"{root}/_checkpoints/metrics", None
    ).awaitTermination()
    return read_hourly_metrics(spark, f"{root}/metrics")


def stalled_order_alerts(spark: SparkSession, data_dir: str, limit: dt.timedelta = STALL_LIMIT) -> DataFrame:
    """Watch the Silver stream for orders without a next event within ``limit``; return all alerts."""
    ensure_utc(spark)
    root = work_dir(spark, "stalled_order_alerts")
    start_stall_alerts(spark, f"{data_dir}/{SILVER}", f"{root}/alerts", f"{root}/_checkpoints/alerts", limit).awaitTermination()
    return read_stall_alerts(spark, f"{root}/alerts", limit)
