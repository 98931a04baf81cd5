"""Hourly restaurant metrics maintained continuously from a Silver stream.

There is no watermark: an event of any age updates its hour, so none is
dropped for lateness.  The state holds one entry per (restaurant, hour),
which grows with the time span covered, not with the number of events.
Each micro-batch emits the hours it changed (update mode) into a batch
log; the table is the latest emission of each hour.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.keyed import latest_per_key
from orderlake.operators.metrics import restaurant_ops_metrics
from orderlake.schemas import METRICS_COLUMNS, METRICS_SCHEMA, SILVER_SCHEMA
from orderlake.sources.lake import append_batch, read_batch_log
from orderlake.sources.streams import table_stream


def start_hourly_metrics(
    spark: SparkSession,
    silver_path: str,
    metrics_log: str,
    checkpoint: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start updating the hourly metrics log from Silver files as they arrive."""
    silver = table_stream(
        spark, silver_path, SILVER_SCHEMA, max_files_per_trigger=max_files_per_trigger,
    )
    hourly = restaurant_ops_metrics(silver)

    def emit(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, metrics_log, batch_id)

    writer = (
        hourly.writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_hourly_metrics(spark: SparkSession, metrics_log: str) -> DataFrame:
    """The metrics table: the latest emitted row of each (restaurant, hour)."""
    try:
        log = read_batch_log(spark, metrics_log, METRICS_SCHEMA, keep_batch=True)
    except AnalysisException:
        return spark.createDataFrame([], METRICS_SCHEMA)
    latest = latest_per_key(log, ["restaurant_id", "window_start"], ["_batch"])
    return latest.select(*METRICS_COLUMNS).withColumn("order_count", F.col("order_count").cast("long"))
