"""Bronze landing: the message log to an append-only Bronze table.

Every message becomes one Bronze row, broken ones included.  The file sink
commits each micro-batch once through its own log and the checkpoint keeps
the read positions, so a stopped query resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.ingest import land_messages
from orderlake.sources.streams import message_stream

LANDING_TRIGGER = "10 seconds"


def start_stream(
    frame: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: str | None = LANDING_TRIGGER,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append a streaming frame to a file table with exactly-once commits.

    ``trigger`` is a processing-time interval; ``None`` runs a finite
    catch-up over everything available, then stops.
    """
    writer = (
        frame.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start(sink_path)


def start_landing(
    spark: SparkSession,
    messages_path: str,
    bronze_path: str,
    checkpoint: str,
    trigger: str | None = LANDING_TRIGGER,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> StreamingQuery:
    """Start landing the message log at ``messages_path`` into Bronze.

    Messages are parsed where they are read.  Where few large files arrive
    per trigger, ``min_partitions`` first shuffles each micro-batch to that
    many tasks (as a broker source's ``minPartitions`` does).
    """
    messages = message_stream(
        spark, messages_path, max_files_per_trigger=max_files_per_trigger
    )
    if min_partitions:
        messages = messages.repartition(min_partitions)
    return start_stream(land_messages(messages), bronze_path, checkpoint, trigger)


def land_available(
    spark: SparkSession,
    messages_path: str,
    bronze_path: str,
    checkpoint: str,
    min_partitions: int | None = None,
) -> None:
    """Land everything available now, then stop (backfills, scheduled runs)."""
    start_landing(
        spark, messages_path, bronze_path, checkpoint, None, min_partitions=min_partitions
    ).awaitTermination()
