"""Alerts for orders that stop moving, kept up to date from the Silver stream.

An order stalls where its next event comes more than a limit after an event that
should be followed soon, or never comes while the newest event of the stream is
already later than that.  The stream's state holds each order's events, so events
of any age are placed among them and may close a gap that had raised an alert.
There is no watermark and nothing is dropped for lateness.

Each micro-batch replaces the gaps of the orders it touched in a table of open
and too long gaps; orders that moved on in time leave nothing there, so the table
grows with the stalls, not with the events.  Every batch writes a new version
under its own number from the version before it, so a batch that is run again
after a failure ends in the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.lifecycle import status_rank
from orderlake.schemas import SILVER_SCHEMA
from orderlake.sources.lake import latest_version, read_table, write_version
from orderlake.sources.streams import table_stream

STALL_LIMIT = dt.timedelta(minutes=45)
# Statuses that another event has to follow.
MOVING = ["CREATED", "ACCEPTED", "PICKED_UP"]
GAP_SCHEMA = "order_id string, status string, restaurant_id string, driver_id string, stalled_since timestamp, resolved_at timestamp"


def order_histories(silver: DataFrame) -> DataFrame:
    """Each order's distinct events as an array; on a stream, the state that grows with it."""
    event = F.struct(
        "event_ts", status_rank(F.col("status")).alias("rank"), "status", "_ingested_at", "offset", "partition", "restaurant_id", "driver_id"
    )
    return silver.filter("order_id is not null and event_ts is not null").groupBy("order_id").agg(F.collect_set(event).alias("events"))


def order_gaps(histories: DataFrame, limit: dt.timedelta = STALL_LIMIT) -> DataFrame:
    """Per order the times without an event that are still open or were longer than ``limit``."""
    ordered = histories.select("order_id", F.array_sort("events").alias("events"))
    following = F.transform("events", lambda e, i: F.struct(e.alias("event"), F.get("events", i + 1)["event_ts"].alias("resolved_at")))
    gaps = ordered.select("order_id", F.inline(following))
    too_long = F.col("resolved_at") > F.col("event.event_ts") + F.lit(limit)
    return gaps.filter(F.col("event.status").isin(*MOVING) & (F.col("resolved_at").isNull() | too_long)).select(
        "order_id", "event.status", "event.restaurant_id", "event.driver_id", F.col("event.event_ts").alias("stalled_since"), "resolved_at"
    )


def start_stall_alerts(
    spark: SparkSession,
    silver_path: str,
    alerts_path: str,
    checkpoint: str,
    limit: dt.timedelta = STALL_LIMIT,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping the table of gaps at ``alerts_path`` from the Silver table at ``silver_path``.

    ``trigger`` None runs a finite catch-up and stops.  Read the alerts with :func:`read_stall_alerts`.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        touched = batch.persist()
        try:
            gaps = order_gaps(touched, limit)
            # A row without an order tells the newest event time, by which open gaps are judged.
            newest = touched.agg(F.max(F.array_max("events")["event_ts"]).alias("stalled_since"))
            before = latest_version(spark, alerts_path, below=batch_id)
            if before is not None:
                old = read_table(spark, before)
                gaps = gaps.unionByName(old.filter("order_id is not null").join(touched.select("order_id"), "order_id", "left_anti"))
                newest = newest.unionByName(old.filter("order_id is null").select("stalled_since")).agg(F.max("stalled_since").alias("stalled_since"))
            write_version(gaps.unionByName(newest, allowMissingColumns=True), alerts_path, batch_id)
        finally:
            touched.unpersist()

    histories = order_histories(table_stream(spark, silver_path, SILVER_SCHEMA, max_files_per_trigger=max_files_per_trigger))
    writer = histories.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_stall_alerts(spark: SparkSession, alerts_path: str, limit: dt.timedelta = STALL_LIMIT) -> DataFrame:
    """One row for each stall so far; ``resolved_at`` is NULL while the order stands still.

    ``limit`` is the one that the stream was started with.
    """
    version = latest_version(spark, alerts_path)
    gaps = spark.createDataFrame([], GAP_SCHEMA) if version is None else read_table(spark, version)
    newest = gaps.filter("order_id is null").agg(F.max("stalled_since")).scalar()
    alert_at = F.col("stalled_since") + F.lit(limit)
    return gaps.filter(F.col("order_id").isNotNull() & (F.coalesce("resolved_at", newest) > alert_at)).select(
        "order_id", "status", "restaurant_id", "driver_id", "stalled_since", alert_at.alias("alert_at"), "resolved_at"
    )
