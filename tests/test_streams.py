"""Streams: restarts, multi-batch refining, retried batches and streamed metrics.

Inputs are small made-up rows written as several files, so each file
arrives as its own micro-batch (one file per trigger).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from orderlake.operators import ingest, metrics
from orderlake.schemas import BRONZE_COLUMNS, METRICS_COLUMNS, QUARANTINE_COLUMNS, SILVER_COLUMNS
from orderlake.streaming.landing import land_available, start_landing
from orderlake.streaming.metrics import read_hourly_metrics, start_hourly_metrics
from orderlake.streaming.refine import (
    RefineBatchWriter,
    read_quarantine,
    read_silver,
    refine,
    start_refine,
)
from rows import DAY, bronze, messages, silver


def _rows(df, cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)


def _write_parts(df, folder, parts):
    """Append each part as one file of ``folder``, in order."""
    for part in parts:
        df.filter(part).coalesce(1).write.mode("append").parquet(folder)


def _payload(i: int) -> bytes:
    return json.dumps(
        {"order_id": f"o{i % 7}", "customer_id": "c", "restaurant_id": "r1", "status": "CREATED",
         "order_value_usd": float(i), "event_ts": "2024-01-01T10:00:00Z"}
    ).encode()


def test_landing_resumes_from_its_checkpoint_without_loss_or_repeats(spark, scratch):
    msgs = messages(spark, [_payload(i) for i in range(30)] + [None, b"{broken"])
    src = f"{scratch}/messages"
    _write_parts(msgs, src, [F.col("offset") < 10, (F.col("offset") >= 10) & (F.col("offset") < 20), F.col("offset") >= 20])
    bronze_path, checkpoint = f"{scratch}/bronze", f"{scratch}/_ck"
    query = start_landing(spark, src, bronze_path, checkpoint, "10 seconds", max_files_per_trigger=1)
    query.processAllAvailable()
    query.stop()
    first_batch = spark.read.parquet(bronze_path).count()
    land_available(spark, src, bronze_path, checkpoint)
    land_available(spark, src, bronze_path, checkpoint)
    landed = spark.read.parquet(bronze_path)
    assert 0 < first_batch <= landed.count()
    expected = ingest.land_messages(msgs).drop("_ingested_at")
    assert _rows(landed.drop("_ingested_at"), BRONZE_COLUMNS[:-1]) == _rows(expected, BRONZE_COLUMNS[:-1])
    per_batch = landed.groupBy("_ingested_at").count().count()
    assert per_batch >= 1


def _landing_batches(spark):
    # Three landing batches of made-up Bronze rows; later batches revise earlier keys.
    t = [DAY + dt.timedelta(seconds=10 * i) for i in range(3)]
    return bronze(
        spark,
        [
            {"order_id": "o1", "status": "CREATED", "eta_minutes": 1, "_ingested_at": t[0]},
            {"order_id": "o1", "status": "CREATED", "eta_minutes": 2, "_ingested_at": t[0], "offset": 50},
            {"order_id": "o2", "status": None, "_ingested_at": t[0]},
            {"order_id": None, "_ingested_at": t[0]},
            {"order_id": "o1", "status": "CREATED", "eta_minutes": 3, "_ingested_at": t[1],
             "event_ts": "2023-12-31T00:00:00Z"},
            {"order_id": "o1", "status": "ACCEPTED", "_ingested_at": t[1]},
            {"order_id": "o2", "status": None, "eta_minutes": 9, "_ingested_at": t[1]},
            {"order_id": "o3", "order_value_usd": -1.0, "_ingested_at": t[1]},
            {"order_id": "o3", "order_value_usd": -1.0, "_ingested_at": t[1]},
            {"order_id": "o4", "event_ts": "n/a", "_ingested_at": t[2]},
            {"order_id": "", "status": "created", "_ingested_at": t[2]},
        ],
    ), t


def test_streamed_silver_equals_one_batch_rebuild(spark, scratch):
    rows, t = _landing_batches(spark)
    src = f"{scratch}/bronze"
    _write_parts(rows, src, [F.col("_ingested_at") == ti for ti in t])
    start_refine(
        spark, src, f"{scratch}/silver", f"{scratch}/quarantine", f"{scratch}/_ck", None,
        max_files_per_trigger=1,
    ).awaitTermination()
    streamed = read_silver(spark, f"{scratch}/silver")
    batch_silver, batch_quarantine = refine(rows)
    assert _rows(streamed, SILVER_COLUMNS) == _rows(batch_silver, SILVER_COLUMNS)
    got = {(r.order_id, r.status): r.eta_minutes for r in streamed.collect()}
    assert got[("o1", "CREATED")] == 3 and got[("o2", None)] == 9
    quarantine = read_quarantine(spark, f"{scratch}/quarantine")
    assert _rows(quarantine, QUARANTINE_COLUMNS) == _rows(batch_quarantine, QUARANTINE_COLUMNS)
    assert quarantine.count() == 4


def test_retried_batch_replaces_its_own_output(spark, scratch):
    rows, t = _landing_batches(spark)
    writer = RefineBatchWriter(f"{scratch}/silver", f"{scratch}/quarantine")
    for batch_id, ti in enumerate(t):
        writer(rows.filter(F.col("_ingested_at") == ti), batch_id)
    writer(rows.filter(F.col("_ingested_at") == t[1]), 1)
    writer(rows.filter(F.col("_ingested_at") == t[1]), 1)
    batch_silver, batch_quarantine = refine(rows)
    assert _rows(read_quarantine(spark, f"{scratch}/quarantine"), QUARANTINE_COLUMNS) == _rows(
        batch_quarantine, QUARANTINE_COLUMNS
    )
    assert _rows(read_silver(spark, f"{scratch}/silver"), SILVER_COLUMNS) == _rows(batch_silver, SILVER_COLUMNS)


def test_streamed_hourly_metrics_take_late_events(spark, scratch):
    # Made-up Silver rows; the second file holds events older than the first.
    first = silver(spark, [{"order_id": f"a{i}", "event_ts": DAY + dt.timedelta(hours=5, minutes=i)} for i in range(5)])
    late = silver(
        spark,
        [{"order_id": f"b{i}", "status": "CANCELED", "event_ts": DAY + dt.timedelta(hours=1, minutes=i)} for i in range(3)]
        + [{"order_id": "c", "event_ts": DAY + dt.timedelta(hours=5, minutes=30), "eta_minutes": None}],
    )
    src = f"{scratch}/silver"
    first.coalesce(1).write.mode("append").parquet(src)
    late.coalesce(1).write.mode("append").parquet(src)
    start_hourly_metrics(spark, src, f"{scratch}/m", f"{scratch}/_ck", None, max_files_per_trigger=1).awaitTermination()
    streamed = read_hourly_metrics(spark, f"{scratch}/m")
    batch = metrics.restaurant_ops_metrics(first.unionByName(late))
    assert _rows(streamed, METRICS_COLUMNS) == _rows(batch, METRICS_COLUMNS)


def test_compacted_silver_plus_newer_batches_equals_the_whole_log(spark, scratch):
    from orderlake.streaming.refine import compact_silver

    rows, t = _landing_batches(spark)
    writer = RefineBatchWriter(f"{scratch}/silver", f"{scratch}/quarantine")
    writer(rows.filter(F.col("_ingested_at") == t[0]), 0)
    writer(rows.filter(F.col("_ingested_at") == t[1]), 1)
    snapshot, last = compact_silver(spark, f"{scratch}/silver", f"{scratch}/snapshots", name="silver_compacted")
    assert last == 1
    writer(rows.filter(F.col("_ingested_at") == t[2]), 2)
    current = read_silver(spark, f"{scratch}/silver", base=snapshot, after_batch=last)
    assert _rows(current, SILVER_COLUMNS) == _rows(read_silver(spark, f"{scratch}/silver"), SILVER_COLUMNS)
    again, last_again = compact_silver(
        spark, f"{scratch}/silver", f"{scratch}/snapshots", name="silver_compacted", base=snapshot, after_batch=last
    )
    assert last_again == 2
    assert _rows(again, SILVER_COLUMNS) == _rows(refine(rows)[0], SILVER_COLUMNS)


def test_batch_that_failed_between_its_two_writes_is_replayed_once(spark, scratch):
    from orderlake.operators.contracts import rejected_rows, tag_rows, valid_rows
    from orderlake.operators.keyed import latest_per_key
    from orderlake.sources.lake import append_batch

    rows, t = _landing_batches(spark)
    batch = rows.filter(F.col("_ingested_at") == t[1])
    tagged = tag_rows(batch)
    # The first attempt wrote Silver and failed before writing Quarantine.
    append_batch(latest_per_key(valid_rows(tagged), ["order_id", "status"], ["_ingested_at", "kafka_ts", "partition", "offset"]),
                 f"{scratch}/silver", 1)
    RefineBatchWriter(f"{scratch}/silver", f"{scratch}/quarantine")(batch, 1)
    assert _rows(read_quarantine(spark, f"{scratch}/quarantine"), QUARANTINE_COLUMNS) == _rows(
        rejected_rows(tagged), QUARANTINE_COLUMNS
    )
    assert _rows(read_silver(spark, f"{scratch}/silver"), SILVER_COLUMNS) == _rows(refine(batch)[0], SILVER_COLUMNS)


def test_one_large_batch_of_a_log_is_read_by_many_tasks(spark, scratch):
    from orderlake.sources.lake import append_batch, read_batch_log

    rows = spark.range(80_000).repartition(8)
    append_batch(rows.filter("id % 2 = 0"), f"{scratch}/log", 1)
    append_batch(rows, f"{scratch}/log", 1)
    # As with a log too large to broadcast: nothing is small enough by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log = read_batch_log(spark, f"{scratch}/log", rows.schema)
        tasks = log.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(t["count"] for t in tasks) == 80_000
    assert max(t["count"] for t in tasks) < 40_000
