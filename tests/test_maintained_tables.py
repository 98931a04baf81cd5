"""Tables kept by streams: stall alerts for any split into batches, and folds of the Silver log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.plans import jobs
from orderlake.schemas import SILVER_COLUMNS
from orderlake.sources.lake import latest_version, write_version
from orderlake.streaming import compaction
from orderlake.streaming.stalls import read_stall_alerts, start_stall_alerts
from rows import at, silver

LIMIT = dt.timedelta(minutes=45)
# Made-up events in landing order; late ones fill gaps that had raised an alert.
EVENTS = [
    ("a", "CREATED", at(8)), ("b", "CREATED", at(8, 5)), ("a", "ACCEPTED", at(8, 10)), ("", "CREATED", at(8, 20)),
    ("c", "CREATED", at(11)), ("a", "DELIVERED", at(10)), ("b", "created", at(9)), ("a", "PICKED_UP", at(8, 50)),
    ("c", "ACCEPTED", at(11, 45)), ("d", "DELIVERED", at(12)), ("b", "ACCEPTED", at(8, 30)), ("a", None, at(9, 20)),
]


def alerts_of(events: list[tuple]) -> set[tuple]:
    """All stalls after ``events``, found by comparing each event with its order's next one."""
    newest = max(t for _, _, t in events)
    found = set()
    for order, status, since in events:
        following = min((t for o, _, t in events if o == order and t > since), default=None)
        if status in ("CREATED", "ACCEPTED", "PICKED_UP") and (following or newest) - since > LIMIT:
            found.add((order, status, since.replace(tzinfo=None), following and following.replace(tzinfo=None)))
    return found


@pytest.mark.parametrize("size", [1, 5, 12])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, scratch, size):
    rows = [{"order_id": o, "status": s, "event_ts": t, "_ingested_at": at(13, i)} for i, (o, s, t) in enumerate(EVENTS)]
    for start in range(0, len(rows), size):
        # Each part arrives, is watched by a query that then stops, and is followed by a query that resumes.
        silver(spark, rows[start : start + size]).coalesce(1).write.mode("append").parquet(f"{scratch}/silver")
        if size > 1 or start % 4 == 3:
            start_stall_alerts(spark, f"{scratch}/silver", f"{scratch}/alerts", f"{scratch}/checkpoint", max_files_per_trigger=1).awaitTermination()
            seen = {(r["order_id"], r["status"], r["stalled_since"], r["resolved_at"]) for r in read_stall_alerts(spark, f"{scratch}/alerts").collect()}
            assert seen == alerts_of(EVENTS[: start + size])
    assert {r["alert_at"] - r["stalled_since"] for r in read_stall_alerts(spark, f"{scratch}/alerts").collect()} == {LIMIT}


def _current(spark, root):
    return sorted((tuple(r) for r in compaction.read_current(spark, root).select(*SILVER_COLUMNS).collect()), key=repr)


def test_folding_at_any_batch_changes_nothing(spark, scratch, small_dir):
    batches = jobs.table(spark, small_dir, "silver_batches")
    compaction.append_to_log(batches, scratch)
    whole = _current(spark, scratch)
    numbers = sorted(r[0] for r in batches.select("batch_id").distinct().collect())
    for through in (numbers[0], numbers[len(numbers) // 3], numbers[len(numbers) // 3], numbers[-1]):
        compaction.fold(spark, scratch, through)
        assert _current(spark, scratch) == whole
    # A fold that stopped half-way leaves a folder that doesn't count.
    compaction.read_current(spark, scratch).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/snapshots/version-{numbers[-1] + 1:020d}-0"
    )
    assert _current(spark, scratch) == whole
    assert len(whole) == len({(r[1], r[5]) for r in whole})


def test_reads_after_a_fold_open_only_newer_ranges(spark, scratch):
    rows = silver(spark, [{"order_id": f"o{i}"} for i in range(6)]).withColumn("attempt", F.lit(0))
    numbered = rows.withColumn("batch_id", F.col("offset") * compaction.RANGE_BATCHES)
    compaction.append_to_log(numbered, scratch)
    compaction.fold(spark, scratch, 3 * compaction.RANGE_BATCHES)
    files = compaction.read_current(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_range" in files and "(batch_range" in files and ">= 3" in files
    assert compaction.read_current(spark, scratch).count() == 6


def test_versions_are_replaced_when_written_again(spark, scratch):
    for size in (3, 2):
        write_version(spark.range(size), scratch, 1)
    assert spark.read.parquet(latest_version(spark, scratch)).count() == 2 and latest_version(spark, scratch, below=1) is None
