"""Tables as files: folders and single files stream alike, and publishing never disturbs readers."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from orderlake.operators import ingest, metrics
from orderlake.operators.keyed import merge_keep_latest
from orderlake.plans import jobs, refresh, streams
from orderlake.schemas import PAYLOAD_COLUMNS
from orderlake.sources.lake import append_rows, replace_table
from rows import at, messages, silver


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


@pytest.mark.parametrize("name", ["message_stream_source", "bronze_ingest", "silver_refine", "table_stream_source", "stream_fanout", "stream_hourly_metrics"])
def test_a_folder_of_files_streams_the_rows_of_a_single_file(spark, small_dir, scratch, name):
    for table in ("order_messages", "bronze_orders", "silver_orders"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    job = getattr(streams, name)
    whole = _rows(job(spark, small_dir), ["_ingested_at"] if name == "bronze_ingest" else [])
    parts = _rows(job(spark, scratch), ["_ingested_at"] if name == "bronze_ingest" else [])
    assert whole
    if name == "stream_hourly_metrics":  # sums of amounts depend on the order of rows in the last digits
        whole, parts = [[(r[0], r[1], r[3]) for r in rows] for rows in (whole, parts)]
    assert parts == whole


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        streams.message_stream_source(spark, scratch)


@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_a_returned_table_never_changes_and_new_columns_appear(spark, scratch, partition_by):
    first = replace_table(spark, "made_up_table", spark.createDataFrame([(1, "x"), (2, "y")], "a int, part string"), scratch, partition_by=partition_by)
    replace_table(spark, "made_up_table", spark.createDataFrame([(3, "z", 0.5)], "a int, part string, b double"), scratch, partition_by=partition_by)
    assert _rows(first) == [(1, "x"), (2, "y")]
    assert _rows(spark.newSession().table("made_up_table")) == [(3, "z", 0.5)]
    append_rows(spark, "made_up_table", spark.createDataFrame([(4, "w", True)], "a int, part string, c boolean"), scratch)
    assert _rows(spark.table("made_up_table")) == [(3, "z", 0.5, None), (4, "w", None, True)]


def test_refresh_logs_failed_mart_tests_and_publishes_views_for_all_sessions(spark, scratch, caplog):
    # Made-up Silver rows that pass the gate, one without a quoted ETA.
    events = silver(spark, [{"order_id": f"o{i}", "event_ts": at(10, i), "eta_minutes": eta} for i, eta in enumerate([30, None])])
    spark.sql(f"DROP VIEW IF EXISTS {refresh.FEATURE_MART_TABLE}")
    with caplog.at_level(logging.WARNING, logger="orderlake.refresh"):
        refresh.run_refresh(spark, events, scratch, dt.datetime(2024, 1, 1, 10, 30, tzinfo=dt.timezone.utc))
    assert "fct_eta_features.eta_minutes.not_null" in caplog.text
    other = spark.newSession()
    assert other.table(refresh.STAGED_METRICS_VIEW).count() == 1 and other.table(refresh.STAGED_FEATURES_VIEW).count() == 2


def test_a_revised_row_replaces_the_loaded_one_at_equal_times(spark):
    old = spark.createDataFrame([("o1", 5, 40), ("o2", 9, 10)], "order_id string, event_ts int, eta int")
    new = spark.createDataFrame([("o1", 5, 25), ("o2", 8, 99)], "order_id string, event_ts int, eta int")
    assert _rows(merge_keep_latest(old, new, ["order_id"], ["event_ts"])) == [("o1", 5, 25), ("o2", 9, 10)]


def test_payloads_are_parsed_once_and_whole(spark):
    texts = [b'{"order_id": "a"}', b' {"order_id": "a"}\n', b'{"order_id": "a"} {"order_id": "b"}', b'{"order_id": "a"}, {}', b'{"order_id": "a"', b"", b"[]", b"{}", None]
    parsed = ingest.flatten_messages(messages(spark, texts))
    assert [r["order_id"] for r in parsed.orderBy("offset").collect()] == ["a", "a"] + [None] * 7
    plan = parsed.select(*PAYLOAD_COLUMNS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_daily_metrics_take_any_amount(spark):
    values = {"r1": [1e30], "r2": [float("nan")], "r3": [1.005, 1.005], "r4": [2.345, 2.345]}
    events = silver(spark, [{"restaurant_id": r, "order_value_usd": v} for r, vs in values.items() for v in vs])
    for daily in (metrics.weighted_daily_rollup(events), metrics.daily_rollup(metrics.restaurant_ops_metrics(events))):
        found = {r["restaurant_id"]: r["avg_order_value"] for r in daily.collect()}
        assert found["r1"] == 1e30 and found["r2"] != found["r2"]
        assert (found["r3"], found["r4"]) == (1.01, 2.35)


def test_gate_can_raise(spark, small_dir):
    assert jobs.quality_gate(spark, small_dir).count() > 0
    with pytest.raises(RuntimeError, match="unique:order_id"):
        jobs.quality_gate(spark, small_dir, raise_on_failure=True)
