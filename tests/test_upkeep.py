"""Jobs that keep tables in order: repairs, growth, drift, restatement, latency and scoring."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from frames import TABLES
from orderlake.functions.timeparse import parse_iso_instant
from orderlake.operators import contracts, ingest, keyed
from orderlake.operators.features import feature_mart, point_in_time_counts, point_in_time_features
from orderlake.operators.metrics import order_deliveries, restaurant_ops_metrics
from orderlake.plans import jobs, planning, refresh, scoring, streams, upkeep
from orderlake.plans.oracle import oracle_queries
from orderlake.schemas import QUARANTINE_COLUMNS, SILVER_COLUMNS
from orderlake.sources.lake import replace_table
from orderlake.streaming.refine import LANDING_ORDER, refine
from rows import at, bronze, messages, silver

ORACLE = oracle_queries()
UTC = dt.timezone.utc


def _rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


# --- quarantine ---------------------------------------------------------------------


def amount_sent_as_text(raw: str | None) -> float | None:
    try:
        payload = json.loads(raw or "", parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    sent = payload.get("order_value_usd") if isinstance(payload, dict) else None
    return float(sent) if isinstance(sent, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", sent) else None


@pytest.mark.parametrize("scale", ["small_dir", "mid_dir", "odd_dir"])
def test_replayed_rows_are_those_that_win_after_repair(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    best: dict[tuple, tuple] = {}
    for r in contracts.with_event_time(jobs.table(spark, data_dir, "bronze_orders")).collect():
        repaired = amount_sent_as_text(r["raw_value"]) if r["order_value_usd"] is None else None
        amount = r["order_value_usd"] if repaired is None else repaired
        if None in (r["order_id"], r["customer_id"], r["event_ts_parsed"], amount) or amount < 0:
            continue
        landed = tuple(r[c] for c in LANDING_ORDER)
        key = (r["order_id"], r["status"])
        if key not in best or landed > best[key][0]:
            best[key] = (landed, repaired)
    expected = {key: amount for key, (_, amount) in best.items() if amount is not None}
    found = upkeep.quarantine_replay(spark, data_dir)
    assert found.columns == SILVER_COLUMNS
    assert {(r["order_id"], r["status"]): r["order_value_usd"] for r in found.collect()} == expected
    assert scale == "small_dir" or expected


def test_replay_can_stop_between_its_tables_and_run_again(spark, scratch, monkeypatch):
    # Made-up rows: amounts sent as text, one superseded by a later landing, one still invalid.
    rows = bronze(
        spark,
        [
            {"order_id": "a", "order_value_usd": None, "raw_value": '{"order_value_usd": "12.50"}'},
            {"order_id": "b", "order_value_usd": None, "raw_value": '{"order_value_usd": "9"}'},
            {"order_id": "b", "order_value_usd": 7.0, "_ingested_at": at(12)},
            {"order_id": "c", "order_value_usd": None, "raw_value": '{"order_value_usd": "-3.0"}'},
            {"order_id": "d", "order_value_usd": None, "raw_value": '{"order_value_usd": " 3"}'},
            {"order_id": "e", "order_value_usd": 5.0},
        ],
    )
    accepted, rejected = refine(rows)
    replace_table(spark, "replay_silver", accepted, f"{scratch}/s")
    replace_table(spark, "replay_quarantine", rejected, f"{scratch}/q")
    kept = _rows(rejected.filter("order_id in ('c', 'd')"), QUARANTINE_COLUMNS)

    def stop_at_quarantine(session, name, *args, **kwargs):
        if name == "replay_quarantine":
            raise RuntimeError("stopped")
        return replace_table(session, name, *args, **kwargs)

    monkeypatch.setattr(upkeep, "replace_table", stop_at_quarantine)
    with pytest.raises(RuntimeError, match="stopped"):
        upkeep.replay_quarantine(spark, "replay_silver", "replay_quarantine", scratch)
    monkeypatch.undo()
    for _ in range(2):
        upkeep.replay_quarantine(spark, "replay_silver", "replay_quarantine", scratch)
        amounts = {r["order_id"]: r["order_value_usd"] for r in spark.table("replay_silver").collect()}
        assert amounts == {"a": 12.5, "b": 7.0, "e": 5.0}
        assert _rows(spark.table("replay_quarantine"), QUARANTINE_COLUMNS) == kept


# --- marts ----------------------------------------------------------------------------


def test_a_later_load_reads_past_the_mark_before_it_builds_features(spark, small_dir):
    events = jobs.table(spark, small_dir, "silver_orders")
    plan = feature_mart(events, restaurant_ops_metrics(events), F.lit(at(1)))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(event_ts,2024-01-01" in plan


def test_a_failed_load_leaves_the_mart_as_it_was(spark, scratch, monkeypatch):
    events = silver(spark, [{"order_id": "a", "event_ts": at(1)}])
    before = _rows(refresh.load_feature_mart(spark, events, restaurant_ops_metrics(events), scratch, name="mart_that_fails"))
    later = events.unionByName(silver(spark, [{"order_id": "b", "event_ts": at(2), "eta_minutes": 1}]))
    broken = restaurant_ops_metrics(later).withColumn("cancel_rate", F.raise_error(F.lit("broken")).cast("double"))
    with pytest.raises(Exception, match="broken"):
        refresh.load_feature_mart(spark, later, broken, scratch, name="mart_that_fails")
    assert _rows(spark.table("mart_that_fails")) == before


def test_online_features_equal_those_of_events_at_that_time(spark, mid_dir):
    now = upkeep.SERVED_AT
    served = {r["entity_id"]: r for r in upkeep.online_feature_store(spark, mid_dir, name="served_in_test").filter("entity_type = 'restaurant'").collect()}
    past = jobs.table(spark, mid_dir, "silver_orders").filter(F.col("event_ts") < F.lit(now).cast("timestamp"))
    probes = silver(spark, [{"order_id": f"probe {r}", "restaurant_id": r, "event_ts": now, "driver_id": None} for r in served])
    both = past.unionByName(probes)
    counts = {r["restaurant_id"]: r["restaurant_open_orders"] for r in point_in_time_counts(both).filter("order_id like 'probe %'").collect()}
    assert counts == {r: row["active_orders"] for r, row in served.items()}
    for r in point_in_time_features(both, restaurant_ops_metrics(both)).filter("order_id like 'probe %'").collect():
        row = served[r["restaurant_id"]]
        assert [r[c] for c in ("on_time_rate", "last_hour_cancel_rate", "last_hour_avg_eta")] == pytest.approx(
            [row[c] for c in ("on_time_rate", "last_hour_cancel_rate", "last_hour_avg_eta")]
        )
    again = upkeep.online_feature_store(spark, mid_dir, name="served_in_test")
    assert spark.table("served_in_test").count() == again.count()


# --- monitoring -----------------------------------------------------------------------


def same(x: float | None, y: float | None) -> bool:
    return x is y is None or None not in (x, y) and math.isclose(x, y, rel_tol=1e-9)


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_latencies_stay_within_one_point_of_rank(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    hours: dict[dt.datetime, list] = {}
    for r in contracts.with_event_time(jobs.table(spark, data_dir, "bronze_orders")).collect():
        late = None if r["event_ts_parsed"] is None else (r["_ingested_at"] - r["event_ts_parsed"]).total_seconds()
        hours.setdefault(r["_ingested_at"].replace(minute=0, second=0, microsecond=0), []).append(late)
    found = {r["hour_start"]: r for r in upkeep.landing_latency_hourly(spark, data_dir).collect()}
    assert found.keys() == hours.keys()
    for hour, values in hours.items():
        row, timed = found[hour], sorted(v for v in values if v is not None)
        assert (row["landed_rows"], row["timed_rows"]) == (len(values), len(timed))
        if not timed:
            assert row["max_seconds"] is None and row["p50_seconds"] is None and row["within_minute_share"] is None
            continue
        assert row["max_seconds"] == pytest.approx(timed[-1]) and row["within_minute_share"] == sum(v <= 60 for v in timed) / len(timed)
        for p in (50, 95, 99):
            low, high = (timed[max(-(-(p + d) * len(timed) // 100), 1) - 1] for d in (-1, 1))
            assert low - 1e-6 <= row[f"p{p}_seconds"] <= high + 1e-6


JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_drift_counts_every_field_and_type(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    expected: dict[tuple, int] = {}
    for r in jobs.table(spark, data_dir, "order_messages").collect():
        try:
            payload = json.loads(bytes(r["value"] or b"").decode("utf-8"))
        except ValueError:
            continue
        for name, value in payload.items() if isinstance(payload, dict) else ():
            key = (name, JSON_TYPES[type(value)])
            expected[key] = expected.get(key, 0) + 1
    found = {(r["field_name"], r["json_type"]): r for r in upkeep.payload_schema_drift(spark, data_dir).collect()}
    assert {key: r["messages"] for key, r in found.items()} == expected
    assert found["order_value_usd", "string"]["verdict"] == "mismatch" and found["order_id", "string"]["verdict"] == "declared"
    assert found["app_version", "string"]["verdict"] == "undeclared"


# --- scoring --------------------------------------------------------------------------


def test_predictions_beat_the_mean_and_ignore_later_events(spark, request):
    data_dir = f"{os.path.dirname(request.getfixturevalue('mid_dir'))}/sf0.1"
    events = jobs.table(spark, data_dir, "silver_orders")
    predicted = {r["order_id"]: r for r in upkeep.eta_batch_scoring(spark, data_dir).collect()}
    created = scoring.created_orders(events, scoring.CUTOFF)
    assert len(predicted) == created.count()
    actual = order_deliveries(events).collect()
    cutoff = scoring.CUTOFF.replace(tzinfo=None)
    learned = [r["delivery_minutes"] for r in actual if r["delivered_ts"] < cutoff and r["order_id"] not in scoring.PLACEHOLDERS]
    scored = [r for r in actual if r["order_id"] in predicted]
    assert len(learned) > 1000 and len(scored) > 900
    mean = sum(learned) / len(learned)
    error = sum(abs(predicted[r["order_id"]]["predicted_minutes"] - r["delivery_minutes"]) for r in scored)
    assert error <= 0.8 * sum(abs(mean - r["delivery_minutes"]) for r in scored)


def test_scoring_without_deliveries_or_later_news(spark, scratch):
    # Made-up orders: forty delivered before the cutoff, two created after it.
    day = [{"order_id": f"o{i}", "status": s, "event_ts": at(h, i), "eta_minutes": 20 + i} for i in range(40) for h, s in ((1, "CREATED"), (2, "DELIVERED"))]
    new = [{"order_id": "n1", "event_ts": at(20)}, {"order_id": "n2", "event_ts": at(21), "eta_minutes": None, "restaurant_id": None}]
    assert scoring.save_delivery_model(silver(spark, day), f"{scratch}/model")
    created = scoring.created_orders(silver(spark, new), at(12))
    now = _rows(scoring.predict_deliveries(created, f"{scratch}/model"))
    later = silver(spark, [*new, {"order_id": "n1", "event_ts": at(22), "eta_minutes": 1}, {"order_id": "n1", "status": "DELIVERED", "event_ts": at(23)}])
    assert _rows(scoring.predict_deliveries(scoring.created_orders(later, at(12)), f"{scratch}/model")) == now
    assert all(r[2] > 0 for r in now)
    assert not scoring.save_delivery_model(silver(spark, new), f"{scratch}/none")
    assert {r[2:] for r in _rows(scoring.predict_deliveries(created, None))} == {(None, None)}


# --- parsing and empty tables -----------------------------------------------------------


def test_only_one_complete_json_object_is_read(spark):
    good = ['{"order_id": "a"}', ' {"order_id": "a", "_end": "x"}\n']
    bad = ['{"order_id":"a"}] junk {}', '{"order_id":"a"}],[{"b":1}', "{'order_id':'a'}", '{"order_id":"a","lat":NaN}', '{"order_id":"a"},{}', '{"order_id":"a"} {}']
    parsed = ingest.land_messages(messages(spark, [t.encode() for t in good + bad])).orderBy("offset").collect()
    assert [r["order_id"] for r in parsed] == ["a"] * len(good) + [None] * len(bad)


def test_iso_forms(spark):
    noon = dt.datetime(2025, 6, 3, 12)
    texts = ["2025-06-03T14:00:00+02", "2025-06-03T14:00+0200", "2025-06-03 13:30:00,000+01:30", "2025-06-03T12:00:00Z", "2025-06-03T12:00"]
    bad = ["2025-06-03T12:00:00+2", "2025-06-31T12:00:00Z", "2025-06-03", "2025-06-03T12:00:00 Z"]
    found = spark.createDataFrame([(t,) for t in texts + bad], "t string").select(parse_iso_instant(F.col("t"))).collect()
    assert [r[0] for r in found] == [noon] * len(texts) + [None] * len(bad)


PARTITIONED = ["restaurant_ops_metrics", "ops_metrics_after_merge", "partitioned_overwrite", "external_table_refresh", "materialize_model"]
NEW = ["silver_compaction", "quarantine_replay", "feature_mart_growth", "online_feature_store", "payload_schema_drift", "gold_restatement",
       "landing_latency_hourly", "order_lifecycle_facts", "eta_batch_scoring", "stalled_order_alerts", "driver_workload_daily", "order_demand_forecast", "delivery_zones"]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", PARTITIONED + NEW)
def test_empty_tables_give_no_rows(spark, empty_dir, name):
    job = next(getattr(m, name) for m in (jobs, planning, streams, upkeep) if hasattr(m, name))
    assert job(spark, empty_dir).collect() == []


def test_partitions_that_are_all_late(spark, scratch, small_dir):
    late = spark.read.parquet(f"{small_dir}/silver_orders.parquet").filter(F.col("event_ts") >= F.lit(dt.datetime(2025, 6, 7, tzinfo=UTC)).cast("timestamp"))
    late.write.parquet(f"{scratch}/silver_orders.parquet")
    assert jobs.partitioned_overwrite(spark, scratch).isEmpty()
    assert jobs.external_table_refresh(spark, scratch).count() == jobs.restaurant_ops_metrics(spark, scratch).count() > 0
