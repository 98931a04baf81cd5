"""Jobs without reference SQL: round trips, brute-force counts and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from orderlake.operators import ingest
from orderlake.plans import jobs, streams
from orderlake.schemas import BRONZE_COLUMNS, SILVER_COLUMNS
from orderlake.streaming.refine import refine

UTC = dt.timezone.utc


def _rows(df, cols):
    return sorted([tuple(r[c] for c in cols) for r in df.select(*cols).collect()], key=repr)


def test_landing_stream_equals_batch_landing(spark, small_dir):
    landed = streams.bronze_ingest(spark, small_dir)
    batch = ingest.land_messages(jobs.table(spark, small_dir, "order_messages"))
    cols = BRONZE_COLUMNS[:-1]
    assert _rows(landed, cols) == _rows(batch, cols)
    assert landed.filter(F.col("_ingested_at").isNull() | (F.col("_ingested_at") < F.col("kafka_ts"))).count() == 0
    resumed = streams.stream_checkpoint_resume(spark, small_dir)
    assert _rows(resumed, cols) == _rows(landed, cols)


def test_messages_to_silver_equals_refining_the_landed_messages(spark, small_dir):
    streamed = streams.messages_to_silver(spark, small_dir)
    silver, _ = refine(ingest.land_messages(jobs.table(spark, small_dir, "order_messages")))
    cols = [c for c in SILVER_COLUMNS if c != "_ingested_at"]
    assert _rows(streamed, cols) == _rows(silver, cols)
    assert streamed.groupBy("order_id", "status").count().filter("count > 1").count() == 0


def test_envelope_decodes_exactly_with_a_fixed_clock(spark, small_dir):
    clock = dt.datetime(2025, 7, 1, tzinfo=UTC)
    out = jobs.envelope_lineage(spark, small_dir, ingested_at=clock)
    raw = jobs.table(spark, small_dir, "order_messages").collect()
    expected = sorted(
        (
            (
                None if r.key is None else bytes(r.key).decode("utf-8"),
                None if r.value is None else bytes(r.value).decode("utf-8"),
                r.partition,
                r.offset,
            )
            for r in raw
        ),
        key=repr,
    )
    got = sorted(((r.kafka_key, r.raw_value, r.partition, r.offset) for r in out.collect()), key=repr)
    assert got == expected
    assert {r._ingested_at for r in out.select("_ingested_at").distinct().collect()} == {dt.datetime(2025, 7, 1)}


def test_encoded_messages_parse_back_to_the_silver_rows(spark, small_dir):
    fields = ["order_id", "customer_id", "restaurant_id", "driver_id", "status", "order_value_usd",
              "eta_minutes", "lat", "lng", "source"]

    def decoded(msg):
        payload = json.loads(bytes(msg.value).decode("utf-8"))
        when = dt.datetime.fromisoformat(payload["event_ts"]).astimezone(UTC).replace(tzinfo=None)
        key = None if msg.key is None else bytes(msg.key).decode("utf-8")
        return (msg.partition, msg.offset, key, when, *[payload[f] for f in fields])

    def expected(row):
        key = None if row.restaurant_id in (None, "") else row.restaurant_id
        return (row.partition, row.offset, key, row.event_ts, *[row[f] for f in fields])

    got = sorted((decoded(m) for m in jobs.keyed_json_encode(spark, small_dir).collect()), key=repr)
    want = sorted((expected(r) for r in jobs.table(spark, small_dir, "silver_orders").collect()), key=repr)
    assert got == want


def test_approximate_profiles_stay_within_five_percent(spark, mid_dir):
    messages = jobs.table(spark, mid_dir, "order_messages")
    exact = messages.agg(
        F.count_distinct("key").alias("keys"), F.count_distinct("value").alias("values"), F.count(F.lit(1)).alias("n")
    ).first()
    approx = jobs.approx_table_profile(spark, mid_dir).first()
    assert approx.row_count == exact.n
    assert abs(approx.approx_distinct_keys - exact.keys) <= 0.05 * exact.keys
    assert abs(approx.approx_distinct_values - exact.values) <= 0.05 * exact.values
    silver = jobs.table(spark, mid_dir, "silver_orders")
    truth = silver.groupBy("restaurant_id", F.window("event_ts", "1 hour").start.alias("window_start")).agg(
        F.count_distinct("order_id").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    est = jobs.approx_distinct_orders_hourly(spark, mid_dir)
    joined = est.join(truth, ["restaurant_id", "window_start"], "full").collect()
    assert len(joined) == truth.count()
    for r in joined:
        assert r.event_rows == r.rows and r.approx_orders <= r.event_rows
        assert abs(r.approx_orders - r.exact) <= 0.05 * r.exact


def test_eta_model_beats_the_quoted_eta_on_held_out_orders(spark, mid_dir):
    report = {r.model: r for r in jobs.eta_model_training(spark, mid_dir).collect()}
    model, baseline = report["linear_regression"], report["quoted_eta"]
    assert model.test_rows > 100 and model.train_rows > 3 * model.test_rows
    assert model.rmse < baseline.rmse


def test_day_by_day_backfill_ends_with_each_orders_latest_event(spark, small_dir):
    mart = jobs.daily_incremental_backfill(spark, small_dir)
    silver = jobs.table(spark, small_dir, "silver_orders")
    latest = {r.order_id: r.ts for r in silver.groupBy("order_id").agg(F.max("event_ts").alias("ts")).collect()}
    got = {r.order_id: r.event_ts for r in mart.collect()}
    assert mart.count() == len(got) == len(latest)
    assert got == latest


def test_lookback_load_keeps_one_latest_row_per_order(spark, small_dir):
    mart = jobs.incremental_mart_lookback(spark, small_dir)
    assert mart.count() == mart.select("order_id").distinct().count()
    silver = jobs.table(spark, small_dir, "silver_orders")
    reread_from = silver.agg(F.max("event_ts")).first()[0] - dt.timedelta(hours=2)
    merged = jobs.keyed_upsert(spark, small_dir)
    latest = {r.order_id: r.ts for r in merged.groupBy("order_id").agg(F.max("event_ts").alias("ts")).collect()}
    first = {r.order_id: r.ts for r in silver.groupBy("order_id").agg(F.max("event_ts").alias("ts")).collect()}
    got = {r.order_id: r.event_ts for r in mart.collect()}
    for order, ts in latest.items():
        if ts > reread_from:
            assert got[order] == ts
        else:
            assert got.get(order) == first.get(order)


def test_full_refresh_reports_each_stage_and_stops_at_a_failed_gate(spark, small_dir):
    report = {r.stage: r for r in jobs.full_refresh_from_messages(spark, small_dir).collect()}
    assert report["bronze"].rows == jobs.table(spark, small_dir, "order_messages").count()
    assert report["silver"].rows + report["quarantine"].rows <= report["bronze"].rows
    if report["gate"].status == "failed":
        assert report["gold"].status == "skipped" and report["gate"].detail
    else:
        assert report["mart_tests"].status in ("ok", "failed")


def test_gated_refresh_writes_nothing_when_the_gate_fails(spark, small_dir):
    before = {t.name for t in spark.catalog.listTables()}
    report = {r.check_name: r.passed for r in jobs.gated_refresh(spark, small_dir).collect()}
    assert len(report) == 5
    if not all(report.values()):
        after = {t.name for t in spark.catalog.listTables()}
        assert after - before <= set()


def test_training_rows_take_features_as_of_each_orders_creation(spark, small_dir):
    rows = jobs.point_in_time_training_set(spark, small_dir)
    assert rows.count() == rows.select("order_id").distinct().count()
    counts = {
        (r.order_id, r.event_ts): (r.driver_active_orders, r.restaurant_open_orders)
        for r in jobs.point_in_time_counts(spark, small_dir).filter("status = 'CREATED'").collect()
    }
    silver = jobs.table(spark, small_dir, "silver_orders")
    delivered = {r.order_id for r in silver.filter("status = 'DELIVERED'").select("order_id").collect()}
    for r in rows.collect():
        assert r.order_id in delivered and r.delivery_minutes >= 0
        assert counts[(r.order_id, r.created_ts)] == (r.driver_active_orders, r.restaurant_open_orders)


def test_refresh_publishes_everything_when_the_gate_passes(spark, scratch):
    from orderlake.plans import refresh
    from rows import at, silver

    # Made-up Silver rows that pass every check: unique order ids, amounts in range, fresh.
    events = silver(
        spark,
        [
            {"order_id": f"o{i}", "status": s, "event_ts": at(10, 5 * i), "driver_id": "d1", "eta_minutes": 30 + i}
            for i, s in enumerate(["CREATED", "ACCEPTED", "PICKED_UP", "DELIVERED", "CANCELED", "DELIVERED"])
        ],
    )
    now = dt.datetime(2024, 1, 1, 11, 0, tzinfo=UTC)
    spark.sql(f"DROP VIEW IF EXISTS {refresh.FEATURE_MART_TABLE}")
    result = refresh.run_refresh(spark, events, scratch, now)
    assert all(r.passed for r in result.report.collect())
    assert result.metrics.count() == 1 and result.features.count() == 6
    assert result.feature_mart.count() == 6 and result.daily_mart.count() == 1
    assert {r.test_name: r.passed for r in result.tests.collect()} == {
        "fct_eta_features.order_id.unique": True,
        "fct_eta_features.order_id.not_null": True,
        "fct_eta_features.eta_minutes.not_null": True,
        "dim_restaurant_daily_performance.restaurant_id.not_null": True,
        "dim_restaurant_daily_performance.cancel_rate.accepted_range": True,
    }
    for name in (refresh.METRICS_TABLE, refresh.FEATURES_TABLE, refresh.FEATURE_MART_TABLE, refresh.DAILY_MART_TABLE):
        assert spark.catalog.tableExists(name)
    assert spark.table(refresh.STAGED_METRICS_VIEW).count() == 1
    assert spark.table(refresh.STAGED_FEATURES_VIEW).columns[-1] == "event_ts"
    later = silver(spark, [{"order_id": "o9", "status": "CREATED", "event_ts": at(10, 50)}])
    mart = refresh.load_feature_mart(spark, events.unionByName(later), result.metrics, scratch)
    assert mart.count() == 7


def test_leak_free_eta_model_beats_the_quoted_eta_on_held_out_orders(spark, mid_dir):
    report = {r.model: r for r in jobs.eta_model_training_point_in_time(spark, mid_dir).collect()}
    model, baseline = report["linear_regression"], report["quoted_eta"]
    assert model.test_rows > 100 and model.rmse < baseline.rmse
