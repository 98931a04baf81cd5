"""Hand-worked cases for the row contract, parsing, keyed loads, metrics and features."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from orderlake.operators import contracts, features, ingest, keyed, metrics, quality
from orderlake.operators.joins import interval_join
from orderlake.plans.refresh import gold_freshness
from orderlake.streaming.refine import refine
from rows import DAY, UTC, at, bronze, messages, silver


def _by(df, *cols):
    return [r.asDict() for r in df.orderBy(*cols).collect()]


# --- contract -----------------------------------------------------------------


def test_contract_places_every_row_once_with_all_reasons(spark):
    # Made-up rows: one valid and one broken in each way the contract knows.
    rows = bronze(
        spark,
        [
            {"order_id": "ok"},
            {"order_id": "zero", "order_value_usd": 0.0},
            {"order_id": "", "status": None},
            {"order_id": "nan", "order_value_usd": float("nan")},
            {"order_id": "big", "order_value_usd": 25000.0},
            {"order_id": None},
            {"order_id": "nocust", "customer_id": None},
            {"order_id": "badts", "event_ts": "not-a-timestamp"},
            {"order_id": "neg", "order_value_usd": -5.0},
            {"order_id": "noamount", "order_value_usd": None},
            {
                "order_id": None, "customer_id": None, "restaurant_id": None, "status": None,
                "order_value_usd": None, "eta_minutes": None, "event_ts": None, "raw_value": "{oops",
            },
        ],
    )
    valid = contracts.contract_filter(rows)
    rejected = contracts.quarantine_split(rows)
    assert valid.count() + rejected.count() == rows.count()
    assert sorted(r.order_id for r in valid.collect()) == ["", "big", "nan", "ok", "zero"]
    reasons = {r.offset: r._reject_reason for r in rejected.collect()}
    assert reasons == {
        5: "null_order_id",
        6: "null_customer_id",
        7: "bad_event_ts",
        8: "negative_order_value",
        9: "null_order_value",
        10: "null_order_id,null_customer_id,bad_event_ts,null_order_value",
    }
    assert valid.columns[-1] == "event_ts" and dict(valid.dtypes)["event_ts"] == "timestamp"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-06-03T10:00:00.5+02:00", dt.datetime(2025, 6, 3, 8, 0, 0, 500000, tzinfo=UTC)),
        ("2025-06-03T10:00:00Z", dt.datetime(2025, 6, 3, 10, tzinfo=UTC)),
        ("2025-06-03T10:00:00", dt.datetime(2025, 6, 3, 10, tzinfo=UTC)),
        ("2025-06-03T10:00:00.123456+00:00", dt.datetime(2025, 6, 3, 10, 0, 0, 123456, tzinfo=UTC)),
        ("2025-06-03T10:00:00.123-05:30", dt.datetime(2025, 6, 3, 15, 30, 0, 123000, tzinfo=UTC)),
        ("2025-06-31T12:00:00+00:00", None),
        ("2025-02-29T12:00:00+00:00", None),
        ("0000-00-00 00:00:00", None),
        ("n/a", None),
        ("TBD", None),
        ("", None),
        (None, None),
        ("2024", None),
        ("10:00:00", None),
        ("2025-06-03T24:00:00Z", None),
    ],
)
def test_event_time_parse(spark, text, expected):
    df = contracts.with_event_time(bronze(spark, [{"event_ts": text}]))
    got = df.select("event_ts_parsed").first()[0]
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) == expected.astimezone(UTC).replace(tzinfo=UTC) or got == expected


def test_payload_parse_is_strict_about_json_types(spark):
    # Made-up payloads covering each typing rule.
    payloads = [
        json.dumps({"order_id": "aé", "order_value_usd": 12, "eta_minutes": 30, "lat": 1.5}).encode(),
        b'{"order_id": 123, "order_value_usd": "1.5", "eta_minutes": 30.0, "status": " canceled "}',
        b'{"source": "x", "order_id": "b"',
        b"",
        None,
        b'{"customer_id": null, "status": "CREATED", "extra": {"order_id": "inner"}}',
        b'{"order_id": "c"} trailing',
        b' \n{"order_id": "d"}\n ',
    ]
    out = ingest.flatten_messages(messages(spark, payloads)).orderBy("offset").collect()
    assert (out[0].order_id, out[0].order_value_usd, out[0].eta_minutes, out[0].lat) == ("aé", 12.0, 30, 1.5)
    assert (out[1].order_id, out[1].order_value_usd, out[1].eta_minutes, out[1].status) == (None, None, None, " canceled ")
    for broken in out[2:5]:
        assert all(broken[c] is None for c in ["order_id", "source", "status", "order_value_usd"])
    assert (out[5].customer_id, out[5].status, out[5].order_id) == (None, "CREATED", None)
    assert out[6].order_id is None and out[7].order_id == "d"


def test_landing_keeps_every_message_and_decodes_text(spark):
    # Made-up messages, including a tombstone and an empty value.
    msgs = messages(spark, [b'{"order_id": "x"}', None, b""], key=None)
    landed = ingest.land_messages(msgs, dt.datetime(2024, 1, 2, tzinfo=UTC)).orderBy("offset").collect()
    assert [r.raw_value for r in landed] == ['{"order_id": "x"}', None, ""]
    assert [r.order_id for r in landed] == ["x", None, None]
    assert all(r.kafka_key is None for r in landed)
    assert {r._ingested_at for r in landed} == {dt.datetime(2024, 1, 2)}


def test_encode_round_trips_through_landing(spark):
    # Made-up events with NULL fields and a non-ASCII status text.
    events = silver(
        spark,
        [
            {"order_id": "o1", "driver_id": None, "event_ts": at(10, 0, 0, 5)},
            {"order_id": "o2", "restaurant_id": "", "status": "stätus", "lat": None},
            {"order_id": "o3", "restaurant_id": None},
        ],
    )
    encoded = ingest.encode_messages(events).orderBy("offset").collect()
    assert encoded[0].key == b"r1" and encoded[1].key is None and encoded[2].key is None
    first = json.loads(encoded[0].value.decode("utf-8"))
    assert set(first) == {
        "order_id", "customer_id", "restaurant_id", "driver_id", "status", "order_value_usd",
        "eta_minutes", "lat", "lng", "event_ts", "source",
    }
    assert first["driver_id"] is None and first["event_ts"] == "2024-01-01T10:00:00.000005+00:00"
    back = ingest.flatten_messages(
        spark.createDataFrame(
            [(r.key, r.value, "orders", 0, r.offset, DAY) for r in encoded],
            "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
        )
    ).orderBy("offset").collect()
    assert back[1].status == "stätus" and back[1].lat is None and back[0].eta_minutes == 30


# --- deduplication and keyed loads ---------------------------------------------------


def test_latest_landed_row_wins_and_ties_break_by_position(spark):
    t0 = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    rows = bronze(
        spark,
        [
            {"order_id": "o1", "offset": 1, "_ingested_at": t0, "kafka_ts": t0},
            {"order_id": "o1", "offset": 2, "_ingested_at": t0, "kafka_ts": t0, "eta_minutes": 31},
            {"order_id": "o1", "status": None, "offset": 3},
            {"order_id": "o1", "status": None, "offset": 4},
        ],
    )
    out, _ = refine(rows)
    got = {(r.status, r.offset, r.eta_minutes) for r in out.collect()}
    assert got == {("CREATED", 2, 31), (None, 4, 30)}


def test_upsert_replaces_whole_rows_null_safely_and_is_idempotent(spark):
    target = silver(
        spark,
        [
            {"order_id": "o1", "status": "CREATED", "eta_minutes": 10},
            {"order_id": "o1", "status": None, "eta_minutes": 11},
            {"order_id": "o1", "status": None, "eta_minutes": 11},
            {"order_id": "o2", "status": "CREATED", "eta_minutes": 12},
            {"order_id": "o2", "status": "CREATED", "eta_minutes": 12},
        ],
    )
    source = silver(
        spark,
        [
            {"order_id": "o1", "status": "CREATED", "eta_minutes": 20, "event_ts": at(1)},
            {"order_id": "o1", "status": None, "eta_minutes": 21},
            {"order_id": "o3", "status": "ACCEPTED", "eta_minutes": 22},
        ],
    )
    once = keyed.upsert(target, source, ["order_id", "status"])
    twice = keyed.upsert(once, source, ["order_id", "status"])
    expected = sorted([("o1", "CREATED", 20), ("o1", None, 21), ("o2", "CREATED", 12), ("o2", "CREATED", 12), ("o3", "ACCEPTED", 22)], key=str)
    for df in (once, twice):
        assert sorted([(r.order_id, r.status, r.eta_minutes) for r in df.collect()], key=str) == expected


def test_incremental_merge_uses_a_strict_global_mark(spark):
    target = silver(spark, [{"order_id": "o1", "event_ts": at(10)}, {"order_id": "o2", "event_ts": at(11)}])
    source = silver(
        spark,
        [
            {"order_id": "o3", "event_ts": at(10, 30)},
            {"order_id": "o4", "event_ts": at(11)},
            {"order_id": "o5", "event_ts": at(11, 1)},
            {"order_id": "o1", "event_ts": at(11, 30)},
        ],
    )
    merged = keyed.incremental_merge(target, source, ["order_id"], "event_ts")
    got = sorted((r.order_id, r.event_ts.hour, r.event_ts.minute) for r in merged.collect())
    assert got == [("o1", 11, 30), ("o2", 11, 0), ("o5", 11, 1)]
    empty = target.limit(0)
    assert keyed.incremental_merge(empty, source, ["order_id"], "event_ts").count() == 4


# --- metrics and joins ---------------------------------------------------------------


def _g3(spark):
    return silver(
        spark,
        [
            {"order_id": "o1", "event_ts": at(10), "status": "CREATED", "order_value_usd": 10.0, "eta_minutes": 20},
            {"order_id": "o2", "event_ts": at(10, 30), "status": "CANCELED", "order_value_usd": 20.0, "eta_minutes": 30},
            {"order_id": "o3", "event_ts": at(10, 59, 59, 999999), "status": "DELIVERED", "order_value_usd": 30.0, "eta_minutes": 40},
            {"order_id": "o4", "event_ts": at(11), "status": "DELIVERED", "order_value_usd": 100.0, "eta_minutes": 50},
        ],
    )


def test_hourly_daily_and_interval_join(spark):
    events = _g3(spark)
    hourly = _by(metrics.restaurant_ops_metrics(events), "window_start")
    assert [(h["order_count"], h["avg_order_value"], h["canceled_count"], h["avg_eta_minutes"]) for h in hourly] == [
        (3, 20.0, 1, 30.0),
        (1, 100.0, 0, 50.0),
    ]
    assert hourly[0]["cancel_rate"] == pytest.approx(1 / 3) and hourly[1]["cancel_rate"] == 0.0
    day = metrics.daily_rollup(metrics.restaurant_ops_metrics(events)).first()
    assert (day.total_orders, day.total_canceled, day.cancel_rate, day.avg_order_value, day.avg_eta_minutes) == (4, 1, 0.25, 60.0, 40.0)
    assert day.order_date == dt.datetime(2024, 1, 1)
    weighted = metrics.weighted_daily_rollup(events).first()
    assert (weighted.avg_order_value, weighted.avg_eta_minutes) == (40.0, 35.0)
    hourly_df = metrics.restaurant_ops_metrics(events)
    rows = events.select("order_id", "status", "restaurant_id", "event_ts")
    closed = interval_join(rows, hourly_df, "restaurant_id", "event_ts", "window_start", "window_end", ["window_start"], closed="both")
    half = interval_join(rows, hourly_df, "restaurant_id", "event_ts", "window_start", "window_end", ["window_start"], closed="left")
    assert closed.count() == 5 and half.count() == 4
    assert closed.filter("order_id = 'o4'").count() == 2


def test_interval_join_keeps_unmatched_and_null_key_rows_once(spark):
    events = silver(spark, [{"order_id": "x", "restaurant_id": None}, {"order_id": "y", "restaurant_id": "r9"}])
    hourly = metrics.restaurant_ops_metrics(_g3(spark))
    rows = events.select("order_id", "status", "restaurant_id", "event_ts")
    out = interval_join(rows, hourly, "restaurant_id", "event_ts", "window_start", "window_end", ["cancel_rate"])
    assert sorted((r.order_id, r.cancel_rate) for r in out.collect()) == [("x", None), ("y", None)]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.5,), (0.125,)], "x double")
    got = [r[0] for r in df.select(metrics.decimal_round(F.col("x"), 2)).collect()]
    assert got == [1.01, -1.01, 2.5, 0.13]


# --- lifecycle features ------------------------------------------------------------


def _g4(spark):
    plan = [
        (0, "a", "CREATED"), (5, "a", "ACCEPTED"), (10, "b", "CREATED"), (12, "b", "ACCEPTED"),
        (15, "a", "PICKED_UP"), (30, "b", "PICKED_UP"), (40, "a", "DELIVERED"), (55, "b", "DELIVERED"),
    ]
    eta = {"a": 50, "b": 30}
    return silver(
        spark,
        [
            {
                "order_id": o, "status": s, "event_ts": at(10, m), "eta_minutes": eta[o],
                "driver_id": None if s == "CREATED" else "d1",
            }
            for m, o, s in plan
        ],
    )


def test_reference_features_on_a_lifecycle(spark):
    feats = _by(features.eta_model_features(_g4(spark)), "event_ts")
    got = [(f["driver_active_orders"], f["restaurant_open_orders"], f["restaurant_on_time_rate_rolling"]) for f in feats]
    assert got == [
        (0, 4, 0.8), (4, 4, 0.8), (0, 4, 0.0), (4, 4, 0.0), (4, 4, 0.8), (4, 4, 0.0), (4, 4, 0.8), (4, 4, 0.0),
    ]


def test_point_in_time_features_on_a_lifecycle(spark):
    events = _g4(spark)
    counts = _by(features.point_in_time_counts(events), "event_ts")
    assert [(c["driver_active_orders"], c["restaurant_open_orders"]) for c in counts] == [
        (0, 0), (0, 1), (0, 1), (1, 2), (2, 2), (2, 1), (2, 0), (1, 0),
    ]
    pit = _by(features.point_in_time_features(events, metrics.restaurant_ops_metrics(events)), "event_ts")
    assert [p["on_time_rate"] for p in pit] == [0.8] * 7 + [0.0]
    report = quality.run_checks(events, [quality.unique(["order_id"]), quality.unique(["order_id", "status"])])
    assert [(r.measure, r.passed) for r in report.collect()] == [(6.0, False), (0.0, True)]


def test_point_in_time_counts_do_not_change_when_later_events_arrive(spark):
    events = _g4(spark)
    later = events.unionByName(
        silver(spark, [{"order_id": "c", "status": "ACCEPTED", "driver_id": "d1", "event_ts": at(12)}])
    )
    before = {(r.order_id, r.status): r for r in features.point_in_time_counts(events).collect()}
    after = {(r.order_id, r.status): r for r in features.point_in_time_counts(later).collect()}
    for k, r in before.items():
        assert (after[k].driver_active_orders, after[k].restaurant_open_orders) == (
            r.driver_active_orders, r.restaurant_open_orders,
        )


def test_trailing_frame_edge_spans_many_hours(spark):
    # 51 deliveries every 7 minutes: the first late, the rest on time.
    rows = [
        {"order_id": f"o{i:03d}", "status": "DELIVERED", "eta_minutes": 46 if i == 0 else 45,
         "event_ts": DAY + dt.timedelta(minutes=7 * i)}
        for i in range(51)
    ]
    rates = _by(features.trailing_rate(silver(spark, rows)), "event_ts")
    got = [r["restaurant_on_time_rate_rolling"] for r in rates]
    assert got[0] is None and got[1] == 0.0 and got[49] == pytest.approx(48 / 49) and got[50] == 1.0
    feats = _by(features.eta_model_features(silver(spark, rows)), "event_ts")
    assert feats[0]["restaurant_on_time_rate_rolling"] == 0.8


def test_trailing_rate_matches_a_plain_window_on_a_hot_restaurant(spark):
    from pyspark.sql import Window

    # Made-up deliveries: one restaurant holds most rows, with NULL ETAs and equal times.
    rows = []
    for i in range(600):
        rest = "hot" if i % 5 else f"r{i % 3}"
        eta = None if i % 17 == 0 else 30 + (i * 7) % 30
        rows.append({"order_id": f"o{i:04d}", "restaurant_id": rest, "status": "DELIVERED",
                     "eta_minutes": eta, "event_ts": DAY + dt.timedelta(minutes=(i * 13) % 997)})
    df = silver(spark, rows)
    ours = {r.order_id: r.restaurant_on_time_rate_rolling for r in features.trailing_rate(df).collect()}
    w = Window.partitionBy("restaurant_id").orderBy("event_ts", "order_id").rowsBetween(-49, -1)
    flag = F.when(F.col("eta_minutes").isNotNull(), (F.col("eta_minutes") <= 45).cast("int"))
    plain = {r.order_id: r.rate for r in df.select("order_id", F.avg(flag).over(w).alias("rate")).collect()}
    assert ours == plain


# --- checks --------------------------------------------------------------------------


def test_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    r = quality.run_checks(df, [quality.unique(["k"])]).first()
    assert (r.check_name, r.measure, r.passed) == ("unique:k", 3.0, False)
    ok = spark.createDataFrame([(0.0,), (10000.0,), (None,)], "v double")
    bad = spark.createDataFrame([(-0.01,), (10000.01,), (float("nan"),)], "v double")
    assert quality.run_checks(ok, [quality.between("v", 0, 10000)]).first().passed
    assert quality.run_checks(bad, [quality.between("v", 0, 10000)]).first().measure == 3.0
    now = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    for delta, passes in [(dt.timedelta(minutes=60), True), (dt.timedelta(minutes=60, seconds=1), False), (-dt.timedelta(hours=1), True)]:
        ts = spark.createDataFrame([(now - delta,)], "t timestamp")
        assert quality.run_checks(ts, [quality.freshness("t", 60, now)]).first().passed is passes
    empty = silver(spark, []).limit(0)
    report = quality.run_checks(empty, quality.order_suite(now)).collect()
    assert [r.passed for r in report] == [True, True, True, True, False]
    assert report[-1].detail == "no rows found" and report[-1].measure is None


def test_gate_raises_naming_every_failed_check(spark):
    events = _g4(spark)
    report = quality.run_checks(events, quality.order_suite(dt.datetime(2024, 1, 2, tzinfo=UTC)))
    seen = []
    with pytest.raises(quality.QualityGateError) as failure:
        quality.assert_passes(report, emit=seen.append)
    assert failure.value.failed == ["unique:order_id", "freshness:event_ts"]
    assert len(seen) == 5


def test_source_freshness_grades(spark):
    now = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    grades = []
    for minutes in (10, 45, 180):
        feats = spark.createDataFrame([(now - dt.timedelta(minutes=minutes),)], "event_ts timestamp")
        hourly = spark.createDataFrame([(now - dt.timedelta(minutes=minutes),)], "window_end timestamp")
        out = {r.source_name: r.status for r in gold_freshness(feats, hourly, now).collect()}
        grades.append(out["eta_model_features"])
    assert grades == ["pass", "warn", "error"]
    empty = spark.createDataFrame([], "event_ts timestamp")
    out = {r.source_name: r for r in gold_freshness(empty, empty.withColumnRenamed("event_ts", "window_end"), now).collect()}
    assert out["eta_model_features"].status == "error" and out["eta_model_features"].age_minutes is None


def test_mart_tests_count_repeated_values_not_rows(spark):
    mart = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, 1), (None, None)], "order_id string, eta_minutes int")
    daily = spark.createDataFrame([(None, 0.5), ("r", 1.5)], "restaurant_id string, cancel_rate double")
    out = {r.test_name: (r.failures, r.passed) for r in quality.column_tests(mart, daily).collect()}
    assert out == {
        "fct_eta_features.order_id.unique": (1, False),
        "fct_eta_features.order_id.not_null": (2, False),
        "fct_eta_features.eta_minutes.not_null": (1, False),
        "dim_restaurant_daily_performance.restaurant_id.not_null": (1, False),
        "dim_restaurant_daily_performance.cancel_rate.accepted_range": (1, False),
    }


def test_next_in_group_matches_lead_on_a_hot_group(spark):
    from pyspark.sql import Window

    from orderlake.functions.timeparse import hour_start
    from orderlake.operators.sequence import next_in_group

    # Made-up times: one group holds most rows and spans many hour buckets; one group is NULL.
    rows = [
        ("hot" if i % 4 else (None if i % 8 == 0 else f"g{i % 3}"), DAY + dt.timedelta(minutes=11 * i + (i % 7)))
        for i in range(500)
    ]
    df = spark.createDataFrame(rows, "g string, t timestamp")
    ours = {(r.g, r.t): r.nxt for r in next_in_group(df, ["g"], "t", hour_start(F.col("t")), "nxt").collect()}
    plain = {
        (r.g, r.t): r.nxt
        for r in df.select("g", "t", F.lead("t").over(Window.partitionBy("g").orderBy("t")).alias("nxt")).collect()
    }
    assert ours == plain
