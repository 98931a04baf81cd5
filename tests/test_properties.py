"""Invariants over generated rows (hypothesis): placement, idempotence, batch splits."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.operators import contracts, features, keyed
from orderlake.schemas import SILVER_COLUMNS
from orderlake.streaming.refine import RefineBatchWriter, read_quarantine, read_silver, refine
from rows import DAY, bronze, silver

# Each example runs Spark jobs, so examples are few and failures are not shrunk.
SETTINGS = settings(
    max_examples=5,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)

# Made-up field pools, odd values included: empty and placeholder ids, lower-case
# status, NaN and negative amounts, unparseable and offset times.
ORDER_IDS = st.sampled_from(["o1", "o2", "", "00000000-0000-0000-0000-000000000000", None])
STATUSES = st.sampled_from(["CREATED", "ACCEPTED", "PICKED_UP", "DELIVERED", "CANCELED", "canceled", None])
AMOUNTS = st.sampled_from([None, -1.0, 0.0, 12.5, 25000.0, float("nan")])
TIMES = st.sampled_from(
    ["2024-01-01T10:00:00Z", "2024-01-01T10:30:00.5+02:00", "2024-01-01T11:00:00", "n/a", "", None, "2024-02-30T00:00:00Z"]
)

BRONZE_ROW = st.fixed_dictionaries(
    {
        "order_id": ORDER_IDS,
        "customer_id": st.sampled_from(["c1", "", None]),
        "status": STATUSES,
        "order_value_usd": AMOUNTS,
        "event_ts": TIMES,
        "eta_minutes": st.sampled_from([None, 20, 50]),
        "batch": st.integers(min_value=0, max_value=3),
    }
)


def _bronze(spark, rows):
    built = []
    for i, r in enumerate(rows):
        stamp = DAY + dt.timedelta(seconds=10 * r["batch"])
        built.append({k: v for k, v in r.items() if k != "batch"} | {"offset": i, "_ingested_at": stamp, "kafka_ts": stamp})
    return bronze(spark, built)


def _value(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _rows(df, cols):
    return sorted([tuple(_value(r[c]) for c in cols) for r in df.select(*cols).collect()], key=repr)


@SETTINGS
@given(st.lists(BRONZE_ROW, min_size=1, max_size=25))
def test_every_row_is_valid_or_rejected_exactly_once(spark, rows):
    df = _bronze(spark, rows)
    valid = contracts.contract_filter(df).count()
    rejected = contracts.quarantine_split(df)
    assert valid + rejected.count() == len(rows)
    assert rejected.filter(F.col("_reject_reason") == "").count() == 0


@SETTINGS
@given(st.lists(BRONZE_ROW, min_size=1, max_size=25), st.lists(BRONZE_ROW, min_size=0, max_size=10))
def test_upserting_twice_equals_upserting_once(spark, target_rows, source_rows):
    target, _ = refine(_bronze(spark, target_rows))
    source, _ = refine(_bronze(spark, source_rows))
    once = keyed.upsert(target, source, ["order_id", "status"])
    twice = keyed.upsert(once, source, ["order_id", "status"])
    assert _rows(once, SILVER_COLUMNS) == _rows(twice, SILVER_COLUMNS)


@SETTINGS
@given(st.lists(BRONZE_ROW, min_size=1, max_size=25), st.booleans())
def test_refining_in_landing_batches_equals_one_batch(spark, rows, retry_last):
    df = _bronze(spark, rows)
    folder = tempfile.mkdtemp(prefix="props-")
    writer = RefineBatchWriter(f"{folder}/silver", f"{folder}/quarantine")
    batches = sorted({r["batch"] for r in rows})
    for batch_id, b in enumerate(batches):
        writer(df.filter(F.col("_ingested_at") == DAY + dt.timedelta(seconds=10 * b)), batch_id)
    if retry_last:
        last = batches[-1]
        writer(df.filter(F.col("_ingested_at") == DAY + dt.timedelta(seconds=10 * last)), len(batches) - 1)
    whole_silver, whole_quarantine = refine(df)
    assert _rows(read_silver(spark, f"{folder}/silver"), SILVER_COLUMNS) == _rows(whole_silver, SILVER_COLUMNS)
    assert read_quarantine(spark, f"{folder}/quarantine").count() == whole_quarantine.count()


LIFECYCLE_ROW = st.fixed_dictionaries(
    {
        "order_id": st.sampled_from(["a", "b", "c", ""]),
        "status": st.sampled_from(["CREATED", "ACCEPTED", "PICKED_UP", "DELIVERED", "CANCELED", None]),
        "driver_id": st.sampled_from(["d1", "d2", None]),
        "restaurant_id": st.sampled_from(["r1", "r2", None]),
        "minute": st.integers(min_value=0, max_value=180),
    }
)


@SETTINGS
@given(st.lists(LIFECYCLE_ROW, min_size=1, max_size=20), st.lists(LIFECYCLE_ROW, min_size=1, max_size=8))
def test_later_events_never_change_earlier_point_in_time_counts(spark, early, late):
    def build(rows, offset_minutes):
        return silver(
            spark,
            [
                {k: v for k, v in r.items() if k != "minute"}
                | {"event_ts": DAY + dt.timedelta(minutes=r["minute"] + offset_minutes), "offset": 1000 * offset_minutes + i}
                for i, r in enumerate(rows)
            ],
        )

    first = build(early, 0)
    cutoff = DAY + dt.timedelta(minutes=181)
    both = first.unionByName(build(late, 181))
    cols = ["order_id", "status", "restaurant_id", "driver_id", "event_ts", "driver_active_orders", "restaurant_open_orders"]
    alone = _rows(features.point_in_time_counts(first), cols)
    within = _rows(features.point_in_time_counts(both).filter(F.col("event_ts") < F.lit(cutoff)), cols)
    assert alone == within
