"""Jobs for planning couriers and kitchen staff."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.operators import demand, workload, zones
from orderlake.plans import planning
from rows import DAY, at, silver

NEXT_DAY = DAY + dt.timedelta(days=1)


def test_work_is_split_at_midnight_and_overlaps_count_once(spark):
    rows = [
        {"order_id": "a", "status": "ACCEPTED", "driver_id": "d", "event_ts": at(23)},
        {"order_id": "a", "status": "ACCEPTED", "driver_id": "d", "event_ts": at(23)},
        {"order_id": "a", "status": "DELIVERED", "driver_id": "d", "event_ts": at(0, 30, day=NEXT_DAY)},
        {"order_id": "b", "status": "PICKED_UP", "driver_id": "d", "event_ts": at(23, 40)},
        {"order_id": "b", "status": None, "driver_id": "d", "event_ts": at(0, day=NEXT_DAY)},
        {"order_id": "c", "status": "ACCEPTED", "driver_id": "d", "event_ts": at(0, 30, day=NEXT_DAY)},
        {"order_id": "c", "status": "CANCELED", "driver_id": None, "event_ts": at(0, 50, day=NEXT_DAY)},
        {"order_id": "", "status": "ACCEPTED", "driver_id": "d", "event_ts": at(1)},
        {"order_id": "", "status": "DELIVERED", "driver_id": "d", "event_ts": at(2)},
        {"order_id": "e", "status": "ACCEPTED", "driver_id": "idle", "event_ts": at(5)},
    ]
    found = workload.driver_workload_daily(silver(spark, rows)).orderBy("day_start").drop("day_start").collect()
    assert [tuple(r) for r in found] == [("d", 2, 60.0, 80.0, 2), ("d", 2, 50.0, 50.0, 1)]


def test_later_orders_never_change_a_forecast(spark, mid_dir):
    orders = spark.read.parquet(f"{mid_dir}/silver_orders.parquet")
    start = planning.FORECAST_START
    known = orders.filter(F.col("event_ts") < F.lit(start).cast("timestamp"))
    full, early = (sorted(map(tuple, demand.order_demand_forecast(df, start).collect())) for df in (orders, known))
    assert [r[:2] for r in full] == [r[:2] for r in early]
    assert [r[2] for r in full] == pytest.approx([r[2] for r in early])


def test_forecast_beats_repeating_the_day_before(spark, large_dir):
    start = planning.FORECAST_START.replace(tzinfo=None)
    forecast = planning.order_demand_forecast(spark, large_dir).collect()
    created = spark.read.parquet(f"{large_dir}/silver_orders.parquet").filter("status = 'CREATED'")
    counts = Counter((r[0], r[1]) for r in created.select("restaurant_id", F.date_trunc("hour", "event_ts")).collect())
    day = dt.timedelta(days=1)
    errors = [0.0, 0.0]
    for restaurant, hour, expected in forecast:
        errors[0] += (expected - counts[restaurant, hour]) ** 2
        errors[1] += (counts[restaurant, hour - day] - counts[restaurant, hour]) ** 2
    assert {hour for _, hour, _ in forecast} == {start + dt.timedelta(hours=h) for h in range(24)}
    assert all(expected >= 0 for *_, expected in forecast)
    assert errors[0] <= 0.75 * errors[1]


def test_no_orders_before_start_give_no_forecast(spark):
    rows = [{"event_ts": at(5)}, {"status": "DELIVERED", "event_ts": at(1)}, {"restaurant_id": None, "event_ts": at(1)}]
    assert demand.order_demand_forecast(silver(spark, rows), at(5)).collect() == []


def zones_by_walking(rows, min_orders):
    """Every busy cell with its zone, found by walking from cell to cell."""
    orders = defaultdict(set)
    for order, lat, lng in rows:
        if order.strip("0-") and lat is not None and lng is not None and abs(lat) <= 90 and abs(lng) <= 180:
            orders[math.floor(lat * 64), math.floor(lng * 64)].add(order)
    busy = {cell for cell, ids in orders.items() if len(ids) >= min_orders}
    found, left = [], set(busy)
    while left:
        zone = [left.pop()]
        for y, x in zone:
            near = {(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)} & left
            left -= near
            zone += near
        found += [(*cell, len(orders[cell]), *min(zone), len(zone)) for cell in zone]
    return sorted(found)


@pytest.mark.parametrize("scale, min_orders", [("mid_dir", 5), ("mid_dir", 1), ("odd_dir", 1)])
def test_zones_of_the_tables(spark, request, scale, min_orders):
    data_dir = request.getfixturevalue(scale)
    rows = spark.read.parquet(f"{data_dir}/silver_orders.parquet").select("order_id", "lat", "lng").collect()
    expected = zones_by_walking(rows, min_orders)
    assert expected
    assert sorted(map(tuple, planning.delivery_zones(spark, data_dir, min_orders).collect())) == expected


def test_winding_zones_and_the_edges_of_the_map(spark):
    # A path that winds through all rows, scattered cells, and cells on both sides of the 180th meridian.
    path = [(y, x) for y in range(0, 12) for x in (range(12) if y % 2 == 0 else [0 if y % 4 == 3 else 11])]
    draw = random.Random(3)
    scattered = [(-40 + draw.randrange(25), -40 + draw.randrange(25)) for _ in range(250)]
    places = [(y / 64, x / 64) for y, x in path + scattered] + [(10.0, 180.0), (10.0, -180.0), (90.0, 0.0), (91.0, 0.0), (float("nan"), 0.0), (None, 0.0)]
    rows = [{"order_id": f"o{i}", "lat": lat, "lng": lng} for i, (lat, lng) in enumerate(places)] + [{"order_id": "", "lat": 50.0, "lng": 50.0}]
    frame = silver(spark, rows)
    found = sorted(map(tuple, zones.delivery_zones(frame, min_orders=1).collect()))
    assert found == zones_by_walking([(r["order_id"], r["lat"], r["lng"]) for r in rows], 1)
