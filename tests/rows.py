"""Builders of small Bronze and Silver frames for hand-written cases.

All identifiers, amounts and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 1, 1, tzinfo=UTC)


def at(hh: int, mm: int = 0, ss: int = 0, us: int = 0, day: dt.datetime = DAY) -> dt.datetime:
    return day.replace(hour=hh, minute=mm, second=ss, microsecond=us)


_SILVER_DEFAULTS = {
    "kafka_key": "r1",
    "order_id": "o1",
    "customer_id": "c1",
    "restaurant_id": "r1",
    "driver_id": None,
    "status": "CREATED",
    "order_value_usd": 10.0,
    "eta_minutes": 30,
    "lat": 1.0,
    "lng": 2.0,
    "source": "order-service",
    "raw_value": "{}",
    "topic": "orders",
    "partition": 0,
    "offset": 0,
    "kafka_ts": DAY,
    "_ingested_at": DAY,
    "event_ts": DAY,
}


def silver(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Silver rows from partial dicts; offsets default to the row position."""
    full = []
    for i, r in enumerate(rows):
        row = {**_SILVER_DEFAULTS, "offset": i, **r}
        full.append(tuple(row[f.name] for f in SILVER_SCHEMA.fields))
    return spark.createDataFrame(full, SILVER_SCHEMA)


_BRONZE_DEFAULTS = {**_SILVER_DEFAULTS, "event_ts": "2024-01-01T10:00:00.000000+00:00"}


def bronze(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for i, r in enumerate(rows):
        row = {**_BRONZE_DEFAULTS, "offset": i, **r}
        full.append(tuple(row[f.name] for f in BRONZE_SCHEMA.fields))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def messages(spark: SparkSession, values: list[bytes | None], key: bytes | None = b"r1") -> DataFrame:
    rows = [(key, v, "orders", 0, i, DAY) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
