"""Schemas and column layouts of the order lake tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The order event payload: eleven declared fields, all nullable.
ORDER_EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("restaurant_id", T.StringType()),
    ("driver_id", T.StringType()),
    ("status", T.StringType()),
    ("order_value_usd", T.DoubleType()),
    ("eta_minutes", T.IntegerType()),
    ("lat", T.DoubleType()),
    ("lng", T.DoubleType()),
    ("event_ts", T.StringType()),
    ("source", T.StringType()),
]
ORDER_EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_EVENT_FIELDS])
PAYLOAD_COLUMNS = [n for n, _ in ORDER_EVENT_FIELDS]

# Envelope of a message as a message-stream source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("raw_value", T.StringType()),
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("kafka_ts", T.TimestampType()),
    ("_ingested_at", T.TimestampType()),
]

# Bronze: decoded key, the eleven payload fields, raw text and lineage.
BRONZE_SCHEMA = T.StructType(
    [T.StructField("kafka_key", T.StringType(), True)]
    + [T.StructField(n, t, True) for n, t in ORDER_EVENT_FIELDS]
    + [T.StructField(n, t, True) for n, t in LINEAGE_FIELDS]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Silver: Bronze without the text event time, then the parsed event time last.
SILVER_SCHEMA = T.StructType(
    [f for f in BRONZE_SCHEMA.fields if f.name != "event_ts"]
    + [T.StructField("event_ts", T.TimestampType(), True)]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Quarantine: Bronze, the parsed event time and the broken rule names.
QUARANTINE_SCHEMA = T.StructType(
    list(BRONZE_SCHEMA.fields)
    + [
        T.StructField("event_ts_parsed", T.TimestampType(), True),
        T.StructField("_reject_reason", T.StringType(), True),
    ]
)
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE_SCHEMA.fields]

# Hourly restaurant operations metrics (Gold).
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("order_count", T.LongType(), True),
        T.StructField("avg_order_value", T.DoubleType(), True),
        T.StructField("canceled_count", T.LongType(), True),
        T.StructField("cancel_rate", T.DoubleType(), True),
        T.StructField("avg_eta_minutes", T.DoubleType(), True),
    ]
)
METRICS_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]

# ETA model features (Gold), one row per Silver row.
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("restaurant_id", T.StringType(), True),
        T.StructField("driver_id", T.StringType(), True),
        T.StructField("eta_minutes", T.IntegerType(), True),
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("driver_active_orders", T.LongType(), True),
        T.StructField("restaurant_open_orders", T.LongType(), True),
        T.StructField("restaurant_on_time_rate_rolling", T.DoubleType(), True),
    ]
)
FEATURE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]

# Staged features: the same columns with the event time last.
STAGED_FEATURE_COLUMNS = [c for c in FEATURE_COLUMNS if c != "event_ts"] + ["event_ts"]

# Feature mart: staged features plus the enclosing hour's restaurant metrics.
FEATURE_MART_COLUMNS = [
    "order_id",
    "restaurant_id",
    "driver_id",
    "eta_minutes",
    "driver_active_orders",
    "restaurant_open_orders",
    "restaurant_on_time_rate_rolling",
    "restaurant_recent_cancel_rate",
    "restaurant_recent_avg_eta",
    "event_ts",
]

DAILY_COLUMNS = [
    "restaurant_id",
    "order_date",
    "total_orders",
    "total_canceled",
    "cancel_rate",
    "avg_order_value",
    "avg_eta_minutes",
]

CHECK_COLUMNS = ["check_name", "passed", "measure", "detail"]
