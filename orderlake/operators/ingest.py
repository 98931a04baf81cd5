"""Landing messages: envelope decoding, payload parsing, message encoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.payload import encode_json_object, encode_key, with_json_fields
from orderlake.functions.timeparse import format_iso_utc
from orderlake.schemas import BRONZE_COLUMNS, PAYLOAD_COLUMNS


def ingestion_time(at: dt.datetime | None = None) -> Column:
    """The landing instant: a fixed clock when given, else the batch's time.

    In a streaming query ``current_timestamp()`` is fixed per micro-batch,
    so every row of one landing batch carries the same instant.
    """
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def decode_envelope(messages: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Message key and value as UTF-8 text, with lineage and landing time."""
    return messages.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("raw_value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_ts"),
        ingestion_time(ingested_at).alias("_ingested_at"),
    )


def land_messages(messages: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Bronze rows from raw messages: one row per message, none dropped."""
    decoded = decode_envelope(messages, ingested_at)
    return with_json_fields(decoded, F.col("raw_value")).select(*BRONZE_COLUMNS)


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Position and the eleven payload fields of each message."""
    parsed = with_json_fields(messages.select("partition", "offset", "value"), F.col("value").cast("string"))
    return parsed.select("partition", "offset", *PAYLOAD_COLUMNS)


def encode_messages(events: DataFrame, key_col: str = "restaurant_id") -> DataFrame:
    """Keyed UTF-8 JSON messages from Silver-shaped events.

    The key is the restaurant id; the value holds exactly the eleven payload
    fields with NULLs written and the event time as UTC ISO text.
    """
    fields = [
        format_iso_utc(F.col(c)).alias(c) if c == "event_ts" else F.col(c)
        for c in PAYLOAD_COLUMNS
    ]
    return events.select(
        "partition",
        "offset",
        encode_key(F.col(key_col)).alias("key"),
        encode_json_object(fields).alias("value"),
    )
