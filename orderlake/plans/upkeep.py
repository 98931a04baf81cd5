"""Runnable jobs that keep tables in order and watch over them.

Like the jobs of :mod:`orderlake.plans.jobs`, each takes a session and the folder
of the input tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.payload import json_string_field, json_type, with_json_object
from orderlake.functions.rules import broken_rules, order_contract
from orderlake.functions.timeparse import hour_start
from orderlake.operators import contracts, drift, features, keyed, metrics, quality
from orderlake.plans import refresh, scoring
from orderlake.plans.jobs import BRONZE, MESSAGES, SILVER, UTC, refined_bronze, table
from orderlake.schemas import FEATURE_MART_COLUMNS, ORDER_EVENT_FIELDS, QUARANTINE_COLUMNS, SILVER_COLUMNS
from orderlake.session import materialize, work_dir
from orderlake.sources.lake import replace_table
from orderlake.streaming import changes, compaction
from orderlake.streaming.refine import LANDING_ORDER, SILVER_KEYS, refine

LOG = logging.getLogger("orderlake.upkeep")

DRIFT_SPLIT = dt.datetime(2025, 6, 9, tzinfo=UTC)
SERVED_AT = dt.datetime(2025, 6, 12, tzinfo=UTC)
# A whole decimal number, as text.
DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def silver_compaction(spark: SparkSession, data_dir: str, through: int | None = None) -> DataFrame:
    """Fold the Silver upsert log up to batch ``through`` (default: its middle), publish and return current Silver."""
    root = work_dir(spark, "silver_compaction")
    batches = table(spark, data_dir, "silver_batches")
    compaction.append_to_log(batches, root)
    if through is None:
        through = batches.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    if through is not None:
        compaction.fold(spark, root, through)
    return replace_table(spark, "silver_orders", compaction.read_current(spark, root), f"{root}/published")


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every change that the Silver upsert log makes, with the rows before and after; return the feed."""
    root = work_dir(spark, "silver_change_feed")
    compaction.append_to_log(table(spark, data_dir, "silver_batches"), root)
    changes.publish_changes(spark, root)
    return changes.read_changes(spark, root)


def repair_amounts(rejected: DataFrame) -> DataFrame:
    """Quarantined rows judged anew, their amount read from the message where it was sent as text.

    ``_amount`` and ``_reason`` keep what the rows had before.
    """
    kept = rejected.withColumnsRenamed({"order_value_usd": "_amount", "_reject_reason": "_reason"})
    sent = json_string_field(kept, F.col("raw_value"), "order_value_usd")
    read = F.when(F.col("order_value_usd").rlike(DECIMAL), F.col("order_value_usd").cast("double"))
    return sent.withColumn("order_value_usd", F.coalesce("_amount", read)).withColumn("_reject_reason", broken_rules(order_contract()))


def replay_quarantine(spark: SparkSession, silver: str, quarantine: str, base: str) -> DataFrame:
    """Move repaired rows from the table ``quarantine`` into the table ``silver``; return those that now stand there.

    A repaired row takes its place only if it landed later than the row that
    Silver has for its key.  Silver is written first: if the job stops before
    Quarantine follows, running it again finds Silver as it should be and
    finishes; after that there is nothing left to replay.
    """
    rejected, current = spark.table(quarantine), spark.table(silver)
    tagged = materialize(repair_amounts(rejected))
    repaired = keyed.latest_per_key(contracts.valid_rows(tagged.drop("_amount", "_reason")), SILVER_KEYS, LANDING_ORDER)
    landed = current.groupBy(*[F.col(k).alias(f"_{k}") for k in SILVER_KEYS]).agg(F.max(F.struct(*LANDING_ORDER)).alias("_landed"))
    same = F.col("order_id").eqNullSafe(F.col("_order_id")) & F.col("status").eqNullSafe(F.col("_status"))
    newer = repaired.join(landed, same, "left").filter(F.col("_landed").isNull() | (F.struct(*LANDING_ORDER) > F.col("_landed")))
    winners = materialize(newer.select(*SILVER_COLUMNS))
    replace_table(spark, silver, keyed.upsert(current, winners, SILVER_KEYS), f"{base}/silver")
    left = tagged.filter("_reject_reason != ''").withColumn("order_value_usd", F.col("_amount")).withColumn("_reject_reason", F.col("_reason"))
    replace_table(spark, quarantine, left.select(*QUARANTINE_COLUMNS), f"{base}/quarantine")
    return winners


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine Bronze, then repair amounts sent as text and replay them; return the repaired rows now in Silver."""
    root = work_dir(spark, "quarantine_replay")
    silver, rejected = refine(table(spark, data_dir, BRONZE))
    replace_table(spark, "silver_orders", silver, f"{root}/silver")
    replace_table(spark, "quarantine_orders", rejected, f"{root}/quarantine")
    return replay_quarantine(spark, "silver_orders", "quarantine_orders", root)


def feature_mart_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature mart, merge refined Bronze into Silver, and load only what is newer, with a new column."""
    root = work_dir(spark, "feature_mart_growth")
    name = f"{refresh.FEATURE_MART_TABLE}_{root.rpartition('-')[2]}"
    silver = table(spark, data_dir, SILVER)
    mart = refresh.load_feature_mart(spark, silver, metrics.restaurant_ops_metrics(silver), root, name=name)
    quality.log_results(quality.feature_mart_tests(mart), LOG)
    merged = materialize(keyed.upsert(silver, refined_bronze(spark, data_dir), SILVER_KEYS))
    added = {"order_count": "restaurant_recent_order_count"}
    mart = refresh.load_feature_mart(spark, merged, metrics.restaurant_ops_metrics(merged), root, name=name, more_metrics=added)
    quality.log_results(quality.feature_mart_tests(mart), LOG)
    return mart.select(*FEATURE_MART_COLUMNS, *added.values())


def online_feature_store(
    spark: SparkSession, data_dir: str, now: dt.datetime = SERVED_AT, name: str = "online_eta_features"
) -> DataFrame:
    """Current ETA features per driver and restaurant; each replaces its entity's older row in table ``name``."""
    root = work_dir(spark, "online_feature_store")
    silver = table(spark, data_dir, SILVER)
    rows = materialize(features.online_features(silver, metrics.restaurant_ops_metrics(silver), now))
    served = keyed.upsert(spark.table(name), rows, ["entity_type", "entity_id"]) if spark.catalog.tableExists(name) else rows
    replace_table(spark, name, served, f"{root}/served")
    return rows


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level field and JSON type found in message payloads, judged by the declared schema."""
    text = F.col("value").cast("string")
    messages = table(spark, data_dir, MESSAGES).filter(F.is_valid_utf8(text)).select("timestamp", text.alias("text"))
    fields = with_json_object(messages, F.col("text"), "map<string, variant>", "fields").select("timestamp", F.explode("fields").alias("field_name", "value"))
    found = fields.groupBy("field_name", json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    declared = {name: "string" if kind.typeName() == "string" else "number" for name, kind in ORDER_EVENT_FIELDS}
    expected = F.create_map(*[F.lit(x) for pair in declared.items() for x in pair])[F.col("field_name")]
    verdict = F.when(expected.isNull(), "undeclared").when(F.col("json_type").isin("null") | (F.col("json_type") == expected), "declared").otherwise("mismatch")
    return found.select("field_name", "json_type", verdict.alias("verdict"), "messages", "first_ts", "last_ts")


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published hours of the restaurant metrics that change once refined Bronze is merged into Silver."""
    silver = table(spark, data_dir, SILVER)
    merged = keyed.upsert(silver, refined_bronze(spark, data_dir), SILVER_KEYS)
    newest = silver.agg(F.max("event_ts")).scalar()
    return metrics.restated_hours(
        metrics.restaurant_ops_metrics(silver), metrics.restaurant_ops_metrics(merged)
    ).filter(F.col("window_start") <= newest)


def landing_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of landing: rows, and how long after their event time they landed."""
    timed = contracts.with_event_time(table(spark, data_dir, BRONZE))
    seconds = (F.unix_micros("_ingested_at") - F.unix_micros("event_ts_parsed")) / 1_000_000.0
    hourly = timed.select(hour_start(F.col("_ingested_at")).alias("hour_start"), seconds.alias("seconds")).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count("seconds").alias("timed_rows"), F.count_if(F.col("seconds") <= 60).alias("_quick"),
        F.percentile_approx("seconds", [0.5, 0.95, 0.99], 2000).alias("_p"), F.max("seconds").alias("max_seconds"),
    )
    return hourly.select(
        "hour_start", "landed_rows", "timed_rows", metrics.conditional_rate("_quick", "timed_rows").alias("within_minute_share"),
        *[F.get("_p", F.lit(i)).alias(name) for i, name in enumerate(["p50_seconds", "p95_seconds", "p99_seconds"])], "max_seconds",
    )


def order_lifecycle_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: when it reached each lifecycle status, the minutes between, and where it stands."""
    return features.order_lifecycle_facts(table(spark, data_dir, SILVER))


def eta_batch_scoring(spark: SparkSession, data_dir: str, cutoff: dt.datetime = scoring.CUTOFF) -> DataFrame:
    """Delivery times predicted for orders created from ``cutoff`` on, by a saved model of earlier deliveries."""
    silver = table(spark, data_dir, SILVER)
    path = f"{work_dir(spark, 'eta_batch_scoring')}/model"
    learned = scoring.save_delivery_model(silver.filter(F.col("event_ts") < F.lit(cutoff).cast("timestamp")), path)
    return scoring.predict_deliveries(scoring.created_orders(silver, cutoff), path if learned else None)


def eta_feature_drift(spark: SparkSession, data_dir: str, split: dt.datetime = DRIFT_SPLIT) -> DataFrame:
    """How far each input of the ETA model has moved since the period before ``split``, to decide when to retrain."""
    silver = table(spark, data_dir, SILVER)
    sources = {
        "eta_minutes": silver,
        "driver_active_orders restaurant_open_orders": features.point_in_time_counts(silver),
        "on_time_rate last_hour_cancel_rate last_hour_avg_eta": features.point_in_time_features(silver, metrics.restaurant_ops_metrics(silver)),
    }
    current = F.coalesce(F.col("event_ts") >= F.lit(split).cast("timestamp"), F.lit(True)).alias("current")
    parts = [
        rows.select(current, F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names.split()])).alias("f"))
        for names, rows in sources.items()
    ]
    values = parts[0].unionByName(parts[1]).unionByName(parts[2]).select("f.*", "current")
    return drift.feature_drift(values, " ".join(sources).split())
