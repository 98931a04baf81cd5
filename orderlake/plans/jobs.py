"""Runnable jobs of the order lake, one function per job.

Each job takes a session and the folder holding the input tables
(``order_messages``, ``bronze_orders``, ``silver_orders`` as Parquet) and
returns a DataFrame.  Jobs that write tables write them below the cluster's
shared checkpoint folder (see :mod:`orderlake.session`) and return what they
read back from the written tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.lifecycle import DRIVER_ACTIVE
from orderlake.functions.payload import json_string_field
from orderlake.functions.timeparse import day_start, hour_start
from orderlake.operators import contracts, features, ingest, keyed, metrics, quality
from orderlake.operators.joins import interval_join as join_intervals
from orderlake.operators.joins import lookup
from orderlake.plans import refresh, streams, training
from orderlake.schemas import (
    FEATURE_COLUMNS,
    FEATURE_MART_COLUMNS,
    METRICS_COLUMNS,
    METRICS_SCHEMA,
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    SILVER_COLUMNS,
)
from orderlake.session import ensure_utc, work_dir
from orderlake.sources.lake import (
    append_batch,
    append_partitions,
    append_rows,
    publish_table,
    read_batch_log,
    read_table,
    replace_table,
)
from orderlake.streaming.refine import LANDING_ORDER, SILVER_KEYS, refine

UTC = dt.timezone.utc
# The instant the checks and freshness grades are evaluated at by default.
DEFAULT_NOW = dt.datetime(2025, 6, 12, 0, 30, tzinfo=UTC)
# The cut between the first and second write of the rewrite jobs.
SPLIT_AT = dt.datetime(2025, 6, 6, 0, 0, tzinfo=UTC)

LOG = logging.getLogger("orderlake.jobs")

MESSAGES = "order_messages"
BRONZE = "bronze_orders"
SILVER = "silver_orders"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table of ``data_dir`` by name."""
    ensure_utc(spark)
    return read_table(spark, f"{data_dir}/{name}.parquet")


def _own_mart(root: str) -> str:
    """A feature mart of one run's own, named after its work folder."""
    return f"{refresh.FEATURE_MART_TABLE}_{root.rpartition('-')[2]}"


def _before(col: str, at: dt.datetime):
    return F.col(col) < F.lit(at).cast("timestamp")


# --- landing and parsing -----------------------------------------------------


def envelope_lineage(spark: SparkSession, data_dir: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Decoded key and value with message lineage, stamped once for the run."""
    at = ingested_at or dt.datetime.now(UTC).replace(microsecond=0)
    return ingest.decode_envelope(table(spark, data_dir, MESSAGES), at)


def json_parse_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's payload as eleven typed columns, with its position."""
    return ingest.flatten_messages(table(spark, data_dir, MESSAGES))


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text event time of each Bronze row and the instant it denotes."""
    parsed = contracts.with_event_time(table(spark, data_dir, BRONZE))
    return parsed.select("partition", "offset", "event_ts", "event_ts_parsed")


def contract_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows meeting the row contract, in Silver's shape."""
    return contracts.contract_filter(table(spark, data_dir, BRONZE))


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows breaking the row contract, with every broken rule."""
    return contracts.quarantine_split(table(spark, data_dir, BRONZE))


def keyed_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events as keyed UTF-8 JSON messages."""
    return ingest.encode_messages(table(spark, data_dir, SILVER))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed Bronze row per (order_id, status), valid or not."""
    return keyed.latest_per_key(table(spark, data_dir, BRONZE), SILVER_KEYS, LANDING_ORDER)


def refined_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze refined in one batch: valid rows, latest landed per key."""
    silver, _ = refine(table(spark, data_dir, BRONZE))
    return silver


# --- keyed Silver writes ---------------------------------------------------------


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute Silver and Quarantine from all of Bronze; replace both tables."""
    root = work_dir(spark, "rebuild_from_bronze")
    tagged = contracts.tag_rows(table(spark, data_dir, BRONZE))
    silver = keyed.latest_per_key(contracts.valid_rows(tagged), SILVER_KEYS, LANDING_ORDER)
    replace_table(spark, "quarantine_orders", contracts.rejected_rows(tagged), f"{root}/quarantine")
    return replace_table(spark, "silver_orders", silver, f"{root}/silver").select(*SILVER_COLUMNS)


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refined Bronze into Silver by (order_id, status); replace Silver."""
    root = work_dir(spark, "keyed_upsert")
    merged = keyed.upsert(table(spark, data_dir, SILVER), refined_bronze(spark, data_dir), SILVER_KEYS)
    return replace_table(spark, "silver_orders", merged, f"{root}/silver").select(*SILVER_COLUMNS)


def high_water_mark_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract-valid Bronze rows strictly later than Silver's latest event."""
    valid = contracts.contract_filter(table(spark, data_dir, BRONZE))
    return keyed.rows_after_mark(valid, table(spark, data_dir, SILVER), "event_ts")


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load refined Bronze past Silver's mark and upsert it; replace Silver."""
    root = work_dir(spark, "incremental_merge")
    silver = table(spark, data_dir, SILVER)
    merged = keyed.incremental_merge(silver, refined_bronze(spark, data_dir), SILVER_KEYS, "event_ts")
    return replace_table(spark, "silver_orders", merged, f"{root}/silver").select(*SILVER_COLUMNS)


def skipped_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined Bronze events a strict high-water-mark load would never pick up."""
    silver = table(spark, data_dir, SILVER)
    mark = silver.agg(F.max("event_ts")).scalar()
    late = refined_bronze(spark, data_dir).filter(F.col("event_ts") <= mark)
    present = silver.select("order_id", "status").distinct().withColumn("in_silver", F.lit(True))
    matched = late.alias("l").join(
        present.alias("s"),
        F.col("l.order_id").eqNullSafe(F.col("s.order_id")) & F.col("l.status").eqNullSafe(F.col("s.status")),
        "left",
    )
    return matched.select(
        F.col("l.order_id").alias("order_id"),
        F.col("l.status").alias("status"),
        F.col("l.event_ts").alias("event_ts"),
        F.col("l.kafka_ts").alias("kafka_ts"),
        F.coalesce(F.col("s.in_silver"), F.lit(False)).alias("in_silver"),
    )


def schema_append_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append refined Bronze carrying ``promo_code`` to Silver, evolving its schema."""
    root = work_dir(spark, "schema_append_columns")
    silver = table(spark, data_dir, SILVER)
    replace_table(spark, "silver_orders", silver, f"{root}/silver")
    source = json_string_field(refined_bronze(spark, data_dir), F.col("raw_value"), "promo_code")
    return append_rows(spark, "silver_orders", source, f"{root}/silver").select(*SILVER_COLUMNS, "promo_code")


def quarantine_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each landing batch's rejects, retry every batch, read Quarantine back.

    A landing batch is one ``_ingested_at``; batches are appended as one
    write keyed by their batch id, and the retry appends all of them again,
    which replaces each batch's earlier attempt for readers.
    """
    root = work_dir(spark, "quarantine_append")
    rejected = contracts.quarantine_split(table(spark, data_dir, BRONZE))
    batch_id = F.unix_micros(F.col("_ingested_at"))
    append_batch(rejected, f"{root}/quarantine", batch_id)
    append_batch(rejected, f"{root}/quarantine", batch_id)
    log = read_batch_log(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, many_batches=True)
    return log.select(*QUARANTINE_COLUMNS)


def ops_metrics_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refined Bronze into Silver, then overwrite the hourly metrics."""
    root = work_dir(spark, "ops_metrics_after_merge")
    merged = keyed.upsert(table(spark, data_dir, SILVER), refined_bronze(spark, data_dir), SILVER_KEYS)
    silver = replace_table(spark, "silver_orders", merged, f"{root}/silver")
    hourly = metrics.restaurant_ops_metrics(silver)
    return replace_table(
        spark, refresh.METRICS_TABLE, hourly, f"{root}/gold/metrics", partition_by=["window_start"]
    ).select(*METRICS_COLUMNS)


# --- Gold ------------------------------------------------------------------------


def restaurant_ops_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly restaurant metrics; overwrite the table partitioned by hour."""
    root = work_dir(spark, "restaurant_ops_metrics")
    hourly = metrics.restaurant_ops_metrics(table(spark, data_dir, SILVER))
    return replace_table(
        spark, refresh.METRICS_TABLE, hourly, f"{root}/gold/metrics", partition_by=["window_start"]
    ).select(*METRICS_COLUMNS)


def eta_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per Silver row; overwrite the features table."""
    root = work_dir(spark, "eta_model_features")
    feats = features.eta_model_features(table(spark, data_dir, SILVER))
    return replace_table(spark, refresh.FEATURES_TABLE, feats, f"{root}/gold/features").select(*FEATURE_COLUMNS)


def staging_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view of the features: rows with an order id, event time last."""
    return features.staging_features(features.eta_model_features(table(spark, data_dir, SILVER)))


def eta_feature_mart(spark: SparkSession, data_dir: str, mart_name: str | None = None) -> DataFrame:
    """Load the feature mart ``mart_name``, then run its column tests (logged).

    An existing mart takes only rows later than its latest.  Without a name the
    run fills a new mart of its own.
    """
    root = work_dir(spark, "eta_feature_mart")
    silver = table(spark, data_dir, SILVER)
    hourly = metrics.restaurant_ops_metrics(silver)
    mart = refresh.load_feature_mart(spark, silver, hourly, root, name=mart_name or _own_mart(root))
    quality.log_results(quality.feature_mart_tests(mart), LOG)
    return mart


def daily_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily restaurant performance from staged hourly metrics; replace the mart, test it (logged)."""
    root = work_dir(spark, "daily_performance_mart")
    hourly = metrics.restaurant_ops_metrics(table(spark, data_dir, SILVER))
    daily = refresh.publish_daily_mart(spark, hourly, root)
    quality.log_results(quality.daily_mart_tests(daily), LOG)
    return daily


def weighted_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily restaurant performance with row-weighted averages."""
    return metrics.weighted_daily_rollup(table(spark, data_dir, SILVER))


def status_filter(spark: SparkSession, data_dir: str, statuses: list[str] | None = None) -> DataFrame:
    """Silver rows in the given statuses (default: the driver-active ones)."""
    return features.status_filter(table(spark, data_dir, SILVER), statuses or DRIVER_ACTIVE)


def driver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: all-time Silver rows in ACCEPTED or PICKED_UP (NULL driver is one row)."""
    return features.driver_load(table(spark, data_dir, SILVER))


def restaurant_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant: all-time Silver rows in CREATED or ACCEPTED (NULL restaurant is one row)."""
    return features.restaurant_backlog(table(spark, data_dir, SILVER))


def trailing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: on-time share of the restaurant's 49 previous deliveries (NULL for the first)."""
    return features.trailing_rate(table(spark, data_dir, SILVER))


def left_enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Silver row with its driver's load, NULL when unmatched."""
    silver = table(spark, data_dir, SILVER)
    rows = silver.select("order_id", "status", "driver_id", "event_ts")
    return lookup(rows, features.driver_load(silver), ["driver_id"], ["driver_active_orders"])


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Silver event with its restaurant's hourly windows holding it, ends inclusive."""
    silver = table(spark, data_dir, SILVER)
    hourly = metrics.restaurant_ops_metrics(silver)
    rows = silver.select("order_id", "status", "restaurant_id", "event_ts")
    return join_intervals(
        rows, hourly, "restaurant_id", "event_ts", "window_start", "window_end",
        ["window_start", "cancel_rate", "avg_eta_minutes"], closed="both",
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver row count, distinct and NULL order ids, and latest event time, in one pass."""
    return metrics.table_profile(table(spark, data_dir, SILVER))


def point_in_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver load and restaurant backlog as they stood just before each Silver row."""
    return features.point_in_time_counts(table(spark, data_dir, SILVER))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free on-time rate from earlier deliveries and the last closed hour's metrics per row."""
    silver = table(spark, data_dir, SILVER)
    return features.point_in_time_features(silver, metrics.restaurant_ops_metrics(silver))


def order_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's latest event (time, then lifecycle order) with its number of rows."""
    return features.order_current_status(table(spark, data_dir, SILVER))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message log row count and latest time, with sketched distinct keys and payloads."""
    return metrics.approx_message_profile(table(spark, data_dir, MESSAGES))


def approx_distinct_orders_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant and hour: event rows and a sketched count of distinct orders."""
    return metrics.approx_distinct_per_window(table(spark, data_dir, SILVER), "restaurant_id", "event_ts", "order_id")


# --- monitoring --------------------------------------------------------------------


def quarantine_reason_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected Bronze rows per landing day and reason, with their share of the day."""
    tagged = contracts.tag_rows(table(spark, data_dir, BRONZE))
    per_reason = tagged.groupBy(day_start(F.col("kafka_ts")).alias("day_start"), "_reject_reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
    day_total = F.sum("rows").over(Window.partitionBy("day_start"))
    return (
        per_reason.withColumn("_day_rows", day_total)
        .filter(F.col("_reject_reason") != "")
        .select(
            "day_start",
            F.col("_reject_reason").alias("reject_reason"),
            F.col("rows").alias("rejected_rows"),
            (F.col("rows") / F.col("_day_rows")).alias("share"),
        )
    )


def message_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads seen more than once: retries at new positions and re-deliveries."""
    messages = table(spark, data_dir, MESSAGES).filter(
        F.col("value").isNotNull() & (F.length("value") > 0)
    )
    # Few payloads repeat: their hashes are found first, so that only their texts are shuffled.
    repeated = messages.groupBy(F.xxhash64("value").alias("value_hash")).count().filter("count > 1")
    candidates = messages.join(repeated, F.xxhash64(messages["value"]) == repeated["value_hash"], "left_semi")
    grouped = candidates.groupBy("value").agg(
        F.count_distinct(F.struct("topic", "partition", "offset")).alias("positions"),
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return grouped.filter(F.col("rows") > 1)


# --- quality -----------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str, column: str = "customer_id") -> DataFrame:
    """NULL count of one Bronze column (default customer_id); passes at 0."""
    return quality.run_checks(table(spark, data_dir, BRONZE), [quality.not_null(column)])


def check_unique(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Silver rows minus distinct value tuples of the columns (default order_id); passes at 0."""
    return quality.run_checks(table(spark, data_dir, SILVER), [quality.unique(columns or ["order_id"])])


def check_between(
    spark: SparkSession, data_dir: str, column: str = "order_value_usd", low: float = 0, high: float = 10000
) -> DataFrame:
    """Non-NULL Silver values outside an inclusive range (NaN outside); passes at 0."""
    return quality.run_checks(table(spark, data_dir, SILVER), [quality.between(column, low, high)])


def check_freshness(
    spark: SparkSession, data_dir: str, column: str = "event_ts", limit: float = 60, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Minutes from the latest Silver event time to ``now``; passes within the limit."""
    return quality.run_checks(table(spark, data_dir, SILVER), [quality.freshness(column, limit, now)])


def check_suite(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The five Silver checks from one scan of Silver."""
    return quality.run_checks(table(spark, data_dir, SILVER), quality.order_suite(now))


def lifecycle_check_suite(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The Silver suite with uniqueness on (order_id, status)."""
    return quality.run_checks(table(spark, data_dir, SILVER), quality.order_suite(now, ["order_id", "status"]))


def quality_gate(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW, raise_on_failure: bool = False
) -> DataFrame:
    """Names of the failed Silver checks, in suite order; the full report is logged.

    With ``raise_on_failure`` failed checks end the job in an error naming them.
    """
    report = quality.run_checks(table(spark, data_dir, SILVER), quality.order_suite(now))
    try:
        rows = quality.assert_passes(report)
    except quality.QualityGateError as failure:
        if raise_on_failure:
            raise
        rows = failure.report
    return quality.failed_checks(spark.createDataFrame(rows, report.schema))


def source_freshness(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Pass, warn or error for the two Gold tables built from Silver."""
    # Features keep every event time and every event has its hour of metrics: Silver's times tell both.
    times = table(spark, data_dir, SILVER).select("event_ts")
    hours = times.select((hour_start(F.col("event_ts")) + F.expr("INTERVAL 1 HOUR")).alias("window_end"))
    return refresh.gold_freshness(times, hours, now)


def mart_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column tests of the two marts after they are published."""
    root = work_dir(spark, "mart_column_tests")
    silver = table(spark, data_dir, SILVER)
    hourly = metrics.restaurant_ops_metrics(silver)
    mart = refresh.load_feature_mart(spark, silver, hourly, root, name=_own_mart(root))
    daily = refresh.publish_daily_mart(spark, hourly, root)
    return quality.column_tests(mart, daily)


def gated_refresh(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime = DEFAULT_NOW,
    unique_on: list[str] | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Gate Silver, then build and publish Gold and the marts, and test these; return all results.

    When the gate fails nothing is written and its report shows why.
    ``unique_on`` (order_id, status) lets orders with several events pass.  With
    ``raise_on_failure`` any failed row ends the job in an error naming all.
    """
    root = work_dir(spark, "gated_refresh")
    silver = table(spark, data_dir, SILVER)
    try:
        result = refresh.run_refresh(spark, silver, root, now, unique_on)
    except quality.QualityGateError as failure:
        if raise_on_failure:
            raise
        return spark.createDataFrame(failure.report, refresh.EMPTY_REPORT_SCHEMA).select(
            "check_name", "passed", "detail"
        )
    tests = result.tests.select(
        F.col("test_name").alias("check_name"), "passed", F.concat("failures", F.lit(" failures")).alias("detail")
    )
    if raise_on_failure:
        quality.assert_passes(tests)
    return result.report.select("check_name", "passed", "detail").unionByName(tests)


# --- table writes --------------------------------------------------------------------


def partitioned_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the hourly table three times; stale hours never survive."""
    root = work_dir(spark, "partitioned_overwrite")
    hourly = metrics.restaurant_ops_metrics(table(spark, data_dir, SILVER))
    early = hourly.filter(_before("window_start", SPLIT_AT))
    name = "restaurant_ops_metrics_history"
    for version in (early, hourly, early):
        out = replace_table(spark, name, version, f"{root}/gold/metrics", partition_by=["window_start"])
    return out.select(*METRICS_COLUMNS)


def snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the features table, then again from its own contents."""
    root = work_dir(spark, "snapshot_overwrite")
    silver = table(spark, data_dir, SILVER)
    name = "eta_model_features_snapshot"
    base = f"{root}/gold/features"
    replace_table(spark, name, features.eta_model_features(silver.filter(_before("event_ts", SPLIT_AT))), base)
    replace_table(spark, name, features.eta_model_features(silver), base)
    return replace_table(spark, name, spark.table(name), base).select(*FEATURE_COLUMNS)


def external_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register partitioned hourly files under a name, add hours, refresh the name."""
    root = work_dir(spark, "external_table_refresh")
    hourly = metrics.restaurant_ops_metrics(table(spark, data_dir, SILVER))
    location = f"{root}/gold/metrics"
    early = hourly.filter(_before("window_start", SPLIT_AT))
    late = hourly.filter(~_before("window_start", SPLIT_AT))
    append_partitions(early, location, ["window_start"])
    name = "restaurant_ops_metrics_external"
    publish_table(spark, name, location, METRICS_SCHEMA)
    append_partitions(late, location, ["window_start"])
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*METRICS_COLUMNS)


def materialize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and the daily mart twice; read the metrics view by name."""
    root = work_dir(spark, "materialize_model")
    silver = table(spark, data_dir, SILVER)
    for _ in range(2):
        hourly = metrics.restaurant_ops_metrics(silver)
        refresh.publish_gold(spark, silver, root)
        refresh.publish_staging(spark)
        refresh.publish_daily_mart(spark, hourly, root)
    return spark.table(refresh.STAGED_METRICS_VIEW)


def restaurant_sla_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant and day of delivery: delivered orders and how many missed the quoted ETA."""
    return metrics.restaurant_sla_daily(table(spark, data_dir, SILVER))


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free ETA training rows, features as of each order's creation, with the label."""
    silver = table(spark, data_dir, SILVER)
    return features.point_in_time_training_set(silver, metrics.restaurant_ops_metrics(silver))


# --- building blocks as jobs ---------------------------------------------------------


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current contents of the Silver table, read by path."""
    return table(spark, data_dir, SILVER)


def null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Looked-up features with missing counts set to 0 and a missing on-time rate to 0.8."""
    looked_up = features.features_before_defaults(table(spark, data_dir, SILVER))
    return features.fill_defaults(looked_up, features.FEATURE_DEFAULTS).select(*FEATURE_COLUMNS)


def staging_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view of the hourly metrics: hours with at least one order."""
    return metrics.staging_metrics(metrics.restaurant_ops_metrics(table(spark, data_dir, SILVER)))


def composite_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Silver row with the trailing on-time rate of its order's delivery at that restaurant.

    Joined on (order_id, restaurant_id); NULL keys and orders without a
    delivered row get NULL (no default).
    """
    silver = table(spark, data_dir, SILVER)
    rows = silver.select("order_id", "status", "restaurant_id", "event_ts")
    history = features.trailing_rate(silver).select("order_id", "restaurant_id", "restaurant_on_time_rate_rolling")
    return lookup(rows, history, ["order_id", "restaurant_id"], ["restaurant_on_time_rate_rolling"])


def tumbling_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant and epoch-aligned hour: rows with an order id, mean value, mean ETA."""
    return metrics.tumbling_window_metrics(
        table(spark, data_dir, SILVER),
        "restaurant_id",
        "event_ts",
        "1 hour",
        [
            F.count("order_id").alias("order_count"),
            F.avg("order_value_usd").alias("avg_order_value"),
            F.avg("eta_minutes").alias("avg_eta_minutes"),
        ],
    )


def conditional_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant and hour: cancellations, rows and their unrounded ratio."""
    hourly = metrics.tumbling_window_metrics(
        table(spark, data_dir, SILVER),
        "restaurant_id",
        "event_ts",
        "1 hour",
        [F.count_if(F.col("status") == "CANCELED").alias("canceled_count"), F.count(F.lit(1)).alias("order_count")],
    )
    return hourly.select(
        "restaurant_id", "window_start", "canceled_count", "order_count",
        metrics.conditional_rate("canceled_count", "order_count").alias("cancel_rate"),
    )


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics rolled up per restaurant and day, without writing a table."""
    hourly = metrics.restaurant_ops_metrics(table(spark, data_dir, SILVER))
    return metrics.daily_rollup(metrics.staging_metrics(hourly))


# --- models, backfills and end-to-end runs ---------------------------------------------


def eta_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ETA model on the mart's features; held-out accuracy against the quoted ETA."""
    silver = table(spark, data_dir, SILVER)
    return training.train_and_evaluate(spark, silver, metrics.restaurant_ops_metrics(silver))


def eta_model_training_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ETA model on features as of each order's creation; held-out accuracy vs the quoted ETA."""
    silver = table(spark, data_dir, SILVER)
    rows = features.point_in_time_training_set(silver, metrics.restaurant_ops_metrics(silver))
    return training.fit_and_score(spark, training.point_in_time_training_set(rows), training.POINT_IN_TIME_INPUTS)


def incremental_mart_lookback(
    spark: SparkSession, data_dir: str, lookback: dt.timedelta = dt.timedelta(hours=2)
) -> DataFrame:
    """Load the mart from Silver, merge refined Bronze into Silver, reload with a lookback.

    The second load re-reads rows from ``lookback`` before the mart's mark,
    so late rows and rows at the mark itself still reach the mart; an order
    keeps whichever row is latest.
    """
    root = work_dir(spark, "incremental_mart_lookback")
    silver = table(spark, data_dir, SILVER)
    refresh.load_feature_mart(spark, silver, metrics.restaurant_ops_metrics(silver), root, name=_own_mart(root))
    merged = replace_table(
        spark, "silver_orders", keyed.upsert(silver, refined_bronze(spark, data_dir), SILVER_KEYS), f"{root}/silver"
    )
    return refresh.load_feature_mart(
        spark, merged, metrics.restaurant_ops_metrics(merged), root, lookback, _own_mart(root)
    ).select(*FEATURE_MART_COLUMNS)


def daily_incremental_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature mart one UTC day at a time over the Silver history.

    Each run sees Silver as it stood at the end of its day and loads only
    rows past the previous run's mark.  The days come from a small
    aggregate (one row per day).
    """
    root = work_dir(spark, "daily_incremental_backfill")
    silver = table(spark, data_dir, SILVER)
    days = [
        r.day for r in silver.select(day_start(F.col("event_ts")).alias("day")).distinct().orderBy("day").collect()
        if r.day is not None
    ]
    mart = None
    for day in days:
        upto = silver.filter(F.col("event_ts") < F.lit(day + dt.timedelta(days=1)).cast("timestamp"))
        mart = refresh.load_feature_mart(spark, upto, metrics.restaurant_ops_metrics(upto), root, name=_own_mart(root))
    if mart is None:
        return spark.createDataFrame([], features.feature_mart(silver, metrics.restaurant_ops_metrics(silver)).schema)
    return mart.select(*FEATURE_MART_COLUMNS)


def full_refresh_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything from raw messages: land, refine, gate, publish Gold and marts, test.

    Returns one report row per stage.  The gate checks the lifecycle suite
    (Silver is keyed by order and status) at the time of the newest
    message; when it fails, later stages are reported as skipped and
    nothing downstream is written.
    """
    root = work_dir(spark, "full_refresh_from_messages")
    report: list[tuple] = []
    streams.land_into(spark, data_dir, f"{root}/bronze", f"{root}/_checkpoints/bronze")
    bronze_rows = read_table(spark, f"{root}/bronze").count()
    report.append(("bronze", "bronze_orders", bronze_rows, "ok", "landed"))
    silver, quarantine = streams.refine_into(spark, f"{root}/bronze", root)
    silver = replace_table(spark, "silver_orders", silver, f"{root}/silver_snapshot")
    report.append(("silver", "silver_orders", silver.count(), "ok", "refined"))
    report.append(("quarantine", "quarantine_orders", quarantine.count(), "ok", "rejected rows"))
    now = table(spark, data_dir, MESSAGES).agg(F.max("timestamp")).first()[0]
    try:
        result = refresh.run_refresh(spark, silver, root, now, unique_on=["order_id", "status"])
    except quality.QualityGateError as failure:
        report.append(("gate", "silver_orders", len(failure.report), "failed", ", ".join(failure.failed)))
        for stage in ("gold", "staging", "feature_mart", "daily_mart", "mart_tests"):
            report.append((stage, "", 0, "skipped", "gate failed"))
    else:
        report.append(("gate", "silver_orders", 5, "ok", "all checks passed"))
        report.append(("gold", refresh.METRICS_TABLE, result.metrics.count(), "ok", "published"))
        report.append(("gold", refresh.FEATURES_TABLE, result.features.count(), "ok", "published"))
        report.append(("feature_mart", refresh.FEATURE_MART_TABLE, result.feature_mart.count(), "ok", "loaded"))
        report.append(("daily_mart", refresh.DAILY_MART_TABLE, result.daily_mart.count(), "ok", "rebuilt"))
        failed = [r.test_name for r in result.tests.filter(~F.col("passed")).collect()]
        report.append(("mart_tests", "", len(failed), "failed" if failed else "ok", ", ".join(failed)))
    return spark.createDataFrame(
        report, "stage string, output string, rows long, status string, detail string"
    )
