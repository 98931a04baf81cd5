"""The scheduled refresh: gate Silver, build Gold, expose it, build and test the marts.

All outputs are built from one pinned Silver DataFrame: its file listing is
taken once, so the gate and every Gold table see the same snapshot even if
Silver receives new files meanwhile.  Nothing is written before the gate
passes, and every table is replaced by writing a new snapshot and then
repointing its name, so a failure part-way leaves earlier versions readable.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.features import eta_model_features, feature_mart, staging_features
from orderlake.operators.keyed import EPOCH_1900, high_water_mark, merge_keep_latest
from orderlake.operators.metrics import daily_rollup, restaurant_ops_metrics, staging_metrics
from orderlake.operators.quality import (
    FreshnessSource,
    assert_passes,
    column_tests,
    log_results,
    order_suite,
    run_checks,
    source_freshness,
)
from orderlake.schemas import FEATURE_MART_COLUMNS, METRICS_COLUMNS
from orderlake.sources.lake import replace_table

LOG = logging.getLogger("orderlake.refresh")

# Freshness thresholds of the Gold tables, in minutes (warn, error).
FEATURE_FRESHNESS = (30, 120)
METRICS_FRESHNESS = (90, 240)

# Names under which Gold, staging models and marts are published.
METRICS_TABLE = "restaurant_ops_metrics"
FEATURES_TABLE = "eta_model_features"
STAGED_METRICS_VIEW = "stg_restaurant_ops_metrics"
STAGED_FEATURES_VIEW = "stg_eta_model_features"
FEATURE_MART_TABLE = "fct_eta_features"
DAILY_MART_TABLE = "dim_restaurant_daily_performance"


@dataclass
class RefreshResult:
    report: DataFrame
    metrics: DataFrame
    features: DataFrame
    feature_mart: DataFrame
    daily_mart: DataFrame
    tests: DataFrame


def publish_gold(spark: SparkSession, silver: DataFrame, lake_root: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the hourly metrics (partitioned by hour) and the features."""
    metrics = replace_table(
        spark, METRICS_TABLE, restaurant_ops_metrics(silver), f"{lake_root}/gold/{METRICS_TABLE}",
        partition_by=["window_start"],
    ).select(*METRICS_COLUMNS)
    features = replace_table(
        spark, FEATURES_TABLE, eta_model_features(silver), f"{lake_root}/gold/{FEATURES_TABLE}"
    )
    return metrics, features


def publish_staging(spark: SparkSession) -> None:
    """Staging models as persistent views over the published Gold tables, for all sessions."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {STAGED_METRICS_VIEW} AS "
        f"SELECT {', '.join(METRICS_COLUMNS)} FROM {METRICS_TABLE} WHERE order_count > 0"
    )
    staged = staging_features(spark.table(FEATURES_TABLE)).columns
    spark.sql(
        f"CREATE OR REPLACE VIEW {STAGED_FEATURES_VIEW} AS "
        f"SELECT {', '.join(staged)} FROM {FEATURES_TABLE} WHERE order_id IS NOT NULL"
    )


def load_feature_mart(
    spark: SparkSession,
    silver: DataFrame,
    metrics: DataFrame,
    lake_root: str,
    lookback: dt.timedelta | None = None,
    name: str = FEATURE_MART_TABLE,
    more_metrics: dict[str, str] | None = None,
) -> DataFrame:
    """Load the feature mart ``name`` incrementally by event time.

    The first run loads everything.  Later runs build only the orders with an
    event later than the mart's greatest event time (less ``lookback`` when given)
    and upsert them by order id, an order keeping its latest row and at equal
    times the newly loaded one.  New source columns, as ``more_metrics`` brings
    (see :func:`~orderlake.operators.features.feature_mart`), are added to the
    mart with NULL on older rows.
    """
    base = f"{lake_root}/marts/{name}"
    if not spark.catalog.tableExists(name):
        return replace_table(spark, name, feature_mart(silver, metrics, more_metrics=more_metrics), base)
    current = spark.table(name)
    mark = high_water_mark(current, "event_ts", EPOCH_1900)
    if lookback is not None:
        mark = mark - F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS")
    loaded = feature_mart(silver, metrics, mark, more_metrics)
    both = current.limit(0).unionByName(loaded.limit(0), allowMissingColumns=True).columns
    older = current.select("*", *[F.lit(None).cast(loaded.schema[c].dataType).alias(c) for c in both if c not in current.columns])
    newer = loaded.select("*", *[F.lit(None).cast(current.schema[c].dataType).alias(c) for c in both if c not in loaded.columns])
    return replace_table(spark, name, merge_keep_latest(older, newer, ["order_id"], ["event_ts"]), base)


def publish_daily_mart(spark: SparkSession, metrics: DataFrame, lake_root: str) -> DataFrame:
    """Rebuild the daily mart from the staged hourly metrics."""
    return replace_table(
        spark, DAILY_MART_TABLE, daily_rollup(staging_metrics(metrics)), f"{lake_root}/marts/{DAILY_MART_TABLE}"
    )


def run_refresh(
    spark: SparkSession,
    silver: DataFrame,
    lake_root: str,
    now: dt.datetime,
    unique_on: list[str] | None = None,
) -> RefreshResult:
    """Gate, then publish Gold, staging views and marts, then test the marts and log the results.

    Raises :class:`~orderlake.operators.quality.QualityGateError` naming the
    failed checks, before anything is written, when the gate fails.
    """
    report = run_checks(silver, order_suite(now, unique_on))
    rows = assert_passes(report)
    pinned_report = spark.createDataFrame(rows, report.schema)
    metrics, features = publish_gold(spark, silver, lake_root)
    publish_staging(spark)
    mart = load_feature_mart(spark, silver, metrics, lake_root).select(*FEATURE_MART_COLUMNS)
    daily = publish_daily_mart(spark, metrics, lake_root)
    tests = column_tests(mart, daily)
    pinned_tests = spark.createDataFrame(log_results(tests, LOG), tests.schema)
    return RefreshResult(pinned_report, metrics, features, mart, daily, pinned_tests)


def gold_freshness(features: DataFrame, metrics: DataFrame, now: dt.datetime) -> DataFrame:
    """Pass, warn or error for the two Gold tables by the age of their newest rows."""
    return source_freshness(
        [
            FreshnessSource(FEATURES_TABLE, features, "event_ts", *FEATURE_FRESHNESS),
            FreshnessSource(METRICS_TABLE, metrics, "window_end", *METRICS_FRESHNESS),
        ],
        now,
    )


EMPTY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("measure", T.DoubleType()),
        T.StructField("detail", T.StringType()),
    ]
)
