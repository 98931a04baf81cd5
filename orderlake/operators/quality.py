"""Data-quality checks, suites, the publication gate and freshness grading.

A check is a name, an aggregate measure and a pass rule.  A suite runs all
of its checks as one aggregation, so the table is scanned once however many
checks there are, and the report is a few rows built from that one result.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import CHECK_COLUMNS

_LOG = logging.getLogger("orderlake.quality")


@dataclass(frozen=True)
class Check:
    name: str
    measure: Column
    passes: Callable[[Column], Column]
    describe: Callable[[Column], Column]


def _at(now: dt.datetime) -> Column:
    return F.lit(now).cast("timestamp")


def not_null(column: str) -> Check:
    """Passes when the column has no NULL (empty text and NaN are values)."""
    return Check(
        f"not_null:{column}",
        F.count_if(F.col(column).isNull()).cast("double"),
        lambda m: m == 0,
        lambda m: F.format_string("%d NULL rows", m.cast("long")),
    )


def unique(columns: list[str]) -> Check:
    """Passes when no value tuple repeats; NULL is a value equal to NULL."""
    return Check(
        f"unique:{','.join(columns)}",
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*columns))).cast("double"),
        lambda m: m == 0,
        lambda m: F.format_string("%d surplus rows", m.cast("long")),
    )


def between(column: str, low: float, high: float) -> Check:
    """Passes when every non-NULL value lies in [low, high]; NaN lies outside."""
    value = F.col(column)
    return Check(
        f"between:{column}",
        F.count_if(value.isNotNull() & ~value.between(low, high)).cast("double"),
        lambda m: m == 0,
        lambda m: F.format_string(f"%d values outside [{low}, {high}]", m.cast("long")),
    )


def freshness(column: str, max_lag_minutes: float, now: dt.datetime) -> Check:
    """Passes when now minus the latest value, in whole seconds / 60, is within the limit.

    Future values pass; an empty or all-NULL column fails.
    """
    lag = (F.unix_seconds(_at(now)) - F.unix_seconds(F.max(column))) / 60.0
    return Check(
        f"freshness:{column}",
        lag,
        lambda m: m.isNotNull() & (m <= max_lag_minutes),
        lambda m: F.when(m.isNull(), F.lit("no rows found")).otherwise(
            F.format_string(f"lag %.2f min, limit {max_lag_minutes} min", m)
        ),
    )


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One report row per check, in order, from a single aggregation of ``df``."""
    measured = df.agg(*[c.measure.alias(f"_m{i}") for i, c in enumerate(checks)])
    rows = [
        F.struct(
            F.lit(c.name).alias("check_name"),
            F.coalesce(c.passes(F.col(f"_m{i}")), F.lit(False)).alias("passed"),
            F.col(f"_m{i}").cast("double").alias("measure"),
            c.describe(F.col(f"_m{i}")).alias("detail"),
        )
        for i, c in enumerate(checks)
    ]
    return measured.select(F.inline(F.array(*rows))).select(*CHECK_COLUMNS)


def order_suite(now: dt.datetime, unique_on: list[str] | None = None) -> list[Check]:
    """The Silver suite: ids present, ids unique, amount in range, data fresh.

    ``unique_on`` defaults to the order id; the lifecycle suite passes
    (order_id, status), under which an order with several events is fine.
    """
    return [
        not_null("order_id"),
        not_null("customer_id"),
        unique(unique_on or ["order_id"]),
        between("order_value_usd", 0, 10000),
        freshness("event_ts", 60, now),
    ]


class QualityGateError(RuntimeError):
    """Raised when a gate's checks fail; carries the full report rows."""

    def __init__(self, failed: list[str], report: list[dict]):
        super().__init__(f"quality gate failed: {', '.join(failed)}")
        self.failed = failed
        self.report = report


def failed_checks(report: DataFrame) -> DataFrame:
    """Names of the failed checks, in report order."""
    return report.filter(~F.col("passed")).select("check_name")


def assert_passes(report: DataFrame, emit: Callable[[dict], None] | None = None) -> list[dict]:
    """Emit every result, then raise naming all failed checks.

    Results go to ``emit`` when given, else to the ``orderlake.quality`` log
    (failures as warnings).  The report has one row per check, so collecting
    it is bounded.
    """
    rows = [r.asDict() for r in report.collect()]
    for row in rows:
        if emit is not None:
            emit(row)
        else:
            _LOG.log(logging.INFO if row["passed"] else logging.WARNING, "%s", row)
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError(failed, rows)
    return rows


@dataclass(frozen=True)
class FreshnessSource:
    name: str
    table: DataFrame
    column: str
    warn_after_minutes: float
    error_after_minutes: float


def source_freshness(sources: list[FreshnessSource], now: dt.datetime) -> DataFrame:
    """Grade each source pass, warn or error by the age of its newest value."""
    graded = []
    for s in sources:
        latest = s.table.agg(F.max(s.column).alias("max_loaded_at"))
        age = (F.unix_micros(_at(now)) - F.unix_micros(F.col("max_loaded_at"))) / 60_000_000.0
        graded.append(
            latest.select(
                F.lit(s.name).alias("source_name"),
                "max_loaded_at",
                age.alias("age_minutes"),
            ).withColumn(
                "status",
                F.when(F.col("age_minutes").isNull(), "error")
                .when(F.col("age_minutes") <= s.warn_after_minutes, "pass")
                .when(F.col("age_minutes") <= s.error_after_minutes, "warn")
                .otherwise("error"),
            )
        )
    out = graded[0]
    for g in graded[1:]:
        out = out.unionByName(g)
    return out


def _test_rows(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("test_name"), F.col(col).cast("long").alias("failures"))
                    for name, col in pairs
                ]
            )
        )
    )


def feature_mart_tests(feature_mart: DataFrame) -> DataFrame:
    """Feature mart tests: order id unique (repeated values) and present, ETA present."""
    counts = feature_mart.agg(
        F.count_if(F.col("order_id").isNull()).alias("order_nulls"),
        F.count_if(F.col("eta_minutes").isNull()).alias("eta_nulls"),
    )
    repeated = (
        feature_mart.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .count()
        .filter(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("repeated"))
    )
    out = _test_rows(repeated, [("fct_eta_features.order_id.unique", "repeated")]).unionByName(
        _test_rows(
            counts,
            [
                ("fct_eta_features.order_id.not_null", "order_nulls"),
                ("fct_eta_features.eta_minutes.not_null", "eta_nulls"),
            ],
        )
    )
    return out.withColumn("passed", F.col("failures") == 0)


def daily_mart_tests(daily_mart: DataFrame) -> DataFrame:
    """Daily mart tests: restaurant present, cancel rate within [0, 1]."""
    counts = daily_mart.agg(
        F.count_if(F.col("restaurant_id").isNull()).alias("restaurant_nulls"),
        F.count_if(
            F.col("cancel_rate").isNotNull() & ((F.col("cancel_rate") < 0) | (F.col("cancel_rate") > 1))
        ).alias("rate_outside"),
    )
    out = _test_rows(
        counts,
        [
            ("dim_restaurant_daily_performance.restaurant_id.not_null", "restaurant_nulls"),
            ("dim_restaurant_daily_performance.cancel_rate.accepted_range", "rate_outside"),
        ],
    )
    return out.withColumn("passed", F.col("failures") == 0)


def column_tests(feature_mart: DataFrame, daily_mart: DataFrame) -> DataFrame:
    """The mart column tests: each returns its number of offending rows or values."""
    return feature_mart_tests(feature_mart).unionByName(daily_mart_tests(daily_mart))


def log_results(report: DataFrame, logger: logging.Logger) -> list[dict]:
    """Log every row of a small test report; failed tests as warnings."""
    rows = [r.asDict() for r in report.collect()]
    for row in rows:
        logger.log(logging.INFO if row.get("passed") else logging.WARNING, "%s", row)
    return rows
