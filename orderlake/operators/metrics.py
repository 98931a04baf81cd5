"""Time-windowed metrics, daily rollups and table profiles.

All of these are grouped aggregations, which Spark evaluates partially in
every task before shuffling one row per group, so a hot restaurant does not
concentrate rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timeparse import day_start
from orderlake.schemas import DAILY_COLUMNS, METRICS_COLUMNS


def decimal_round(x: Column, places: int) -> Column:
    """Round half away from zero on the value's first 12 decimals; any double passes, NaN too."""
    return F.round(F.round(x, 12), places)


def tumbling_window_metrics(
    df: DataFrame,
    key: str,
    ts: str,
    size: str,
    measures: list[Column],
) -> DataFrame:
    """Aggregate ``measures`` per key and epoch-aligned window [start, end).

    Rows with a NULL time have no window and are left out; empty windows
    give no row.
    """
    agg = df.groupBy(key, F.window(ts, size).alias("_w")).agg(*measures)
    return agg.select(
        key,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *[c for c in agg.columns if c not in (key, "_w")],
    )


def conditional_rate(count_col: str, total_col: str) -> Column:
    """``count / total`` as a double, NULL when the total is 0."""
    return F.try_divide(F.col(count_col).cast("double"), F.col(total_col))


def restaurant_ops_metrics(silver: DataFrame, size: str = "1 hour") -> DataFrame:
    """Hourly per-restaurant volume, mean value, cancellations and mean ETA.

    Every row counts (rows are events, not orders); ``canceled_count``
    counts status exactly 'CANCELED'.
    """
    hourly = tumbling_window_metrics(
        silver,
        "restaurant_id",
        "event_ts",
        size,
        [
            F.count(F.lit(1)).alias("order_count"),
            F.avg("order_value_usd").alias("avg_order_value"),
            F.count_if(F.col("status") == "CANCELED").alias("canceled_count"),
            F.avg("eta_minutes").alias("avg_eta_minutes"),
        ],
    )
    return hourly.withColumn("cancel_rate", conditional_rate("canceled_count", "order_count")).select(
        *METRICS_COLUMNS
    )


def staging_metrics(metrics: DataFrame) -> DataFrame:
    """Hourly metric rows with at least one order."""
    return metrics.filter(F.col("order_count") > 0).select(*METRICS_COLUMNS)


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Per restaurant and UTC day, from hourly metrics.

    Totals are sums and the cancel rate is a ratio of sums (4 places), but
    the value and ETA averages are unweighted means of the hourly means
    (2 and 1 places).
    """
    daily = hourly.groupBy("restaurant_id", day_start(F.col("window_start")).alias("order_date")).agg(
        F.sum("order_count").cast("long").alias("total_orders"),
        F.sum("canceled_count").cast("long").alias("total_canceled"),
        F.avg("avg_order_value").alias("_value"),
        F.avg("avg_eta_minutes").alias("_eta"),
    )
    return daily.select(
        "restaurant_id",
        "order_date",
        "total_orders",
        "total_canceled",
        decimal_round(conditional_rate("total_canceled", "total_orders"), 4).alias("cancel_rate"),
        decimal_round(F.col("_value"), 2).alias("avg_order_value"),
        decimal_round(F.col("_eta"), 1).alias("avg_eta_minutes"),
    ).select(*DAILY_COLUMNS)


def weighted_daily_rollup(silver: DataFrame) -> DataFrame:
    """Daily restaurant performance with row-weighted averages.

    Equal to weighting each hour of :func:`daily_rollup` by its row count,
    computed straight from the events in one aggregation.
    """
    daily = silver.groupBy("restaurant_id", day_start(F.col("event_ts")).alias("order_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("status") == "CANCELED").alias("total_canceled"),
        F.avg("order_value_usd").alias("_value"),
        F.avg("eta_minutes").alias("_eta"),
    )
    return daily.select(
        "restaurant_id",
        "order_date",
        "total_orders",
        "total_canceled",
        decimal_round(conditional_rate("total_canceled", "total_orders"), 4).alias("cancel_rate"),
        decimal_round(F.col("_value"), 2).alias("avg_order_value"),
        decimal_round(F.col("_eta"), 1).alias("avg_eta_minutes"),
    )


def table_profile(df: DataFrame, key: str = "order_id", ts: str = "event_ts") -> DataFrame:
    """Row count, exact distinct non-NULL keys, NULL keys and latest time."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col(key)).alias(f"distinct_{key}s"),
        F.count_if(F.col(key).isNull()).alias(f"null_{key}s"),
        F.max(ts).alias(f"max_{ts}"),
    )


def approx_message_profile(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and latest time, approximate distinct keys and values.

    HyperLogLog++ sketches merge across tasks, so the cost stays one pass
    with constant memory per task; ``rsd`` 1% keeps estimates well within 5%.
    """
    return messages.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("timestamp").alias("max_timestamp"),
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_distinct_keys"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct_values"),
    )


def approx_distinct_per_window(
    df: DataFrame, key: str, ts: str, item: str, size: str = "1 hour", log_buckets: int = 14
) -> DataFrame:
    """Rows and estimated distinct ``item`` values per key and window.

    The sketches hold few items as they are and grow to ``2 ** log_buckets``
    buckets (a standard error of 0.8%) only where a window has many.
    """
    # Sketches skip empty strings, which are values like others here.
    hashed = F.when(F.col(item).isNotNull(), F.xxhash64(item))
    out = df.groupBy(key, F.window(ts, size).alias("_w")).agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(log_buckets))).alias("_approx"),
    )
    return out.select(
        key,
        F.col("_w.start").alias("window_start"),
        "event_rows",
        F.least(F.coalesce("_approx", F.lit(0)), F.col("event_rows")).cast("double").alias("approx_orders"),
    )


def order_deliveries(silver: DataFrame) -> DataFrame:
    """Per order: first creation, last delivery, quoted ETA at creation, restaurant.

    One grouped aggregation per order (partial on the map side).  The quoted
    ETA and restaurant come from the order's first CREATED and last
    DELIVERED rows respectively; orders without both events are left out.
    """
    created = F.when(F.col("status") == "CREATED", F.struct("event_ts", "eta_minutes"))
    delivered = F.when(F.col("status") == "DELIVERED", F.struct("event_ts", "restaurant_id"))
    per_order = silver.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(created).alias("_created"), F.max(delivered).alias("_delivered")
    )
    return per_order.filter(F.col("_created").isNotNull() & F.col("_delivered").isNotNull()).select(
        "order_id",
        F.col("_delivered.restaurant_id").alias("restaurant_id"),
        F.col("_created.event_ts").alias("created_ts"),
        F.col("_delivered.event_ts").alias("delivered_ts"),
        F.col("_created.eta_minutes").alias("quoted_eta_minutes"),
        ((F.unix_micros(F.col("_delivered.event_ts")) - F.unix_micros(F.col("_created.event_ts"))) / 60_000_000.0).alias(
            "delivery_minutes"
        ),
    )


def restaurant_sla_daily(silver: DataFrame) -> DataFrame:
    """Per restaurant and UTC day of delivery: how often the quoted ETA was missed.

    An order is late when its actual minutes from first CREATED to last
    DELIVERED exceed the ETA quoted at creation; orders with no quoted ETA
    count as delivered but neither late nor on time.
    """
    deliveries = order_deliveries(silver).filter(F.col("delivery_minutes") >= 0)
    late = F.col("delivery_minutes") > F.col("quoted_eta_minutes")
    daily = deliveries.groupBy("restaurant_id", day_start(F.col("delivered_ts")).alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        F.count("quoted_eta_minutes").alias("_quoted"),
        F.avg("delivery_minutes").alias("avg_delivery_minutes"),
        F.avg("quoted_eta_minutes").alias("avg_quoted_eta"),
    )
    return daily.select(
        "restaurant_id",
        "delivery_date",
        "delivered_orders",
        "late_orders",
        conditional_rate("late_orders", "_quoted").alias("late_share"),
        "avg_delivery_minutes",
        "avg_quoted_eta",
    )


def restated_hours(old: DataFrame, new: DataFrame) -> DataFrame:
    """Restaurant hours that were added, removed or changed between two versions of the hourly metrics.

    NULL equals NULL, restaurants included, and averages may differ in their last digits.
    """
    measures = ["order_count", "canceled_count", "avg_order_value", "avg_eta_minutes"]
    both = old.select("*", F.lit("old").alias("_side")).unionByName(new.select("*", F.lit("new").alias("_side")))
    sides = both.groupBy("restaurant_id", "window_start").agg(
        *[F.max(F.when(F.col("_side") == side, F.struct(*measures))).alias(side) for side in ("old", "new")]
    )

    def same(measure: str) -> Column:
        a, b = F.col(f"old.{measure}"), F.col(f"new.{measure}")
        if measure.endswith("_count"):
            return a == b
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))

    unchanged = same(measures[0]) & same(measures[1]) & same(measures[2]) & same(measures[3])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~unchanged, "changed")
    return sides.withColumn("change", change).filter("change is not null").select(
        "restaurant_id", "window_start", "change", *[F.col(f"{side}.{m}").alias(f"{side}_{m}") for m in measures for side in ("old", "new")]
    )
