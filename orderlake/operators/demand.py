"""Forecasts of new orders per restaurant and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import materialize

# Days after which an order counts half.
HALF_LIFE_DAYS = 14
# How many days of a restaurant's own hour the common daily course is worth.
PRIOR_DAYS = 7.0
HOUR = 3_600_000_000


def order_demand_forecast(silver: DataFrame, start: dt.datetime) -> DataFrame:
    """New orders expected per restaurant in each of the 24 hours from ``start``, a whole hour, on.

    An hour's forecast is the restaurant's mean for that hour of the day, drawn
    towards its daily mean spread over the day as the orders of all restaurants
    are.  Recent days weigh more.  Only orders created before ``start`` count;
    restaurants without any get no forecast.
    """
    begin = F.lit(start).cast("timestamp")
    hours_back = F.floor((F.unix_micros(begin) - F.unix_micros("event_ts") - 1) / F.lit(HOUR))
    created = silver.filter((F.col("status") == "CREATED") & F.col("restaurant_id").isNotNull() & (F.col("event_ts") < begin))
    aged = created.select("restaurant_id", (23 - hours_back % 24).cast("int").alias("hour"), F.floor(hours_back / 24).alias("day"))
    weight = F.pow(F.lit(0.5), F.col("day") / HALF_LIFE_DAYS)
    hourly = materialize(aged.groupBy("restaurant_id", "hour").agg(F.sum(weight).alias("own"), F.max("day").alias("day")))

    # All days since the first order, each by its weight.
    fade = 0.5 ** (1 / HALF_LIFE_DAYS)
    days = (1 - F.pow(F.lit(fade), hourly.agg(F.max("day")).scalar() + 1)) / (1 - fade)
    course = hourly.groupBy("hour").agg(F.sum("own").alias("all_own"))
    share = F.coalesce(F.try_divide("all_own", hourly.agg(F.sum("own")).scalar()), F.lit(0.0))
    restaurants = hourly.groupBy("restaurant_id").agg(
        F.sum("own").alias("total"), F.map_from_entries(F.collect_list(F.struct("hour", "own"))).alias("by_hour")
    )
    every_hour = restaurants.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    # One row per hour of the day.
    placed = every_hour.join(F.broadcast(course), "hour", "left")
    own = F.coalesce(F.try_element_at("by_hour", F.col("hour")), F.lit(0.0))
    expected = (own + PRIOR_DAYS * F.col("total") / days * share) / (days + PRIOR_DAYS)
    return placed.select(
        "restaurant_id", F.timestamp_micros(F.unix_micros(begin) + F.col("hour") * F.lit(HOUR)).alias("window_start"), expected.alias("expected_orders")
    )
