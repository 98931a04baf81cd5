"""Runnable jobs for planning couriers and kitchen staff.

Like the jobs of :mod:`orderlake.plans.jobs`, each takes a session and the folder
of the input tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import demand, workload, zones
from orderlake.plans.jobs import SILVER, UTC, table

FORECAST_START = dt.datetime(2025, 6, 11, tzinfo=UTC)


def driver_workload_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy each driver was per UTC day, and how many orders they carried at once."""
    return workload.driver_workload_daily(table(spark, data_dir, SILVER))


def order_demand_forecast(spark: SparkSession, data_dir: str, start: dt.datetime = FORECAST_START) -> DataFrame:
    """New orders expected per restaurant in each hour of the day from ``start`` on."""
    return demand.order_demand_forecast(table(spark, data_dir, SILVER), start)


def delivery_zones(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Connected areas of dense demand on the map, as zones for placing couriers."""
    return zones.delivery_zones(table(spark, data_dir, SILVER), min_orders)
