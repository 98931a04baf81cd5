"""Predicting the delivery time of new orders with a saved model of earlier ones.

An order is described by what is known at its first CREATED event: the quoted ETA, the
hour of day, and how long the restaurant's deliveries took, compared with their quotes,
before the model was trained.  Those restaurant figures are saved beside the model, so
scoring reads no history and later events never change a prediction.  Huber loss keeps
the few orders that take days from dominating the fit.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.lifecycle import PLACEHOLDERS
from orderlake.operators.joins import lookup
from orderlake.operators.keyed import latest_per_key
from orderlake.operators.metrics import order_deliveries
from orderlake.session import materialize
from orderlake.sources.lake import read_table

CUTOFF = dt.datetime(2025, 6, 11, tzinfo=dt.timezone.utc)
INPUTS = ["quoted", "unquoted", "restaurant_delay", "hour_sin", "hour_cos"]
# A restaurant's mean delay counts like one of this many orders without delay.
PRIOR_ORDERS = 20
LEAST_MINUTES = 1.0


def created_orders(silver: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Per order its first CREATED event: created_at, restaurant_id, eta_minutes.  ``since`` leaves out earlier orders."""
    created = silver.filter((F.col("status") == "CREATED") & ~F.col("order_id").isin(*PLACEHOLDERS))
    rows = created.select("order_id", (-F.unix_micros("event_ts")).alias("_age"), F.col("event_ts").alias("created_at"), "restaurant_id", "eta_minutes")
    first = latest_per_key(rows, ["order_id"], ["_age"]).drop("_age")
    return first if since is None else first.filter(F.col("created_at") >= F.lit(since).cast("timestamp"))


def _inputs(orders: DataFrame, delays: DataFrame, usual: float) -> DataFrame:
    known = lookup(orders, delays, ["restaurant_id"], ["restaurant_delay"])
    turn = (F.hour("created_at") + F.minute("created_at") / 60) * (2 * math.pi / 24)
    return known.select(
        *orders.columns, F.coalesce(F.col("eta_minutes").cast("double"), F.lit(usual)).alias("quoted"), F.col("eta_minutes").isNull().cast("double").alias("unquoted"),
        F.coalesce("restaurant_delay", F.lit(0.0)).alias("restaurant_delay"), F.sin(turn).alias("hour_sin"), F.cos(turn).alias("hour_cos"),
    )


def save_delivery_model(silver: DataFrame, path: str) -> bool:
    """Learn delivery minutes from the deliveries in ``silver`` and save all that scoring needs at ``path``.

    Returns False, and saves nothing, if there is no delivery to learn from.
    """
    minutes = order_deliveries(silver).select("order_id", "delivery_minutes")
    orders = materialize(created_orders(silver).join(minutes, "order_id"))
    count, usual = orders.agg(F.count(F.lit(1)), F.coalesce(F.avg("eta_minutes"), F.avg("delivery_minutes"))).first()
    if not count:
        return False
    delay = F.sum(F.col("delivery_minutes") - F.coalesce("eta_minutes", F.lit(usual))) / (F.count(F.lit(1)) + PRIOR_ORDERS)
    orders.groupBy("restaurant_id").agg(delay.alias("restaurant_delay")).withColumn("usual", F.lit(usual)).write.parquet(f"{path}/restaurants")
    data = _inputs(orders, read_table(orders.sparkSession, f"{path}/restaurants"), usual).cache()
    try:
        loss = "huber" if count > 100 else "squaredError"
        fit = LinearRegression(labelCol="delivery_minutes", loss=loss, solver="l-bfgs", regParam=0.01, maxIter=100)
        Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="features"), fit]).fit(data).write().save(f"{path}/regression")
    finally:
        data.unpersist()
    return True


def predict_deliveries(orders: DataFrame, path: str | None) -> DataFrame:
    """Per order of :func:`created_orders` its predicted delivery, by the model at ``path``; NULL without a model."""
    spark: SparkSession = orders.sparkSession
    if path is None:
        scored = orders.withColumn("prediction", F.lit(None).cast("double"))
    else:
        restaurants = read_table(spark, f"{path}/restaurants")
        usual = restaurants.select("usual").first()[0]
        scored = PipelineModel.load(f"{path}/regression").transform(_inputs(orders, restaurants, usual))
    minutes = F.when(F.col("prediction").isNotNull(), F.greatest("prediction", F.lit(LEAST_MINUTES)))
    predicted_at = F.timestamp_micros(F.unix_micros("created_at") + F.round(minutes * 60_000_000).cast("long"))
    return scored.select("order_id", "created_at", minutes.alias("predicted_minutes"), predicted_at.alias("predicted_delivery_at"))
