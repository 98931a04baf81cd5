"""Training the ETA model the feature mart is built for.

The label is an order's actual delivery time in minutes (first CREATED to
last DELIVERED event); the inputs are the mart's feature columns.  Orders
are split into training and held-out sets by a hash of the order id, so the
split is stable across runs and needs no shuffle.  The model is a Spark ML
linear regression with Huber loss (distributed L-BFGS): placeholder order
ids shared by unrelated orders give labels of days, which a squared loss
would let dominate the fit, while Huber loss bounds their pull without
dropping any row.  The report compares the model on the held-out orders with
the quoted ETA used as a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.features import DEFAULT_ON_TIME_RATE, feature_mart

FEATURE_INPUTS = [
    "eta_minutes",
    "driver_active_orders",
    "restaurant_open_orders",
    "restaurant_on_time_rate_rolling",
    "restaurant_recent_cancel_rate",
    "restaurant_recent_avg_eta",
]
HELD_OUT_PERCENT = 20


def delivery_minutes(silver: DataFrame) -> DataFrame:
    """Per order: minutes from its first CREATED to its last DELIVERED event."""
    per_order = silver.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "CREATED", F.col("event_ts"))).alias("_created"),
        F.max(F.when(F.col("status") == "DELIVERED", F.col("event_ts"))).alias("_delivered"),
    )
    minutes = (F.unix_micros("_delivered") - F.unix_micros("_created")) / 60_000_000.0
    return per_order.select("order_id", minutes.alias("delivery_minutes")).filter(
        F.col("delivery_minutes") > 0
    )


def training_set(mart: DataFrame, labels: DataFrame) -> DataFrame:
    """Mart features with the label; unknown inputs get neutral stand-ins."""
    joined = mart.join(labels, "order_id", "inner").filter(F.col("eta_minutes").isNotNull())
    return joined.select(
        "order_id",
        F.col("eta_minutes").cast("double").alias("eta_minutes"),
        F.col("driver_active_orders").cast("double").alias("driver_active_orders"),
        F.col("restaurant_open_orders").cast("double").alias("restaurant_open_orders"),
        F.coalesce("restaurant_on_time_rate_rolling", F.lit(DEFAULT_ON_TIME_RATE)).alias(
            "restaurant_on_time_rate_rolling"
        ),
        F.coalesce("restaurant_recent_cancel_rate", F.lit(0.0)).alias("restaurant_recent_cancel_rate"),
        F.coalesce("restaurant_recent_avg_eta", F.col("eta_minutes").cast("double")).alias(
            "restaurant_recent_avg_eta"
        ),
        "delivery_minutes",
    )


def held_out(df: DataFrame, percent: int = HELD_OUT_PERCENT) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) split by a stable hash of the order id."""
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(100))
    return df.filter(bucket >= percent), df.filter(bucket < percent)


def _score(spark: SparkSession, name: str, predictions: DataFrame, train_rows: int) -> tuple:
    metrics = []
    for metric in ("rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(labelCol="delivery_minutes", predictionCol="prediction", metricName=metric)
        metrics.append(float(evaluator.evaluate(predictions)))
    return (name, train_rows, predictions.count(), *metrics)


def train_and_evaluate(spark: SparkSession, silver: DataFrame, metrics_table: DataFrame) -> DataFrame:
    """Fit the model on the mart's features; report held-out accuracy.

    One row for the model and one for the quoted-ETA baseline.
    """
    data = training_set(feature_mart(silver, metrics_table), delivery_minutes(silver))
    return fit_and_score(spark, data, FEATURE_INPUTS)


# Inputs of the leak-free model: the quoted ETA and features as of creation.
POINT_IN_TIME_INPUTS = [
    "eta_minutes",
    "driver_active_orders",
    "restaurant_open_orders",
    "on_time_rate",
    "last_hour_cancel_rate",
    "last_hour_avg_eta",
]


def point_in_time_training_set(rows: DataFrame) -> DataFrame:
    """Leak-free training rows with unknown inputs given neutral stand-ins."""
    return rows.filter(F.col("quoted_eta_minutes").isNotNull()).select(
        "order_id",
        F.col("quoted_eta_minutes").cast("double").alias("eta_minutes"),
        F.col("driver_active_orders").cast("double").alias("driver_active_orders"),
        F.col("restaurant_open_orders").cast("double").alias("restaurant_open_orders"),
        F.col("on_time_rate").cast("double").alias("on_time_rate"),
        F.coalesce("last_hour_cancel_rate", F.lit(0.0)).alias("last_hour_cancel_rate"),
        F.coalesce("last_hour_avg_eta", F.col("quoted_eta_minutes").cast("double")).alias("last_hour_avg_eta"),
        "delivery_minutes",
    )


def fit_and_score(spark: SparkSession, data: DataFrame, inputs: list[str]) -> DataFrame:
    """Fit on the training orders of ``data``; score it and the quoted ETA on held-out orders."""
    data = data.cache()
    try:
        train, test = held_out(data)
        model = Pipeline(
            stages=[
                VectorAssembler(inputCols=inputs, outputCol="features"),
                LinearRegression(
                    featuresCol="features", labelCol="delivery_minutes", loss="huber",
                    solver="l-bfgs", regParam=0.01, maxIter=200,
                ),
            ]
        ).fit(train)
        train_rows = train.count()
        rows = [
            _score(spark, "linear_regression", model.transform(test), train_rows),
            _score(spark, "quoted_eta", test.withColumn("prediction", F.col("eta_minutes")), train_rows),
        ]
    finally:
        data.unpersist()
    return spark.createDataFrame(
        rows, "model string, train_rows long, test_rows long, rmse double, mae double, r2 double"
    )
