"""How far the values of features have moved from a reference period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.sequence import running_totals
from orderlake.session import materialize

# Shares below this count as this much, so that an empty bin has a logarithm.
LEAST_SHARE = 0.0001


def feature_drift(values: DataFrame, features: list[str]) -> DataFrame:
    """Population stability index, means and NULL shares of each of ``features``.

    ``values`` has feature, value and current (false in the reference period).  Bins lie
    between the distinct deciles of the reference's values; NULL has a bin of its own.
    Equal values are counted first, so what follows grows with distinct values only.
    """
    counted = materialize(
        values.groupBy("feature", F.col("value").cast("double").alias("value")).agg(
            F.count_if(~F.col("current")).alias("r"), F.count_if("current").alias("c")
        )
    )
    known = counted.filter(F.col("value").isNotNull() & (F.col("r") > 0)).select("feature", "value", "r")
    running, _ = running_totals(known, ["feature"], [F.col("value")], F.floor(F.col("value") * 64), {"r": F.col("r")})
    totals = known.groupBy("feature").agg(F.sum("r").alias("total"))
    # The deciles that a value is the first to reach.
    reached = running.join(totals, "feature").filter(
        F.floor(F.col("_cum_r") * 10 / F.col("total")) > F.floor((F.col("_cum_r") - F.col("r")) * 10 / F.col("total"))
    )
    below_all = F.floor((F.col("_cum_r") - F.col("r")) * 10 / F.col("total")) < 9
    edges = reached.filter(below_all).groupBy("feature").agg(F.collect_set("value").alias("edges"))
    no_edges = F.expr("cast(array() as array<double>)")
    names = values.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    # At most nine edges for each feature.
    listed = F.broadcast(names.join(edges, "feature", "left").withColumn("edges", F.coalesce("edges", no_edges)))
    place = F.when(F.col("value").isNotNull(), F.size(F.filter("edges", lambda edge: edge < F.col("value"))))
    bins = counted.join(listed, "feature").groupBy("feature", place.alias("bin")).agg(
        F.sum("r").alias("r"), F.sum("c").alias("c"),
        F.sum(F.col("value") * F.col("r")).alias("r_sum"), F.sum(F.col("value") * F.col("c")).alias("c_sum"),
    )
    packed = bins.groupBy("feature").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in "rc"],
        *[F.sum(F.when(F.col("bin").isNull(), F.col(side)).otherwise(0)).alias(f"{side}_nulls") for side in "rc"],
        *[F.sum(f"{side}_sum").alias(f"{side}_sum") for side in "rc"],
        F.collect_list(F.struct("r", "c")).alias("bins"),
    )

    def share(count: str):
        return lambda b: F.greatest(b[count] / F.nullif(f"{count}_rows", F.lit(0)), F.lit(LEAST_SHARE))

    r, c = share("r"), share("c")
    psi = F.aggregate("bins", F.lit(0.0), lambda done, b: done + (c(b) - r(b)) * F.ln(c(b) / r(b)))
    return names.join(packed, "feature", "left").select(
        "feature", F.when((F.col("r_rows") > 0) & (F.col("c_rows") > 0), psi).alias("psi"),
        *[F.try_divide(f"{s}_sum", F.col(f"{s}_rows") - F.col(f"{s}_nulls")).alias(f"{name}_mean") for s, name in (("r", "reference"), ("c", "current"))],
        *[F.try_divide(f"{s}_nulls", f"{s}_rows").alias(f"{name}_null_share") for s, name in (("r", "reference"), ("c", "current"))],
    )
