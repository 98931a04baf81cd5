"""How busy drivers are: time with orders, and orders carried at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.lifecycle import DRIVER_ACTIVE, PLACEHOLDERS
from orderlake.functions.timeparse import hour_start
from orderlake.operators.features import order_states
from orderlake.operators.sequence import running_totals
from orderlake.session import materialize

DRIVER_DAY = ["driver_id", "day_start"]
MINUTE = 60_000_000.0


def work_by_day(silver: DataFrame) -> DataFrame:
    """Each stretch of work of a driver on an order, cut at midnight UTC.

    A driver works on an order from an active status until the order's next
    event; what comes last for an order starts no work.  Placeholder order ids
    stand for unrelated orders and are left out.
    """
    orders = silver.filter(~F.col("order_id").isin(*PLACEHOLDERS)).drop("partition")
    work = order_states(orders).filter(F.col("status").isin(*DRIVER_ACTIVE) & F.col("driver_id").isNotNull() & F.col("_until").isNotNull())
    last_instant = F.col("_until") - F.expr("INTERVAL 1 MICROSECOND")
    days = F.sequence(F.date_trunc("day", "event_ts"), F.date_trunc("day", last_instant), F.expr("INTERVAL 1 DAY"))
    return work.withColumn("day_start", F.explode(days)).select(
        *DRIVER_DAY, "order_id", F.greatest("event_ts", "day_start").alias("start"),
        F.least("_until", F.col("day_start") + F.expr("INTERVAL 1 DAY")).alias("end"),
    )


def driver_workload_daily(silver: DataFrame) -> DataFrame:
    """Per driver and UTC day: orders, minutes with any order, minutes over all orders, most orders at once.

    The orders at hand are a running total of starts and ends.  It is taken in
    hour buckets, so that a day of one driver never has to fit in one task.
    Busy time is the sum of the instants at which the total falls to zero, less
    those at which it leaves zero.
    """
    work = materialize(work_by_day(silver))
    length = F.unix_micros("end") - F.unix_micros("start")
    per_order = work.groupBy(*DRIVER_DAY, "order_id").agg(F.sum(length).alias("_length"))
    totals = per_order.groupBy(*DRIVER_DAY).agg(F.count(F.lit(1)).alias("orders"), (F.sum("_length") / MINUTE).alias("order_minutes"))

    steps = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))
    changes = work.select(*DRIVER_DAY, steps.alias("_s")).select(*DRIVER_DAY, "_s.*").groupBy(*DRIVER_DAY, "at").agg(F.sum("step").alias("step"))
    counted, _ = running_totals(changes, DRIVER_DAY, [F.col("at")], hour_start(F.col("at")), {"orders": F.col("step")}, tag="dw")
    now, before = F.col("_cum_orders"), F.col("_cum_orders") - F.col("step")
    since_midnight = F.unix_micros("at") - F.unix_micros("day_start")
    edge = F.when((before > 0) & (now == 0), since_midnight).when((before == 0) & (now > 0), -since_midnight)
    busy = counted.groupBy(*DRIVER_DAY).agg((F.sum(edge) / MINUTE).alias("busy_minutes"), F.max(now).alias("most_at_once"))
    return totals.join(busy, DRIVER_DAY).select(*DRIVER_DAY, "orders", "busy_minutes", "order_minutes", "most_at_once")
