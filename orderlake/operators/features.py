"""ETA model features: load counts, trailing on-time rates and point-in-time forms.

Two families live here.

* The all-time features (``driver_load``, ``restaurant_backlog``,
  ``trailing_rate``, ``eta_model_features``) are the published Gold
  definitions: counts over all time and the on-time rate as of the order's
  own delivery, copied to the order's other rows.
* The point-in-time features (``point_in_time_counts``,
  ``point_in_time_features``) use only events strictly earlier than each row,
  so adding later events never changes a row; they are what a model must be
  trained on to avoid leaking the future.

Running counts use :mod:`orderlake.operators.sequence`, so a hot restaurant
or driver is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.lifecycle import DRIVER_ACTIVE, RESTAURANT_OPEN, status_rank
from orderlake.functions.timeparse import hour_start
from orderlake.operators.joins import lookup
from orderlake.operators.keyed import latest_per_key
from orderlake.operators.sequence import next_in_group, running_totals, trailing_mean
from orderlake.operators.metrics import order_deliveries
from orderlake.schemas import FEATURE_COLUMNS, FEATURE_MART_COLUMNS, STAGED_FEATURE_COLUMNS
from orderlake.session import materialize

ON_TIME_LIMIT_MINUTES = 45
TRAILING_DELIVERIES = 49
DEFAULT_ON_TIME_RATE = 0.8


def status_filter(df: DataFrame, statuses: list[str]) -> DataFrame:
    """Rows whose status is exactly one of ``statuses`` (NULL never matches)."""
    return df.filter(F.col("status").isin(*statuses))


def count_per_key(df: DataFrame, key: str, statuses: list[str], out_col: str) -> DataFrame:
    """All-time rows with a non-NULL order id per ``key`` in ``statuses``.

    NULL is one key value; an order in two of the statuses counts twice.
    """
    return status_filter(df, statuses).groupBy(key).agg(F.count("order_id").alias(out_col))


def driver_load(silver: DataFrame) -> DataFrame:
    return count_per_key(silver, "driver_id", DRIVER_ACTIVE, "driver_active_orders")


def restaurant_backlog(silver: DataFrame) -> DataFrame:
    return count_per_key(silver, "restaurant_id", RESTAURANT_OPEN, "restaurant_open_orders")


def on_time_flag(eta: Column, limit: int = ON_TIME_LIMIT_MINUTES) -> Column:
    """1 when the quoted ETA is within the limit, 0 above it, NULL unknown."""
    return F.when(eta.isNotNull(), (eta <= limit).cast("int"))


def trailing_rate(
    silver: DataFrame,
    rows: int = TRAILING_DELIVERIES,
    limit: int = ON_TIME_LIMIT_MINUTES,
) -> DataFrame:
    """Per delivery: the on-time share of the restaurant's ``rows`` previous deliveries.

    Deliveries are ordered by event time, then order id; the row itself is
    excluded and the first delivery gets NULL.
    """
    tiebreak = [c for c in ("kafka_ts", "partition", "offset") if c in silver.columns]
    delivered = status_filter(silver, ["DELIVERED"]).select(
        "order_id", "restaurant_id", "event_ts", "eta_minutes", *tiebreak
    )
    rated = trailing_mean(
        delivered,
        ["restaurant_id"],
        [F.col("event_ts").asc(), F.col("order_id").asc(), *[F.col(c).asc() for c in tiebreak]],
        hour_start(F.col("event_ts")),
        on_time_flag(F.col("eta_minutes"), limit),
        rows,
        "restaurant_on_time_rate_rolling",
    )
    return rated.select("order_id", "restaurant_id", "event_ts", "restaurant_on_time_rate_rolling")


FEATURE_DEFAULTS = {
    "driver_active_orders": 0,
    "restaurant_open_orders": 0,
    "restaurant_on_time_rate_rolling": DEFAULT_ON_TIME_RATE,
}


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs of the given columns by their defaults, keeping column types."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def features_before_defaults(silver: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feature rows with the looked-up counts and rate, NULL where nothing matched."""
    keep = keep or []
    base = silver.select("order_id", "restaurant_id", "driver_id", "eta_minutes", "event_ts", *keep)
    with_driver = lookup(base, driver_load(silver), ["driver_id"], ["driver_active_orders"])
    with_backlog = lookup(with_driver, restaurant_backlog(silver), ["restaurant_id"], ["restaurant_open_orders"])
    history = trailing_rate(silver).select("order_id", "restaurant_id", "restaurant_on_time_rate_rolling")
    return lookup(with_backlog, history, ["order_id", "restaurant_id"], ["restaurant_on_time_rate_rolling"])


def eta_model_features(silver: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One feature row per Silver row, with the all-time load counts.

    ``driver_active_orders`` and ``restaurant_open_orders`` are 0 when the
    id is NULL or unmatched; the on-time rate is that of the delivered row
    with the same order and restaurant, else 0.8.  ``keep`` carries extra
    Silver columns through (the feature mart needs the status).
    """
    keep = keep or []
    filled = fill_defaults(features_before_defaults(silver, keep), FEATURE_DEFAULTS)
    return filled.select(
        "order_id", "restaurant_id", "driver_id", "eta_minutes", "event_ts",
        "driver_active_orders", "restaurant_open_orders", "restaurant_on_time_rate_rolling", *keep,
    )


def staging_features(features: DataFrame) -> DataFrame:
    """Feature rows with an order id, event time last."""
    return features.filter(F.col("order_id").isNotNull()).select(*STAGED_FEATURE_COLUMNS)


# Columns of the hourly metrics that the mart takes, and their names there.
RECENT_METRICS = {"cancel_rate": "restaurant_recent_cancel_rate", "avg_eta_minutes": "restaurant_recent_avg_eta"}


def feature_mart(
    silver: DataFrame, metrics: DataFrame, after: Column | None = None, more_metrics: dict[str, str] | None = None
) -> DataFrame:
    """One row per order: its latest features and its hour's restaurant metrics.

    With ``after`` only orders with a later event are built; older events are
    read for the counts and rates alone.  ``more_metrics`` names further columns
    of the metrics to take, appended under the names given there.

    Each order's latest Silver row is chosen first (event time, then
    lifecycle order, then status text), and features are looked up for those
    rows only, so the lookups handle one row per order rather than one per
    event.  The counts and rates still come from all of Silver.  The hour is
    the metrics window with ``window_start <= event_ts < window_end``; a NULL
    restaurant or a missing hour gives NULL metrics.
    """
    ranked = silver.select(
        "order_id", "event_ts", status_rank(F.col("status")).alias("_rank"), "status",
        "restaurant_id", "driver_id", "eta_minutes",
    )
    if after is not None:
        ranked = ranked.filter(F.col("event_ts") > after)
    latest_rows = latest_per_key(ranked, ["order_id"], ["event_ts", "_rank", "status"])
    with_driver = lookup(latest_rows, driver_load(silver), ["driver_id"], ["driver_active_orders"])
    with_backlog = lookup(with_driver, restaurant_backlog(silver), ["restaurant_id"], ["restaurant_open_orders"])
    history = trailing_rate(silver).select("order_id", "restaurant_id", "restaurant_on_time_rate_rolling")
    with_rate = lookup(with_backlog, history, ["order_id", "restaurant_id"], ["restaurant_on_time_rate_rolling"])
    filled = fill_defaults(with_rate, FEATURE_DEFAULTS).select(
        "order_id", "event_ts", "_rank", "status", "restaurant_id", "driver_id", "eta_minutes",
        "driver_active_orders", "restaurant_open_orders", "restaurant_on_time_rate_rolling",
    )
    # Several delivered rows of one order at one restaurant give several rates.
    latest = latest_per_key(filled, ["order_id"], ["event_ts", "_rank", "status"])
    keyed = latest.withColumn("_hour", hour_start(F.col("event_ts")))
    hourly = metrics.select(
        "restaurant_id",
        F.col("window_start").alias("_hour"),
        *[F.col(c).alias(name) for c, name in {**RECENT_METRICS, **(more_metrics or {})}.items()],
    )
    joined = lookup(keyed, hourly, ["restaurant_id", "_hour"], hourly.columns[2:])
    return joined.select(*FEATURE_MART_COLUMNS, *(more_metrics or {}).values())


def order_current_status(silver: DataFrame, more: list[Column] | None = None) -> DataFrame:
    """Each order's latest event and its number of rows, and ``more`` aggregates.

    Latest is the greatest event time, then the later lifecycle status,
    then the greater status text, then the later landing and offset.
    """
    ranked = silver.withColumn("_rank", status_rank(F.col("status")))
    top = ranked.groupBy("order_id").agg(
        F.max(
            F.struct(
                "event_ts", "_rank", "status", "_ingested_at", "offset", "partition",
                "kafka_ts", "restaurant_id", "driver_id",
            )
        ).alias("_top"),
        F.count(F.lit(1)).alias("event_count"),
        *(more or []),
    )
    return top.select(
        "order_id",
        F.col("_top.status").alias("status"),
        F.col("_top.restaurant_id").alias("restaurant_id"),
        F.col("_top.driver_id").alias("driver_id"),
        F.col("_top.event_ts").alias("event_ts"),
        *top.columns[2:],
    )


def order_lifecycle_facts(silver: DataFrame) -> DataFrame:
    """Per order the first time of each lifecycle status, the minutes between them and its current state."""
    steps = {"CREATED": "created_at", "ACCEPTED": "accepted_at", "PICKED_UP": "picked_up_at", "DELIVERED": "delivered_at", "CANCELED": "canceled_at"}
    firsts = [F.min(F.when(F.col("status") == status, F.col("event_ts"))).alias(name) for status, name in steps.items()]

    def minutes(start: str, end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / 60_000_000.0

    known = F.filter(F.array("created_at", "accepted_at", "picked_up_at", "delivered_at"), lambda t: t.isNotNull())
    return order_current_status(silver, firsts).select(
        "order_id", "restaurant_id", "driver_id", F.col("status").alias("current_status"), *steps.values(),
        minutes("created_at", "accepted_at").alias("minutes_to_accept"),
        minutes("accepted_at", "picked_up_at").alias("minutes_to_pick_up"),
        minutes("picked_up_at", "delivered_at").alias("minutes_to_deliver"),
        minutes("created_at", "delivered_at").alias("minutes_total"),
        (F.array_sort(known) == known).alias("in_order"),
    )


def online_features(silver: DataFrame, metrics: DataFrame, now: dt.datetime) -> DataFrame:
    """The current ETA features of each driver and restaurant, as an event at ``now`` would see them.

    Only events before ``now`` count.  One row per entity, for a store that serves a model.
    """
    at = F.lit(now).cast("timestamp")
    silver = silver.filter(F.col("event_ts") < at)
    events = silver.withColumn("_rank", status_rank(F.col("status")))
    latest = events.groupBy("order_id").agg(
        F.max(F.struct("event_ts", "_rank", "status", "_ingested_at", "offset", "partition", "driver_id", "restaurant_id")).alias("_top")
    ).select("_top.*")

    def entities(entity: str, kind: str) -> DataFrame:
        seen = silver.filter(F.col(entity).isNotNull()).groupBy(F.col(entity).alias("entity_id")).agg(F.max("event_ts").alias("last_event_ts"))
        active = latest.filter(F.col("status").isin(*ENTITY_STATES[entity])).groupBy(F.col(entity).alias("entity_id"))
        joined = lookup(seen, active.agg(F.count(F.lit(1)).alias("active_orders")), ["entity_id"], ["active_orders"])
        return joined.withColumn("entity_type", F.lit(kind)).withColumn("active_orders", F.coalesce("active_orders", F.lit(0).cast("long")))

    newest_first = Window.partitionBy("restaurant_id").orderBy(F.desc("event_ts"), F.desc("order_id"))
    delivered = status_filter(silver, ["DELIVERED"]).withColumn("_n", F.row_number().over(newest_first))
    rates = delivered.filter(F.col("_n") <= TRAILING_DELIVERIES).groupBy(F.col("restaurant_id").alias("entity_id")).agg(
        F.avg(on_time_flag(F.col("eta_minutes"))).alias("on_time_rate")
    )
    closed = metrics.filter(F.col("window_end") <= at).groupBy(F.col("restaurant_id").alias("entity_id")).agg(
        F.max(F.struct("window_end", "cancel_rate", "avg_eta_minutes")).alias("_hour")
    ).select("entity_id", F.col("_hour.cancel_rate").alias("last_hour_cancel_rate"), F.col("_hour.avg_eta_minutes").alias("last_hour_avg_eta"))
    restaurants = lookup(entities("restaurant_id", "restaurant"), rates, ["entity_id"], ["on_time_rate"])
    restaurants = lookup(restaurants, closed, ["entity_id"], ["last_hour_cancel_rate", "last_hour_avg_eta"])
    restaurants = restaurants.withColumn("on_time_rate", F.coalesce("on_time_rate", F.lit(DEFAULT_ON_TIME_RATE)))
    return restaurants.unionByName(entities("driver_id", "driver"), allowMissingColumns=True).select(
        "entity_type", "entity_id", "active_orders", "on_time_rate", "last_hour_cancel_rate", "last_hour_avg_eta", "last_event_ts"
    )


def order_states(silver: DataFrame) -> DataFrame:
    """State changes per order: one state per (order, event time), with its end.

    At equal times the later lifecycle status gives the state.  A state holds
    for instants after its event time up to and including the next state's.
    """
    tiebreak = [c for c in ("_ingested_at", "offset", "partition") if c in silver.columns]
    events = silver.filter(F.col("order_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "order_id", "event_ts", "status", "driver_id", "restaurant_id", *tiebreak,
        status_rank(F.col("status")).alias("_rank"),
    )
    states = latest_per_key(events, ["order_id", "event_ts"], ["_rank", "status", *tiebreak])
    # Placeholder order ids are shared by unrelated orders, so one order can
    # hold very many states; the next state is found in hour buckets rather
    # than by sorting a whole order in one task.
    return next_in_group(states, ["order_id"], "event_ts", hour_start(F.col("event_ts")), "_until", tag="os")


ENTITY_STATES = {"driver_id": DRIVER_ACTIVE, "restaurant_id": RESTAURANT_OPEN}


def _counts_before(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Per (entity kind, entity, time): orders whose state just before then is active.

    Drivers and restaurants share one timeline keyed by (kind, id).  Each
    active state adds +1 from its start and -1 from its end; at equal times
    queries sort before changes, which makes "before" strict.
    """
    parts = []
    for entity, active in ENTITY_STATES.items():
        opened = states.filter(F.col("status").isin(*active) & F.col(entity).isNotNull())
        kind = F.lit(entity).alias("_entity_kind")
        parts.append(opened.select(kind, F.col(entity).alias("_entity"), F.col("event_ts").alias("_t"),
                                   F.lit(1).alias("_kind"), F.lit(1).alias("_d")))
        parts.append(opened.filter(F.col("_until").isNotNull()).select(
            kind, F.col(entity).alias("_entity"), F.col("_until").alias("_t"), F.lit(1).alias("_kind"), F.lit(-1).alias("_d")
        ))
        parts.append(rows.filter(F.col(entity).isNotNull()).select(
            kind, F.col(entity).alias("_entity"), F.col("event_ts").alias("_t"), F.lit(0).alias("_kind"), F.lit(0).alias("_d")
        ).distinct())
    timeline = parts[0]
    for part in parts[1:]:
        timeline = timeline.unionByName(part)
    seq, _ = running_totals(
        timeline,
        ["_entity_kind", "_entity"],
        [F.col("_t").asc(), F.col("_kind").asc()],
        hour_start(F.col("_t")),
        {"d": F.col("_d")},
        tag="pc",
    )
    return seq.filter(F.col("_kind") == 0).select(
        "_entity_kind", "_entity", F.col("_t").alias("event_ts"), F.col("_cum_d").alias("_count")
    )


def point_in_time_counts(silver: DataFrame) -> DataFrame:
    """Driver load and restaurant backlog as they stood just before each row.

    An order's state at an instant is its latest event strictly before it.
    Counts depend only on (entity, time), so they are computed once per
    distinct pair and joined back to every row.
    """
    states = materialize(order_states(silver))
    rows = silver.select("order_id", "status", "restaurant_id", "driver_id", "event_ts")
    counts = materialize(_counts_before(rows, states))

    def of(entity: str, out_col: str) -> DataFrame:
        return counts.filter(F.col("_entity_kind") == entity).select(
            F.col("_entity").alias(entity), "event_ts", F.col("_count").alias(out_col)
        )

    out = lookup(rows, of("driver_id", "driver_active_orders"), ["driver_id", "event_ts"], ["driver_active_orders"])
    out = lookup(out, of("restaurant_id", "restaurant_open_orders"), ["restaurant_id", "event_ts"], ["restaurant_open_orders"])
    return out.select(
        "order_id", "status", "restaurant_id", "driver_id", "event_ts",
        F.coalesce("driver_active_orders", F.lit(0).cast("long")).alias("driver_active_orders"),
        F.coalesce("restaurant_open_orders", F.lit(0).cast("long")).alias("restaurant_open_orders"),
    )


def on_time_rate_before(
    silver: DataFrame,
    rows: int = TRAILING_DELIVERIES,
    limit: int = ON_TIME_LIMIT_MINUTES,
) -> DataFrame:
    """Per (restaurant, time): on-time share of the latest ``rows`` earlier deliveries.

    Deliveries strictly before the time count, ordered by event time then
    order id; 0.8 when none has a known ETA.
    """
    delivered = status_filter(silver, ["DELIVERED"]).filter(
        F.col("restaurant_id").isNotNull() & F.col("event_ts").isNotNull()
    )
    done = delivered.select(
        "restaurant_id", F.col("event_ts").alias("_t"), F.lit(1).alias("_kind"), "order_id",
        F.lit(1).alias("_isd"),
        F.coalesce(on_time_flag(F.col("eta_minutes"), limit), F.lit(0)).alias("_s"),
        F.col("eta_minutes").isNotNull().cast("int").alias("_c"),
    )
    asks = (
        silver.filter(F.col("restaurant_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("restaurant_id", F.col("event_ts").alias("_t"))
        .distinct()
        .select(
            "restaurant_id", "_t", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("order_id"),
            F.lit(0).alias("_isd"), F.lit(0).alias("_s"), F.lit(0).alias("_c"),
        )
    )
    seq, gkeys = running_totals(
        asks.unionByName(done),
        ["restaurant_id"],
        [F.col("_t").asc(), F.col("_kind").asc(), F.col("order_id").asc()],
        hour_start(F.col("_t")),
        {"isd": F.col("_isd"), "s": F.col("_s"), "c": F.col("_c")},
        tag="ot",
    )
    seq = materialize(seq)
    back = seq.filter(F.col("_kind") == 1).select(
        *gkeys,
        (F.col("_cum_isd") + rows).alias("_k"),
        F.col("_cum_s").alias("_back_s"),
        F.col("_cum_c").alias("_back_c"),
    )
    asked = seq.filter(F.col("_kind") == 0).select(
        "restaurant_id", "_t", *gkeys, F.col("_cum_isd").alias("_k"), "_cum_s", "_cum_c"
    )
    joined = asked.join(back, on=gkeys + ["_k"], how="left")
    total = F.col("_cum_s") - F.coalesce(F.col("_back_s"), F.lit(0))
    count = F.col("_cum_c") - F.coalesce(F.col("_back_c"), F.lit(0))
    return joined.select(
        "restaurant_id",
        F.col("_t").alias("event_ts"),
        F.when(count > 0, total / count).otherwise(F.lit(DEFAULT_ON_TIME_RATE)).alias("on_time_rate"),
    )


def last_closed_hour(metrics: DataFrame) -> DataFrame:
    """Per restaurant hour: the metrics of the restaurant's previous hour with data.

    For an event in hour H, the closed hour with the greatest end at or
    before the event is the restaurant's last metrics row before H, as long
    as the metrics were built from the same events (so H itself has a row).
    Each restaurant holds one row per hour, so the window stays small.
    """
    per_restaurant = Window.partitionBy("restaurant_id").orderBy("window_start")
    return metrics.filter(F.col("restaurant_id").isNotNull()).select(
        "restaurant_id",
        F.col("window_start").alias("_hour"),
        F.lag("cancel_rate").over(per_restaurant).alias("last_hour_cancel_rate"),
        F.lag("avg_eta_minutes").over(per_restaurant).alias("last_hour_avg_eta"),
    )


def point_in_time_features(silver: DataFrame, metrics: DataFrame) -> DataFrame:
    """Leak-free features per row: earlier deliveries' on-time rate and last closed hour."""
    rows = silver.select("order_id", "status", "restaurant_id", "event_ts")
    rates = on_time_rate_before(silver)
    out = lookup(rows, rates, ["restaurant_id", "event_ts"], ["on_time_rate"])
    out = out.withColumn("_hour", hour_start(F.col("event_ts")))
    out = lookup(out, last_closed_hour(metrics), ["restaurant_id", "_hour"], ["last_hour_cancel_rate", "last_hour_avg_eta"])
    return out.select(
        "order_id", "status", "restaurant_id", "event_ts",
        F.coalesce("on_time_rate", F.lit(DEFAULT_ON_TIME_RATE)).alias("on_time_rate"),
        "last_hour_cancel_rate", "last_hour_avg_eta",
    )


__all__ = [
    "FEATURE_COLUMNS",
    "driver_load",
    "eta_model_features",
    "feature_mart",
    "lookup",
    "order_current_status",
    "point_in_time_counts",
    "point_in_time_features",
    "restaurant_backlog",
    "status_filter",
    "trailing_rate",
]


def point_in_time_training_set(silver: DataFrame, metrics_table: DataFrame) -> DataFrame:
    """Leak-free ETA training rows: features as of each order's first CREATED event.

    The label is the actual delivery time (first CREATED to last DELIVERED).
    Every feature uses only events strictly before the creation instant, so
    the rows are what a model sees when it quotes an ETA.
    """
    deliveries = order_deliveries(silver).filter(F.col("delivery_minutes") >= 0)
    created = silver.filter(F.col("status") == "CREATED").select("order_id", "event_ts")
    counts = point_in_time_counts(silver).filter(F.col("status") == "CREATED").select(
        "order_id", "event_ts", "driver_active_orders", "restaurant_open_orders"
    )
    pit = point_in_time_features(silver, metrics_table).filter(F.col("status") == "CREATED").select(
        "order_id", "event_ts", "on_time_rate", "last_hour_cancel_rate", "last_hour_avg_eta"
    )
    at_creation = deliveries.join(
        created.withColumnRenamed("event_ts", "created_ts").distinct(), ["order_id", "created_ts"], "left_semi"
    )
    feats = counts.join(pit, ["order_id", "event_ts"], "inner")
    feats = latest_per_key(feats, ["order_id", "event_ts"], ["driver_active_orders", "restaurant_open_orders"])
    joined = at_creation.join(
        feats.withColumnRenamed("event_ts", "created_ts"), ["order_id", "created_ts"], "left"
    )
    return joined.select(
        "order_id",
        "restaurant_id",
        "created_ts",
        "quoted_eta_minutes",
        F.coalesce("driver_active_orders", F.lit(0).cast("long")).alias("driver_active_orders"),
        F.coalesce("restaurant_open_orders", F.lit(0).cast("long")).alias("restaurant_open_orders"),
        F.coalesce("on_time_rate", F.lit(DEFAULT_ON_TIME_RATE)).alias("on_time_rate"),
        "last_hour_cancel_rate",
        "last_hour_avg_eta",
        "delivery_minutes",
    )
