"""Mixing sources to target weights by cube-method balanced sampling.

Each source gets a target number of words.  A document of a source with rate
``target / size of the source`` is taken ``floor(rate)`` times for sure and
once more with the remaining probability.  The cube method settles these
fractions: it moves the probabilities of three documents at a time along the
direction that changes neither their expected words nor their expected number,
until one of them reaches 0 or 1.

Blocks of a source are settled apart.  What they leave open, two documents at
most and a small reserve of all sizes, is gathered into new blocks until one
block remains.  Its last two documents are rounded, and a few shorter ones
switched to make up for that.

A NULL text has no words; a NULL source is a source of its own, the last.
Rows that agree in id, source and text are settled as one.  Reruns agree.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import materialize
from orderlake.sources.lake import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_ROWS = 4096
# Documents that each block of several leaves open, so that the last one can make up for any size.
RESERVE = 64
# Up to so many sources are planned on the driver and sent to every executor; more are planned and joined in Spark.
MAX_BROADCAST_SOURCES = 100_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UNITS = "source string, id long, text_hash long, size long, n long, rate double, share double, open_rows long"


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = SOURCE_WEIGHTS, max_repeats: float = MAX_REPEATS
) -> dict[str | None, float]:
    """Words to take from each source: the weights' shares of all words.

    Sources take the weights in turn, in code point order, NULL last.  No
    target exceeds ``max_repeats`` times its source; the excess goes to the
    others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, itertools.cycle(weights)))
    targets = {s: 0.0 for s in names}
    free, left = {s for s in names if sizes[s]}, float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > max_repeats * sizes[s]}
        for s in full or free:
            targets[s] = float(max_repeats * sizes[s]) if full else left * weight[s] / total
        if not full:
            break
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def plan_many_sources(totals: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """``totals`` (source, source_size, open_rows) with the ``target`` that :func:`source_targets` gives.

    Sources are ranked within ranges of names, and each round of sharing is one sum over all of them.
    """
    by_name = F.col("source").asc_nulls_last()
    ranges = materialize(totals.repartitionByRange(by_name).withColumn("range", F.spark_partition_id()))
    counts = sorted(ranges.groupBy("range").count().collect())
    before = itertools.accumulate((n for _, n in counts), initial=0)
    starts = totals.sparkSession.createDataFrame([(number, start) for (number, _), start in zip(counts, before)], "start_range int, start long")
    rank = F.col("start") + F.row_number().over(Window.partitionBy("range").orderBy(by_name)) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights)).cast("int"))
    ranked = ranges.join(F.broadcast(starts), F.col("range") == F.col("start_range")).withColumn("weight", weight)
    ranked = materialize(ranked.select("source", "source_size", "open_rows", "weight"))

    most = (F.col("source_size") * max_repeats).cast("double")
    words, total = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    left, n_full = float(words), 0
    while True:
        share = F.lit(left) * F.col("weight") / F.lit(total)
        full = share > most
        n, taken, free = ranked.agg(F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if n <= n_full or not free:
            return ranked.select("source", "source_size", F.when(full, most).otherwise(share).alias("target"), "open_rows")
        left, total, n_full = words - taken, free, n


def cube_flight(sizes: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Settle all but two of ``shares`` at 0 or 1, keeping their sum and the sum of shares times sizes."""
    settled = shares.copy()
    chance = rng.random(len(shares) + 1).tolist()
    moving: list[int] = []
    for step, unit in enumerate(np.flatnonzero((shares > 0) & (shares < 1)).tolist()):
        moving.append(unit)
        if len(moving) < 3:
            continue
        a, b, c = (float(sizes[i]) for i in moving)
        way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        now = [float(settled[i]) for i in moving]
        up = min(((1 - p) if w > 0 else p) / abs(w) for p, w in zip(now, way) if w)
        down = min((p if w > 0 else (1 - p)) / abs(w) for p, w in zip(now, way) if w)
        move = up if chance[step] * (up + down) < down else -down
        for i, p, w in zip(moving, now, way):
            p += move * w
            settled[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        moving = [i for i in moving if 0 < settled[i] < 1]
    return settled


def land(sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Round the last open shares, then make up for their words with shorter documents.

    From the longest on, a document is switched if that brings the words taken
    nearer to what was expected, so the rest is less than the shortest can mend.
    """
    out = np.round(shares)
    excess = float(np.dot(sizes, out - shares))
    for unit in np.argsort(-sizes, kind="stable").tolist():
        change = float(sizes[unit]) * (1 - 2 * out[unit])
        if abs(excess + change) < abs(excess):
            out[unit] = 1 - out[unit]
            excess += change
    return out


def _settle_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["size", "id", "text_hash"], ascending=False, kind="stable")
    sizes = (block["size"] * block["n"]).to_numpy()
    seed = zlib.crc32(f"{block['source'].iloc[0]}/{block['block'].iloc[0]}/{len(block)}".encode())
    rng, shares = np.random.default_rng(seed), block["share"].to_numpy().copy()
    if block["open_rows"].iloc[0] <= BLOCK_ROWS:
        shares = land(sizes, cube_flight(sizes, shares, rng))
    else:
        moving = np.arange(len(block)) % max(len(block) // RESERVE, 2) > 0
        shares[moving] = cube_flight(sizes[moving], shares[moving], rng)
    return block.assign(share=shares).drop(columns="block")


def settle_shares(units: DataFrame) -> DataFrame:
    """Every unit with a ``share`` of 0 or 1; ``open_rows`` counts the open units of its source."""
    settled, done = [], False
    while not done:
        blocks = F.ceil(F.col("open_rows") / BLOCK_ROWS)
        block = F.when(blocks <= 1, 0).otherwise(F.pmod(F.xxhash64("id", "text_hash"), blocks))
        units = materialize(
            units.withColumn("block", block.cast("long")).groupBy("source", "block").applyInPandas(_settle_block, _UNITS)
        )
        still_open = (F.col("share") > 0) & (F.col("share") < 1)
        settled.append(units.filter(~still_open))
        units = units.filter(still_open)
        left = units.groupBy(F.col("source").alias("open_source")).agg(F.count(F.lit(1)).alias("left"))
        units = units.drop("open_rows").join(left, F.col("source").eqNullSafe(F.col("open_source")))
        units = units.drop("open_source").withColumnRenamed("left", "open_rows")
        done = units.isEmpty()
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    text_col: str = "text",
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Per row: id, text_hash, source, size, source_size, target and how many ``copies`` the mix takes.

    Totals per source are gathered on the driver if there are ``MAX_BROADCAST_SOURCES`` at most.
    """
    spark = docs.sparkSession
    rows = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            F.xxhash64(text_col).alias("text_hash"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        )
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("open_rows"))
    sources = totals.limit(MAX_BROADCAST_SOURCES + 1).collect()
    if len(sources) > MAX_BROADCAST_SOURCES:
        plan = materialize(plan_many_sources(totals, weights, max_repeats))
    else:
        targets = source_targets({r["source"]: r["source_size"] for r in sources}, weights, max_repeats)
        plan = F.broadcast(
            spark.createDataFrame(
                [(r["source"], r["source_size"], targets[r["source"]], r["open_rows"]) for r in sources],
                "source string, source_size long, target double, open_rows long",
            )
        )

    def with_plan(df: DataFrame) -> DataFrame:
        right = plan.withColumnRenamed("source", "plan_source")
        return df.join(right, df["source"].eqNullSafe(F.col("plan_source"))).drop("plan_source")

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = with_plan(rows.groupBy("source", "id", "text_hash", "size").agg(F.count(F.lit(1)).alias("n")))
    units = units.select(
        "source", "id", "text_hash", "size", "n", rate.alias("rate"),
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0).alias("share"), "open_rows",
    )
    taken = settle_shares(units).select(
        *[F.col(c).alias(f"t_{c}") for c in ("source", "id", "text_hash")],
        (F.floor("rate") + F.col("share")).cast("long").alias("copies"),
    )
    same = (
        (rows["text_hash"] == taken["t_text_hash"])
        & rows["id"].eqNullSafe(taken["t_id"])
        & rows["source"].eqNullSafe(taken["t_source"])
    )
    return with_plan(rows.join(taken, same).drop("t_source", "t_id", "t_text_hash")).drop("open_rows")


def take_mix(docs: DataFrame, **options: object) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them (columns as in ``docs``)."""
    columns = {"text_col": "text", "id_col": "doc_id", "source_col": "source"} | options
    mix = mix_sources(docs, **options).filter("copies > 0").select(
        F.col("id").alias("_mix_id"), F.col("source").alias("_mix_source"),
        F.col("text_hash").alias("_mix_hash"), F.col("copies").alias("_mix_copies"),
    ).distinct()
    same = (
        (F.xxhash64(docs[columns["text_col"]]) == F.col("_mix_hash"))
        & docs[columns["id_col"]].cast("long").eqNullSafe(F.col("_mix_id"))
        & docs[columns["source_col"]].cast("string").eqNullSafe(F.col("_mix_source"))
    )
    repeated = docs.join(mix, same).withColumn(
        "_mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_mix_copies")))
    )
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes.

    Returns doc_id, size, source_size, target (of its source) and taken, all in words.
    """
    mix = mix_sources(read_table(spark, f"{data_dir}/documents.parquet"))
    return mix.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
