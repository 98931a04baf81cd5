"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight for each term the machine learns a short vector for each, whose
products weigh pairs of terms: an insult beside a group's name can count for
more than the two apart.  Terms are the lower-case words of the whole text and
the beginnings of longer words, which stand for all their endings; a term
counts by its share of the text.  Of the hashed terms, two kinds enter the machine:
those that differ between the classes by themselves, at a bounded rate of false
discoveries, and those that tell something only in pairs: texts holding both terms
are toxic at another rate than texts holding either.  Pairs are sought among the
``PAIR_TERMS`` terms that most of the labelled texts hold.

The machine is fitted on a bounded sample of labelled texts, about ``max_rows``
at most.  A NULL or empty text has no terms and gets the machine's base score.
Without labelled texts of both classes there is nothing to learn and
:func:`fit_toxicity` raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, StandardScaler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import materialize
from orderlake.sources.lake import read_table

MAX_TRAINING_ROWS = 20_000
TERM_BUCKETS = 1 << 17
WORD_GAPS = r"[^\p{L}\p{N}]+"
BEGINNINGS = (5, 7)
# Empty terms added to every text, so that one word of a short text doesn't weigh much.
PADDING = 300
FALSE_DISCOVERIES = 0.01
# Terms taken where none passes that bar, as with very few labels.
FEWEST_TERMS = 10
PAIR_TERMS = 2048
# Texts whose pairs are counted at a time.
COUNTED_TEXTS = 1000
FACTORS = 4
ITERATIONS = 60
STEP = 0.03
REGULARIZATION = 0.05


def _terms(text_col: str) -> Column:
    words = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), WORD_GAPS)

    def beginnings(size: int) -> Column:
        longer = F.filter(words, lambda w: F.length(w) > size)
        return F.transform(longer, lambda w: F.concat(F.substring(w, 1, size), F.lit("*")))

    return F.concat(F.array_repeat(F.lit(""), PADDING), words, *map(beginnings, BEGINNINGS))


def _terms_by_difference(sample: DataFrame) -> tuple[np.ndarray, int]:
    """All terms, those first whose shares differ most between the classes, and how many of them pass the bar.

    The variance between the classes is held against that within them (an F-test).
    Each task keeps a few numbers for each term and class, not the terms' values.
    """
    summary = Summarizer.metrics("count", "mean", "variance").summary(F.col("shares"))
    classes = sample.groupBy("toxic").agg(summary.alias("summary")).select("summary.*").collect()
    counts = np.array([[c["count"]] for c in classes], dtype=float)
    means, variances = (np.stack([c[name].toArray() for c in classes]) for name in ("mean", "variance"))
    texts = counts.sum()
    freedom = max(texts - len(classes), 1.0)
    between = (counts * (means - (counts * means).sum(axis=0) / texts) ** 2).sum(axis=0)
    within = ((counts - 1) * variances).sum(axis=0) / freedom
    with np.errstate(divide="ignore", invalid="ignore"):
        ratios = np.nan_to_num(between / within, nan=0.0, posinf=1e300)
    order = np.argsort(-ratios, kind="stable")
    by_chance = sample.sparkSession._jvm.org.apache.commons.math3.distribution.FDistribution(1.0, float(freedom))
    passing = 0
    for rank, term in enumerate(order, 1):
        chance = 1 - by_chance.cumulativeProbability(float(ratios[term]))
        if chance > FALSE_DISCOVERIES:
            break
        if chance <= FALSE_DISCOVERIES * rank / len(order):
            passing = rank
    return order, passing


def telling_pairs(holding: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which terms belong to a pair that tells more than either of its terms.

    ``holding[i, j]`` counts the texts with terms i and j, ``toxic[i, j]`` the toxic
    ones among them.  A pair counts if its texts would hardly be drawn from those of
    one term alone (Chernoff's bound, shared among all pairs).
    """
    tells = np.zeros(len(holding), dtype=bool)
    rates = np.clip(np.diag(toxic).astype(float) / np.maximum(np.diag(holding), 1), 1e-9, 1 - 1e-9)
    bar = np.log(max(len(holding), 2) ** 2 / 2 / FALSE_DISCOVERIES)
    for i in range(len(holding)):
        n = np.maximum(holding[i], 1).astype(float)
        share = np.clip(toxic[i] / n, 1e-12, 1 - 1e-12)

        def surprise(rate: np.ndarray | float) -> np.ndarray:
            return n * (share * np.log(share / rate) + (1 - share) * np.log((1 - share) / (1 - rate)))

        found = (holding[i] > 0) & (np.minimum(surprise(rates[i]), surprise(rates)) > bar)
        tells |= found
        tells[i] |= found.any()
    return tells


def _pair_terms(sample: DataFrame) -> list[int]:
    """Terms that tell something in pairs; the sample is bounded, so one task counts them."""
    held = sample.select(Summarizer.metrics("numNonZeros").summary(F.col("shares"))["numNonZeros"]).first()[0].toArray()
    often = np.sort(np.argsort(-held, kind="stable")[:PAIR_TERMS])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, len(often), len(often)), dtype=np.float32)
        for batch in batches:
            for first in range(0, len(batch), COUNTED_TEXTS):
                part = batch.iloc[first : first + COUNTED_TEXTS]
                for label, rows in part.groupby("toxic")["terms"]:
                    held_here = np.stack([np.isin(often, terms) for terms in rows]).astype(np.float32)
                    counts[int(label)] += held_here.T @ held_here
        yield pd.DataFrame({"term": often[telling_pairs(counts.sum(axis=0), counts[1])]})

    # Copies of a text count once: all their terms go together.
    texts = sample.select(F.unwrap_udt("shares")["indices"].alias("terms"), "toxic").distinct()
    return [row["term"] for row in texts.coalesce(1).mapInPandas(search, "term int").collect()]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, text_col: str = "text", id_col: str = "doc_id"
) -> PipelineModel:
    """A model of ``labels`` (id, toxic) over the texts of ``docs``."""
    known = labels.filter(F.col("toxic").isNotNull()).select(id_col, F.col("toxic").cast("double").alias("toxic"))
    share = min(1.0, max_rows / max(known.count(), 1))
    drawn = known.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    # About max_rows ids at most, so the texts need no shuffle.
    texts = docs.select(id_col, text_col).join(F.broadcast(drawn), id_col)
    hashing = HashingTF(inputCol="terms", outputCol="counts", numFeatures=TERM_BUCKETS)
    shares = Normalizer(inputCol="counts", outputCol="shares", p=1.0)
    hashed = shares.transform(hashing.transform(texts.select(_terms(text_col).alias("terms"), "toxic")))
    sample = materialize(hashed.select("shares", "toxic"))
    if sample.select("toxic").distinct().count() < 2:
        raise ValueError("toxicity needs labelled texts of both classes")
    order, passing = _terms_by_difference(sample)
    terms = {*order[:passing].tolist(), *_pair_terms(sample)} or order[:FEWEST_TERMS].tolist()
    selector = VectorSlicer(inputCol="shares", outputCol="selected", indices=sorted(terms))
    selected = selector.transform(sample)
    scaler = StandardScaler(inputCol="selected", outputCol="features").fit(selected)
    workers = docs.sparkSession.sparkContext.defaultParallelism
    features = materialize(scaler.transform(selected).select("features", "toxic").coalesce(workers))
    machine = FMClassifier(
        labelCol="toxic", featuresCol="features", factorSize=FACTORS, maxIter=ITERATIONS, stepSize=STEP,
        regParam=REGULARIZATION, initStd=0.01, seed=7,
    )
    return PipelineModel([hashing, shares, selector, scaler, machine.fit(features)])


def score_toxicity(docs: DataFrame, model: PipelineModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability of being toxic (a column of that name is replaced)."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _terms(text_col).alias("terms"))
    scored = model.transform(packed)
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "toxicity"]
    return scored.select(*kept, vector_to_array("probability")[1].alias("toxicity"))


def held_out(id_col: str) -> Column:
    """A fifth of all ids, chosen by checksum: rows that no model learns from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that learnt from labels outside the held-out fifth.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5 on); no rows, and no model, without documents.
    """
    docs = read_table(spark, f"{data_dir}/documents.parquet").select("doc_id", "text")
    if docs.isEmpty():
        return docs.select("doc_id", F.lit(False).alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    labels = read_table(spark, f"{data_dir}/labels.parquet").filter(~held_out("doc_id"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
