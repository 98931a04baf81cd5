"""Toxicity: held-out accuracy on made-up texts and on the labelled documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.feature import UnivariateFeatureSelector
from pyspark.ml.linalg import Vectors

from orderlake.llm.toxicity import FALSE_DISCOVERIES, _terms_by_difference, document_toxicity, fit_toxicity, score_toxicity, telling_pairs
from orderlake.sources.lake import read_table


def made_up_rows(n: int, seed: int) -> list[tuple]:
    """Toxic only where the insult (a made-up word) and the made-up group stand together."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind = i % 4
        words = rng.choices([f"w{j}" for j in range(60)], k=30) + ["blarg"] * 6 * (kind in (1, 3)) + ["zorgs"] * 6 * (kind in (2, 3))
        rng.shuffle(words)
        rows.append((seed * 10_000 + i, " ".join(words), int(kind == 3), 0.5))
    return rows


SCHEMA = "doc_id long, text string, toxic int, toxicity double"


def test_learns_pairs_of_terms_and_scores_odd_rows(spark):
    train = spark.createDataFrame(made_up_rows(800, 1), SCHEMA)
    model = fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "toxic"))
    test = score_toxicity(spark.createDataFrame(made_up_rows(400, 2), SCHEMA), model).collect()
    assert sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in test) >= 360

    odd = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (None, "", 1, 2.0), (2, "w1 " * 50_000, 0, 0.0)], SCHEMA)
    scored = score_toxicity(odd, model).collect()
    assert len(scored) == 4 and all(0 <= r["toxicity"] <= 1 for r in scored)
    assert score_toxicity(odd.limit(0), model).isEmpty()


def test_learns_words_that_tell_nothing_alone(spark):
    """Half of the texts with either made-up word are toxic, but all with both or with neither."""

    def rows(n: int, seed: int) -> list[tuple]:
        return [(i, text, int(i % 4 in (0, 3)), 0.0) for i, text, _, _ in made_up_rows(n, seed)]

    train = spark.createDataFrame(rows(800, 1), SCHEMA)
    model = fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "toxic"))
    test = score_toxicity(spark.createDataFrame(rows(400, 2), SCHEMA), model).collect()
    assert sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in test) >= 360


def test_pairs_that_tell_more_than_their_terms():
    """Terms 0 and 1 matter together, 2 alone, 3 never."""
    rng = np.random.default_rng(5)
    held = rng.random((4000, 4)) < 0.5
    toxic = (held[:, 0] == held[:, 1]) & (rng.random(4000) < 0.9) | held[:, 2]
    whole = held.astype(float)
    assert telling_pairs(whole.T @ whole, whole[toxic].T @ whole[toxic]).tolist() == [True, True, False, False]
    assert not telling_pairs(np.zeros((3, 3)), np.zeros((3, 3))).any()


def test_terms_that_differ_between_the_classes(spark):
    """Made-up shares: terms 0 to 4 differ more or less, 5 to 38 by chance only, 39 never occurs; ML's own selector agrees."""
    rng = np.random.default_rng(3)
    toxic = rng.random(600) < 0.2
    shares = rng.random((600, 40)) * (rng.random((600, 40)) < 0.5)
    shares[:, :5] += toxic[:, None] * [0.4, 0.3, 0.2, 0.1, 0.05]
    shares[:, 39] = 0
    rows = [(Vectors.sparse(40, [(int(i), float(row[i])) for i in np.flatnonzero(row)]), float(y)) for row, y in zip(shares, toxic)]
    sample = spark.createDataFrame(rows, ["shares", "toxic"]).repartition(3)
    order, passing = _terms_by_difference(sample)
    selector = UnivariateFeatureSelector(featuresCol="shares", labelCol="toxic", selectionMode="fdr")
    selector.setFeatureType("continuous").setLabelType("categorical").setSelectionThreshold(FALSE_DISCOVERIES)
    assert sorted(order[:passing].tolist()) == sorted(selector.fit(sample).selectedFeatures)
    assert {0, 1, 2} <= set(order[:passing].tolist()) and sorted(order.tolist()) == list(range(40))


def test_labels_of_one_class_are_an_error(spark):
    train = spark.createDataFrame([(1, "a b", 0, 0.0), (2, "c d", 0, 0.0)], SCHEMA)
    with pytest.raises(ValueError, match="both classes"):
        fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "toxic"))


def test_held_out_documents(spark, large_dir):
    """Labels are partly wrong, so no model reaches all toxic documents."""
    labels = {r["doc_id"]: r["toxic"] for r in read_table(spark, f"{large_dir}/labels.parquet").collect()}
    held = [(r["predicted"], labels[r["doc_id"]]) for r in document_toxicity(spark, large_dir).collect() if r["held_out"] and r["doc_id"] in labels]
    toxic, clean = [p for p, y in held if y], [p for p, y in held if not y]
    assert sum(toxic) >= 0.75 * len(toxic)
    assert sum(clean) <= 0.02 * len(clean)
