"""Source mixing: targets, balance and repeatability."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlake.llm import source_mixing
from orderlake.llm.source_mixing import cube_flight, mix_sources, source_targets, take_mix

SCHEMA = "doc_id long, text string, source string, size long, copies string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(8)
    sources = ["big"] * 6 + ["b", "c", None, "Z"]
    rows = [(i, "w " * int(rng.lognormvariate(3, 1)), rng.choice(sources), 0, "c") for i in range(12_000)]
    return rows + [(20_000, None, "b", 0, "c"), (20_001, "", "none", 0, "c"), (None, "a b c", "b", 0, "c"), (20_002, "w " * 20_000, "big", 0, "c")] + rows[:50]


def test_targets_stop_at_three_times_the_source_and_share_the_excess():
    targets = source_targets({"a": 10, "b": 1000, "c": 500, None: 90})
    assert targets["a"] == 30
    assert sum(targets.values()) == pytest.approx(1600)
    assert targets[None] == 270  # the fourth source has weight 5 again
    assert targets["b"] / targets["c"] == pytest.approx(2)
    assert source_targets({"a": 0}) == {"a": 0} and source_targets({}) == {}


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(0)
    sizes, shares = rng.integers(1, 500, 300).astype(float), rng.random(300)
    settled = cube_flight(sizes, shares, rng)
    assert ((settled > 0) & (settled < 1)).sum() <= 2
    assert settled.sum() == pytest.approx(shares.sum(), abs=1e-5)
    assert settled @ sizes == pytest.approx(shares @ sizes, abs=1e-2)


def test_flight_takes_each_document_with_its_own_probability():
    sizes, shares = np.array([5.0, 9, 2, 7, 7, 1]), np.array([0.2, 0.5, 0.7, 0.4, 0.9, 0.3])
    mean = np.mean([cube_flight(sizes, shares, np.random.default_rng(i)) for i in range(4_000)], axis=0)
    assert np.abs(mean - shares).max() < 0.04


def test_words_taken_come_near_the_targets_and_reruns_agree(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(df.repartition(7)).collect()
    assert len(mix) == len(rows)
    taken, target = defaultdict(int), {}
    for row in mix:
        assert 0 <= row["copies"] <= 3
        taken[row["source"]] += row["size"] * row["copies"]
        target[row["source"]] = row["target"]
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, rel=0.005, abs=5)
    again = mix_sources(df.repartition(3)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mix))

    copies = sum(r["copies"] for r in mix)
    repeated = take_mix(df)
    assert repeated.columns == df.columns and repeated.count() == copies


def test_more_sources_than_are_broadcast_give_the_same_mix(spark, monkeypatch):
    rng = random.Random(3)
    names = [None, "", "é", "😀", "\uffee", *[f"host{i}" for i in range(60)]]
    rows = [(i, "w " * rng.choice([0, 1, 9, 400]), rng.choice(names), 0, "c") for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    expected = Counter(map(tuple, mix_sources(df).collect()))
    monkeypatch.setattr(source_mixing, "MAX_BROADCAST_SOURCES", 20)
    assert Counter(map(tuple, mix_sources(df).collect())) == expected


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).isEmpty() and take_mix(empty).isEmpty()
