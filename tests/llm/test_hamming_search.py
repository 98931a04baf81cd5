"""Nearest codes against a comparison with every code."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.hamming_search import nearest_codes

SCHEMA = "vec_id long, embedding array<double>, code string, id long"


def brute_force(rows: list[tuple], k: int) -> set[tuple]:
    known = [(i, np.array(v) > 0) for i, v in rows if v is not None]
    out = set()
    for own, code in known:
        if own % 100:
            continue
        near = sorted((int((code != c).sum()), i) for i, c in known if i != own)[:k]
        out |= {(own, rank, i, d) for rank, (d, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize(("dimensions", "blocks"), [(64, 10_000), (40, 90), (7, 90)])
def test_neighbors_equal_those_of_all_codes(spark, dimensions, blocks):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(5, dimensions))
    rows = [(i, (centres[i % 5] + rng.normal(size=dimensions)).tolist()) for i in range(600)]
    rows += [(i, rows[0][1]) for i in range(600, 640)]  # many equal codes: ties go to the smaller id
    odd = [(700, None), (900, [1.0]), (None, rows[0][1])]
    df = spark.createDataFrame([(*r, "c", 1) for r in rows + odd], SCHEMA)
    found = nearest_codes(df, F.col("vec_id") % 100 == 0, k=7, block_codes=blocks, block_queries=3)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 7)


@pytest.mark.parametrize("blocks", [10_000, 90])
def test_repeated_ids_count_once(spark, blocks):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=40).tolist()) for i in range(300)]
    twice = rows + [r for r in rows if r[0] % 3 == 0] * 9  # the same rows again
    twice += [(i, rng.normal(size=40).tolist()) for i in range(300) if i % 100]  # ids with a second code
    df = spark.createDataFrame([(*r, "c", 1) for r in twice], SCHEMA)
    expected = set()
    for own, vector in rows[::100]:
        least: dict[int, int] = {}
        for i, other in twice:
            if i != own:
                least[i] = min(least.get(i, 40), int(((np.array(vector) > 0) != (np.array(other) > 0)).sum()))
        near = sorted((d, i) for i, d in least.items())[:7]
        expected |= {(own, rank, i, d) for rank, (d, i) in enumerate(near, 1)}
    found = nearest_codes(df, F.col("vec_id") % 100 == 0, k=7, block_codes=blocks, block_queries=3)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, -1.0], "", 0), (1, [1.0, 1.0], "", 0)], SCHEMA)
    assert [tuple(r) for r in nearest_codes(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1)]
    assert nearest_codes(df.limit(0), F.lit(True)).isEmpty()
