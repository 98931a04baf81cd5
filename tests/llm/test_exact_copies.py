"""Exact deduplication against grouping by the text itself."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from orderlake.llm.exact_copies import document_copies, drop_copies, label_copies
from orderlake.sources.lake import read_table

SCHEMA = "doc_id long, text string, kept boolean, row string"


def brute_force(rows: list[tuple]) -> dict[int, tuple[int, int, bool]]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {d: (max(ids), len(ids), d == max(ids)) for ids in groups.values() for d in ids}


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "long " * 20_000] + [f"text {i} " * rng.randrange(1, 60) for i in range(80)]
    rows = [(i, rng.choice(texts), True, "r") for i in range(600)]
    return rows + [(i, "hot text", False, None) for i in range(600, 1000)]


@pytest.mark.parametrize("table_bytes", [1, 5_000, 1 << 26])
def test_labels_equal_grouping_whatever_fits_into_memory(spark, table_bytes):
    rows = made_up_rows()
    found = label_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), table_bytes=table_bytes).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == brute_force([r[:2] for r in rows])


@pytest.mark.parametrize("table_bytes", [1, 1 << 26])
def test_one_row_of_each_text_stays_with_its_columns(spark, table_bytes):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = drop_copies(df, table_bytes=table_bytes)
    assert found.schema == df.schema
    keep = {d for d, (_, _, kept) in brute_force([r[:2] for r in rows]).items() if kept}
    assert sorted(found.collect(), key=lambda r: r["doc_id"]) == sorted((r for r in df.collect() if r["doc_id"] in keep), key=lambda r: r["doc_id"])


def test_repeated_and_missing_ids_keep_exactly_one_row(spark):
    df = spark.createDataFrame([(7, "x"), (7, "x"), (None, "x"), (None, "y"), (None, "y")], "doc_id long, text string")
    found = label_copies(df).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"]) for r in found if r["kept"]) == [(0, 2), (7, 3)]
    assert sorted(drop_copies(df).collect(), key=str) == [(7, "x"), (None, "y")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert label_copies(empty).isEmpty() and drop_copies(empty).isEmpty()


def test_documents(spark, mid_dir):
    docs = [(r["doc_id"], r["text"]) for r in read_table(spark, f"{mid_dir}/documents.parquet").collect()]
    digests = {d: hashlib.sha256((t or "").encode()).hexdigest() for d, t in docs}
    found = {r["doc_id"]: tuple(r)[1:] for r in document_copies(spark, mid_dir).collect()}
    assert found == {d: (*v, digests[d]) for d, v in brute_force(docs).items()}
