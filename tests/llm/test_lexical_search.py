"""Ranked search against scores of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from orderlake.llm import lexical_search
from orderlake.llm.lexical_search import benchmark_matches, rank_documents
from orderlake.sources.lake import read_table

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list[tuple], queries: list[tuple], best: int = 10) -> list[tuple]:
    held = {d: Counter(terms(t)) for d, t in docs if terms(t)}
    documents, length = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    rows = []
    for item, text in queries:
        scored = []
        for doc, counts in held.items():
            m = 100 - 75 + (75 * counts.total() * documents) // length
            score = 0
            for t in terms(text):
                if counts[t]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                    score += weight * ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows)


def made_up_tables(seed: int, size: int) -> tuple[list[tuple], list[tuple]]:
    """Made up for the test: common and rare words, repeated texts, odd signs and missing texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Äpfel", "äpfel", "ÉTÉ", "x1", "漢字"]
    odds = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", " .,-\n", "W0 w0\tW0-w0", "\x7fw1\x00w2"]
    texts += [" ".join(rng.choices(words, odds, k=rng.choice([1, 5, 40, 200]))) for _ in range(size)]
    docs = list(enumerate(texts + texts[5:25]))
    rng.shuffle(docs)
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(20)]
    return docs, [*queries, (50, None), (51, "?"), (52, "unheard of"), (53, "w0 W0 w0")]


@pytest.mark.parametrize(("seed", "size", "segment"), [(1, 300, 1 << 14), (2, 400, 40), (3, 6, 3)])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, seed, size, segment):
    docs, queries = made_up_tables(seed, size)
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, item_id long").repartition(3)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCUMENTS", segment)
    assert sorted(map(tuple, rank_documents(frame, asked, block=9).collect())) == brute_force(docs, queries)


def test_skipping_loses_nothing(monkeypatch):
    """Segments searched one after the other, with a bar that rises, give what all scores give."""
    import numpy as np

    docs, queries = made_up_tables(4, 800)
    held = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    numbers = {t: i for i, t in enumerate(sorted({t for _, c in held for t in c}))}
    documents, length = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weights = lexical_search.term_weights(np.array([df[t] for t in numbers]), documents)
    segments = []
    for at in range(0, len(held), 100):
        part = held[at : at + 100]
        lists = {t: [(i, c[t]) for i, (_, c) in enumerate(part) if c[t]] for t in numbers}
        lists = {t: entries for t, entries in lists.items() if entries}
        flat = [entry for entries in lists.values() for entry in entries]
        row = {
            "doc_ids": np.array([d for d, _ in part], np.int64).tobytes(), "sizes": np.array([c.total() for _, c in part], np.int64).tobytes(),
            "terms": [numbers[t] for t in lists], "listed": [len(e) for e in lists.values()],
            "documents": np.array([i for i, _ in flat], np.int32).tobytes(), "counts": np.array([n for _, n in flat], np.int32).tobytes(),
        }
        segments.append(lexical_search.Segment(row, weights, documents, length))
    rows = []
    for item, text in queries:
        leaders = lexical_search.Leaders(10)
        query = {numbers[t]: n for t, n in Counter(terms(text)).items() if t in numbers and weights[numbers[t]]}
        for segment in segments:
            segment.search(query, leaders)
        rows += [(item, rank, d, s) for rank, (d, s) in enumerate(zip(leaders.doc_ids.tolist(), leaders.scores.tolist()), 1)]
    assert sorted(rows) == brute_force(docs, queries)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "one two")], nothing.schema)
    assert rank_documents(nothing, some).isEmpty() and rank_documents(some, nothing).isEmpty()


def test_documents(spark, small_dir):
    docs = [(r["doc_id"], r["text"]) for r in read_table(spark, f"{small_dir}/documents.parquet").collect()]
    items = [(r["item_id"], r["text"]) for r in read_table(spark, f"{small_dir}/benchmark.parquet").collect()]
    found = benchmark_matches(spark, small_dir)
    assert found.schema.simpleString() == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items)
