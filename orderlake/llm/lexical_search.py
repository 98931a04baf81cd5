"""Ranked lexical search, term at a time over short lists and document at a time over long ones.

Documents are indexed in segments.  In a segment each term of the queries has a
list of the documents that hold it.  Of a query's lists the short ones are summed
term by term into accumulators.  These then act as one more list, with its
greatest sum as its bound, beside the long lists.  Documents found only in lists
whose bounds together stay below the query's k-th best score so far can't enter
its result: they are never looked at, and in those lists the search skips from
one remaining document to the next.

A document's score for a query sums, over the query's terms with repeats,
``weight * (10^9 * tf div (1000 * tf + 8 * m))``.  ``weight`` falls with the number
of documents that hold the term, ``m`` grows with the document's length against
the mean.  All but the weights' logarithm is whole-number arithmetic, so results
don't depend on how documents are dealt.

Terms are runs of ASCII letters, digits and other non-ASCII characters, A-Z in
lower case.  A NULL or blank text has none; such a document is never found and
such a query finds nothing.  Queries that repeat as whole rows count once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import materialize
from orderlake.sources.lake import read_table

BEST = 10
# A segment ends after so many documents or occurrences of query terms.
SEGMENT_DOCUMENTS = 1 << 14
SEGMENT_OCCURRENCES = 1 << 22
# Queries are sent to the executors in blocks of this many, each one pass over the documents.
BLOCK_QUERIES = 10_000
# Lists that hold fewer than one document in this many are short.
SHORT_SHARE = 16

# ASCII bytes outside terms become spaces, A-Z become lower case, all others stay.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

SEGMENT = "doc_ids binary, sizes binary, terms array<int>, listed array<int>, documents binary, counts binary"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text."""
    return text.translate(TERM_BYTES).split()


def index_segments(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """An inverted index of ``docs`` (doc_id, text) for the terms that ``numbers`` numbers.

    A row is a segment: its documents' ids and sizes in terms, and for each term
    found how many documents list it, which, and how often they hold it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def segment(doc_ids: list[int], sizes: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        places = np.repeat(np.arange(len(found)), [len(f) for f in found])
        keys, counts = np.unique(np.concatenate(found) * len(found) + places, return_counts=True)
        terms, listed = np.unique(keys // len(found), return_counts=True)
        row = [np.array(doc_ids, np.int64).tobytes(), np.array(sizes, np.int64).tobytes(), terms, listed,
               (keys % len(found)).astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()]
        kinds = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        names = ["doc_ids", "sizes", "terms", "listed", "documents", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        doc_ids, sizes, found, held = [], [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    terms = terms_of(text or b"")
                    if terms:
                        doc_ids.append(doc_id)
                        sizes.append(len(terms))
                        found.append(np.array([known[t] for t in terms if t in known], np.int64))
                        held += len(found[-1])
                        if len(found) == SEGMENT_DOCUMENTS or held >= SEGMENT_OCCURRENCES:
                            yield segment(doc_ids, sizes, found)
                            doc_ids, sizes, found, held = [], [], [], 0
        if found:
            yield segment(doc_ids, sizes, found)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(run, SEGMENT)


def term_weights(listed: np.ndarray, documents: int) -> np.ndarray:
    """Weight of each term held by ``listed`` of all ``documents``."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in listed.tolist()], np.int64)


@dataclass
class Leaders:
    """The best documents found so far for one query: highest scores, at a tie the smallest ids."""

    size: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    doc_ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def bar(self) -> int:
        """The least score that can still enter."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.concatenate([self.scores, scores]), np.concatenate([self.doc_ids, doc_ids])
        order = np.lexsort((doc_ids, -scores))[: self.size]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


class Segment:
    """One segment with the share of each occurrence in scores."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, length: int):
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        sizes = np.frombuffer(row["sizes"], np.int64)
        terms, listed = np.array(row["terms"], np.int64), np.array(row["listed"], np.int64)
        places, counts = np.frombuffer(row["documents"], np.int32), np.frombuffer(row["counts"], np.int32).astype(np.int64)
        spread = 25 + 75 * sizes * documents // length
        shares = np.repeat(weights[terms], listed) * (1_000_000_000 * counts // (1000 * counts + 8 * spread[places]))
        ends = np.cumsum(listed)
        self.lists = {t: (places[e - n : e], shares[e - n : e]) for t, n, e in zip(terms.tolist(), listed.tolist(), ends.tolist())}
        self.highest = dict(zip(terms.tolist(), np.maximum.reduceat(shares, ends - listed).tolist())) if len(terms) else {}

    def search(self, query: dict[int, int], leaders: Leaders) -> None:
        """Add the segment's documents that enter the query's result."""
        size = len(self.doc_ids)
        held = [t for t in query if t in self.lists]
        short = [t for t in held if len(self.lists[t][0]) * SHORT_SHARE < size]
        # Lists as (bound, repeats, documents, shares), least bound first.
        lists = [(self.highest[t] * query[t], query[t], *self.lists[t]) for t in held if len(self.lists[t][0]) * SHORT_SHARE >= size]
        if short:
            sums = np.zeros(size, np.int64)
            for t in short:
                places, shares = self.lists[t]
                sums[places] += shares * query[t]
            places = np.flatnonzero(sums)
            if len(places):
                lists.append((int(sums[places].max()), 1, places, sums[places]))
        lists.sort(key=lambda entry: entry[0])
        bounds = np.cumsum([entry[0] for entry in lists])
        bar = leaders.bar
        # Documents that occur only in the first lists stay below the bar.
        first = int(np.searchsorted(bounds, bar))
        if first == len(lists):
            return
        scores = np.zeros(size, np.int64)
        for _, repeats, places, shares in lists[first:]:
            scores[places] += shares * repeats
        left = np.flatnonzero(scores)
        for at in reversed(range(first)):
            left = left[scores[left] + bounds[at] >= bar]
            _, repeats, places, shares = lists[at]
            spots = np.minimum(np.searchsorted(places, left), len(places) - 1)
            hits = places[spots] == left
            scores[left[hits]] += shares[spots[hits]] * repeats
        left = left[scores[left] >= bar]
        if len(left) > leaders.size:
            left = left[scores[left] >= np.partition(scores[left], -leaders.size)[-leaders.size]]
        if len(left):
            leaders.add(scores[left], self.doc_ids[left])


def _search_block(docs: DataFrame, queries: list[tuple[int, Counter]], best: int) -> DataFrame:
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(sorted(set().union(*[terms for _, terms in queries])))}
    segments = materialize(index_segments(docs, numbers))
    totals = segments.select(F.length("sizes").alias("bytes"), "sizes").mapInArrow(_sizes, "documents long, terms long")
    documents, length = totals.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    listed = np.zeros(len(numbers), np.int64)
    pairs = segments.select(F.explode(F.arrays_zip("terms", "listed")).alias("pair"))
    for row in pairs.groupBy("pair.terms").agg(F.sum("pair.listed").alias("n")).collect():  # a row for each term of the queries
        listed[row["terms"]] = row["n"]
    weights = term_weights(listed, documents)
    wanted = [(item, {numbers[t]: n for t, n in terms.items() if weights[numbers[t]]}) for item, terms in queries]
    shared = spark.sparkContext.broadcast((weights, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        leaders = [Leaders(best) for _ in wanted]
        for batch in batches:
            for at in range(batch.num_rows):
                segment = Segment(batch.slice(at, 1).to_pylist()[0], weights, documents, length)
                for (_, query), found in zip(wanted, leaders):
                    segment.search(query, found)
        for number, ((item, _), found) in enumerate(zip(wanted, leaders)):
            if len(found.scores):
                count = len(found.scores)
                arrays = [pa.array([number] * count, pa.int64()), pa.array([item] * count, pa.int64()), pa.array(found.doc_ids), pa.array(found.scores)]
                yield pa.RecordBatch.from_arrays(arrays, ["query", "item_id", "doc_id", "score"])

    found = segments.mapInArrow(run, "query long, item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and terms of each segment."""
    for batch in batches:
        sizes = [np.frombuffer(s, np.int64) for s in batch.column("sizes").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([len(s) for s in sizes], pa.int64()), pa.array([int(s.sum()) for s in sizes], pa.int64())], ["documents", "terms"])


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, block: int = BLOCK_QUERIES) -> DataFrame:
    """For each query (item_id, text) its ``best`` documents (doc_id, text) with a score above 0.

    Returns item_id, rank (from 1), doc_id and score.  Equal scores rank by doc_id.
    """
    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    texts = rows.orderBy("item_id", "text").toLocalIterator()
    found = []
    while part := [(r["item_id"], Counter(terms_of(r["text"].encode()))) for r in islice(texts, block)]:
        found.append(_search_block(docs, part, best))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, f"{data_dir}/documents.parquet"), read_table(spark, f"{data_dir}/benchmark.parquet"))
