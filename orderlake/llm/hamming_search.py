"""Exact top-k search over binary codes by incremental multi-index hashing.

Vectors become codes of one bit per dimension, its sign.  A code is cut into
segments, and an index lists the codes by the value of each segment.  Two codes
within distance ``m * (r + 1) - 1`` agree up to ``r`` bits in at least one of
their ``m`` segments; so a search looks up all values within radius 0, 1, 2, ...
of the query's segments and stops once its k-th verified distance lies within
the distance covered.  The result is exact, ties going to the smaller id.

Codes and queries are dealt into blocks of bounded size.  Every pair of blocks
is searched in a task of its own, and the partial results (k for each query and
block) are merged.

A NULL vector, or one of another length than most, has no code: it is neither
found nor searched for.  A query never finds its own row.  Rows that repeat an id
count as one neighbour, at the distance of the nearest.  With fewer than k other
ids all of them are returned; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import materialize
from orderlake.sources.lake import read_table

NEIGHBORS = 10
SEGMENT_BITS = 16
BLOCK_CODES = 1 << 18
BLOCK_QUERIES = 1 << 12
_FOUND = "query_id long, neighbor_id long, distance int"


def sign_words(vector: str, dimensions: int) -> list[Column]:
    """The signs of a vector as 16-bit integers, the first dimension lowest."""
    return [
        sum((F.when(F.get(vector, F.lit(i)) > 0, 1 << (i - start)).otherwise(0) for i in range(start, min(start + SEGMENT_BITS, dimensions))), F.lit(0))
        for start in range(0, dimensions, SEGMENT_BITS)
    ]


class SegmentIndex:
    """Codes (rows of 16-bit segments) listed by the value of each segment."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.codes = ids[order], codes[order].astype(np.uint16)
        self.rows = [np.argsort(column, kind="stable") for column in self.codes.T]
        values = np.arange((1 << SEGMENT_BITS) + 1)
        self.offsets = [np.searchsorted(c[r], values) for c, r in zip(self.codes.T, self.rows)]

    def _lookup(self, segment: int, values: np.ndarray) -> np.ndarray:
        """Rows whose ``segment`` has one of the ``values``."""
        begins, ends = self.offsets[segment][values], self.offsets[segment][values + 1]
        sizes = ends - begins
        if not sizes.any():
            return np.empty(0, np.int64)
        shift = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
        return self.rows[segment][np.arange(sizes.sum()) + shift]

    def search(self, code: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest ids other than ``own_id``, each once, and their distances."""
        segments = self.codes.shape[1]
        seen = np.zeros(len(self.ids), bool)
        rows, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            values = code[:, None].astype(np.int64) ^ RADIUS_MASKS[radius][None, :]
            new = np.unique(np.concatenate([self._lookup(s, values[s]) for s in range(segments)]))
            new = new[~seen[new]]
            seen[new] = True
            new = new[self.ids[new] != own_id]
            rows = np.concatenate([rows, new])
            distances = np.concatenate([distances, np.bitwise_count(self.codes[new] ^ code).sum(axis=1, dtype=np.int64)])
            best = np.lexsort((rows, distances))
            nearest_of_id = np.unique(self.ids[rows[best]], return_index=True)[1]
            best = best[np.sort(nearest_of_id)[:k]]
            rows, distances = rows[best], distances[best]
            if len(best) == k and distances[-1] <= segments * (radius + 1) - 1:
                break
        return self.ids[rows], distances


def radius_masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


RADIUS_MASKS = [radius_masks(r) for r in range(SEGMENT_BITS + 1)]


def _search_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(codes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"query_id": [], "neighbor_id": [], "distance": []}
        if len(codes) and len(queries):
            index = SegmentIndex(codes["id"].to_numpy(), np.array(codes["code"].tolist(), np.uint16))
            for own, code in zip(queries["id"], queries["code"]):
                ids, distances = index.search(np.asarray(code, np.uint16), own, k)
                out["query_id"] += [own] * len(ids)
                out["neighbor_id"] += ids.tolist()
                out["distance"] += distances.tolist()
        return pd.DataFrame(out)

    return run


def nearest_codes(
    vectors: DataFrame, is_query: Column, k: int = NEIGHBORS, vector_col: str = "embedding", id_col: str = "vec_id",
    block_codes: int = BLOCK_CODES, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``k`` nearest ids for each row of ``vectors`` where ``is_query`` holds.

    Returns query_id, rank (from 1), neighbor_id and distance (differing signs).
    """
    known = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
    usual = known.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions = usual["size"] if usual else 1
    coded = known.filter(F.size(vector_col) == dimensions).select(
        F.col(id_col).cast("long").alias("id"), F.array(*sign_words(vector_col, max(dimensions, 1))).alias("code"), is_query.alias("asks")
    )
    codes = materialize(coded)
    n_codes, n_queries = codes.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    code_blocks, query_blocks = -(-n_codes // block_codes) or 1, -(-n_queries // block_queries) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own)
        return df.select("id", "code", number, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    left = dealt(codes, "code_block", code_blocks, "query_block", query_blocks).groupBy("code_block", "query_block")
    asked = dealt(codes.filter("asks"), "query_block", query_blocks, "code_block", code_blocks).groupBy("code_block", "query_block")
    found = left.cogroup(asked).applyInPandas(_search_block(k), _FOUND)
    found = found.groupBy("query_id", "neighbor_id").agg(F.min("distance").alias("distance"))
    nearest = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "neighbor_id", "distance")


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings by sign code for every hundredth embedding (ids divisible by 100)."""
    embeddings = read_table(spark, f"{data_dir}/embeddings.parquet")
    return nearest_codes(embeddings, F.col("vec_id") % 100 == 0)
