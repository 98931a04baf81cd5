"""Packing of tokenized documents into few sequences by minimum bin slack.

Sequences are filled one after the other, each as full as the remaining pieces
allow: the longest piece left goes in first, and a subset-sum search over the
lengths still available finds what fills the rest best.  Its table of reachable
fillings is one bitset, a bit for each number of tokens.

Pieces of one length are interchangeable, so the search sees only how many there
are of each length, a table no longer than a sequence.  A filling found once is
repeated as long as its lengths last, so the plan stays small however many
documents there are.  Pieces are then numbered within their length, in blocks
spread over all tasks, and take the places that the plan has for that length.

A NULL or empty text is its end token alone.  An empty table has no sequences.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.bpe import byte_letters
from orderlake.operators.sequence import running_totals
from orderlake.session import materialize
from orderlake.sources.lake import read_table

VOCABULARY = "byte_bpe_50k.json"
CAPACITY = 2048
END_TOKEN = 0
TOKEN_BYTES = 4
# How byte-level vocabularies split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoder for a tokenizer file (byte-level BPE whose ids follow the order of merging)."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(map(letters.__getitem__, s)): i for s, i in content["model"]["vocab"].items() if s not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(docs: DataFrame, encoding: tiktoken.Encoding, capacity: int = CAPACITY) -> DataFrame:
    """Each text's token ids, followed by the end token, in pieces of at most ``capacity`` tokens.

    Returns doc_id, piece (from 0), start, length, and ids, which holds 4 bytes a
    token, least first.  Of a text that is cut only the first piece may be shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoding)
    end = np.uint32(END_TOKEN).tobytes()
    names = ["doc_id", "piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(at, 500)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = shared.value.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
                    size = len(ids) // TOKEN_BYTES
                    edges = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                        rows.append((doc_id, piece, start, stop - start, ids[start * TOKEN_BYTES : stop * TOKEN_BYTES]))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def fullest_sequence(lengths: list[int], left: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill a sequence best, the longest piece among them.

    ``lengths`` ascends; ``left`` has the number of pieces of each.
    """
    longest = lengths[-1]
    possible = (2 << capacity) - 1
    reached = 1 << longest
    tried: list[tuple[int, int]] = []
    for at in reversed(range(bisect_left(lengths, capacity - longest + 1))):
        length = lengths[at]
        tried.append((length, reached))
        copies = min(left[length] - (length == longest), (capacity - longest) // length)
        step = 1
        while copies > 0:  # 1, 2, 4 ... pieces at a time reach every number of them
            step = min(step, copies)
            reached |= reached << step * length & possible
            copies -= step
            step *= 2
        if reached >> capacity:
            break
    filled = reached.bit_length() - 1
    taken = {longest: 1}
    for length, before in reversed(tried):
        while not before >> filled & 1:
            filled -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Fillings (pieces by length) with the number of sequences that take each, until no piece is left."""
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    plan = []
    while lengths:
        filling = fullest_sequence(lengths, left, capacity)
        times = min(left[length] // n for length, n in filling.items())
        plan.append((filling, times))
        for length, n in filling.items():
            left[length] -= n * times
            if not left[length]:
                lengths.pop(bisect_left(lengths, length))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first, sequence, copies, offset), sorted.

    Pieces of a length from number ``first`` on go to the sequences from
    ``sequence`` on, ``copies`` to each, beginning at ``offset``.
    """
    rows, given, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length, copies in filling.items():
            rows.append((length, given.get(length, 0), sequence, copies, offset))
            given[length] = given.get(length, 0) + copies * times
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces``, whose column ``length`` is from 1 to ``capacity``, with sequence_id and offset.

    Columns that already have these names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    placed = materialize(pieces.withColumn("_at", F.monotonically_increasing_id()))
    counts = {r["length"]: r["n"] for r in placed.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = placed.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table = places.value
        # Numbers stay below 2^50, lengths below 2^13.
        row = table[np.searchsorted((table[:, 0] << 50) + table[:, 1], (length.to_numpy() << 50) + number.to_numpy(), "right") - 1]
        sequence, copy = np.divmod(number.to_numpy() - row[:, 1], row[:, 3])
        return pd.DataFrame({"sequence_id": row[:, 2] + sequence, "offset": row[:, 4] + copy * row[:, 0]})

    block = F.shiftright("_at", 33)  # the task that wrote the row
    numbered, _ = running_totals(placed, ["length"], [F.col("_at").asc()], block, {}, tag="pk")
    found = numbered.withColumn("_place", place("length", F.col("_seq") - 1))
    return found.select(*[F.col(f"`{c}`") for c in pieces.columns], "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence, its offset there and a checksum of its token ids.

    ``tokenizer_dir`` defaults to the folder named by the environment variable TOKENIZER_DIR.
    """
    encoding = load_encoding(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = cut_documents(read_table(spark, f"{data_dir}/documents.parquet"), encoding)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
