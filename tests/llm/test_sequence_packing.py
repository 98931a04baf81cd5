"""Sequence packing: token ids against the tokenizers library, gapless places, and how full sequences get."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm.sequence_packing import VOCABULARY, cut_documents, fullest_sequence, load_encoding, pack_pieces, packed_documents, plan_sequences
from orderlake.sources.lake import read_table

# Made up for the test: special tokens, rare signs, long runs and missing texts.
TEXTS = [None, "", " ", "\n\n  x", "don't  stop\t<|endoftext|> now", "ÄÖ\u0085  ﬁ 𝄞 ١٢", "a" * 30_000, " word" * 5000, "word" * 2047, "\u0000\u001f é́"]


def vocabulary_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, VOCABULARY)


def check_places(rows, capacity: int) -> int:
    """Assert that pieces fill each sequence from 0 without gaps; return the number of sequences."""
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_hold_the_ids_of_the_tokenizers_library(spark):
    path = vocabulary_path()
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int").repartition(3)
    pieces: dict[int, list] = {}
    for r in sorted(cut_documents(docs, load_encoding(path), capacity=100).collect(), key=lambda r: r["piece"]):
        assert r["piece"] == len(pieces.setdefault(r["doc_id"], []))
        assert r["start"] == sum(map(len, pieces[r["doc_id"]]))
        pieces[r["doc_id"]].append(np.frombuffer(bytes(r["ids"]), "<u4"))
        assert r["length"] == len(pieces[r["doc_id"]][-1])
    for i, text in enumerate(TEXTS):
        assert np.concatenate(pieces[i]).tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(len(p) == 100 for p in pieces[i][1:]) and 0 < len(pieces[i][0]) <= 100


def test_each_sequence_is_as_full_as_can_be():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.randrange(10, 40)
        left = {rng.randrange(1, capacity + 1): rng.randrange(1, 4) for _ in range(4)}
        lengths = sorted(left)
        filling = fullest_sequence(lengths, left, capacity)
        assert filling[lengths[-1]] >= 1 and all(0 < n <= left[length] for length, n in filling.items())
        sums = [
            sum(c) + lengths[-1]
            for size in range(12)
            for c in combinations_with_replacement(lengths, size)
            if all(c.count(x) + (x == lengths[-1]) <= left[x] for x in lengths)
        ]
        assert sum(length * n for length, n in filling.items()) == max(s for s in sums if s <= capacity)


def test_the_plan_is_small_for_any_number_of_pieces():
    rng = random.Random(4)
    counts = {length: rng.randrange(10**9) for length in range(1, 2049)}
    plan = plan_sequences(counts)
    assert len(plan) < 10_000
    sequences = sum(times for _, times in plan)
    tokens = sum(length * n for length, n in counts.items())
    assert sequences >= tokens / 2048
    for length, n in counts.items():
        assert sum(filling.get(length, 0) * times for filling, times in plan) == n


def test_pieces_of_a_hot_length_take_places_of_their_own(spark):
    rng = random.Random(5)
    rows = [(i, 7 if i % 3 else rng.randrange(1, 21), "x") for i in range(3000)]
    packed = pack_pieces(spark.createDataFrame(rows, "id long, length long, offset string").repartition(5), capacity=21).collect()
    assert sorted((r["id"], r["length"]) for r in packed) == [r[:2] for r in rows]
    assert check_places(packed, 21) <= 1.05 * sum(r[1] for r in rows) / 21 + 1


def test_documents(spark, mid_dir):
    path = vocabulary_path()
    library = Tokenizer.from_file(path)
    packed = packed_documents(spark, mid_dir, os.path.dirname(path)).collect()
    sequences = check_places(packed, 2048)
    tokens = sum(r["length"] for r in packed)
    assert sequences <= 1.01 * tokens / 2048 + 1
    found = {(r["doc_id"], r["start"]): (r["length"], r["ids_crc32"]) for r in packed}
    assert len(found) == len(packed)
    for doc in read_table(spark, f"{mid_dir}/documents.parquet").collect():
        ids = np.array([*library.encode(doc["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        start = 0
        while start < len(ids):
            length, checksum = found.pop((doc["doc_id"], start))
            assert checksum == zlib.crc32(ids[start : start + length].tobytes())
            start += length
    assert not found


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(cut_documents(empty, load_encoding(vocabulary_path()))).isEmpty()
