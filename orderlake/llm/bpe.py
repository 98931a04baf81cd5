"""BPE encoding in linear time by backtracking, and decoding by an offset table.

A word's tokens are chosen from left to right: the longest vocabulary entry
that an Aho-Corasick scan finds at a position is taken if it is compatible with
the token before it, that is, if no merge across their boundary would have come
first.  Otherwise the next shorter entry is tried, and where none fits the
token before is given up.  Positions known to fail are never tried again, so the
work stays linear, and the result equals applying all merges in order.

Texts are brought to NFC and lower case and split into words, numerals and
signs; white space is dropped.  The vocabulary's special tokens are recognised
in texts.  A NULL or empty text has no tokens.  Decoding joins the tokens'
strings with spaces, as for a vocabulary without decoder.
"""

from __future__ import annotations

import json
import math
import os
import pickle
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.session import freeing_memory
from orderlake.sources.lake import read_table

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Separators that str.split takes for white space but Unicode doesn't.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
# Each worker holds a cache of its own; after 13,000 documents it took about 75 MB.
MAX_CACHED_CHUNKS = 100_000
LONGEST_CACHED_CHUNK = 64
MAX_CACHED_PAIRS = 250_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, and its byte.

    Printable Latin-1 bytes stand for themselves; the others take the letters from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BpeEncoder(dict):
    """Token ids of chunks of text without white space, computed when first asked for and then kept.

    Ids are held as the bytes of 32-bit integers.  When ``MAX_CACHED_CHUNKS`` are
    kept, those not asked for again before as many others have come are forgotten.
    Long chunks hardly ever come again and are not kept.

    ``vocabulary`` maps token strings to ids in order of merging, ``merges`` lists the merged pairs.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], special: dict[str, int]):
        super().__init__()
        self.source = pickle.dumps((vocabulary, merges, special))  # takes less memory than the objects
        self.special = special
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in merges}
        self.merged = {pair: token for token, pair in self.parts.items()}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.earlier: dict[str, bytes] = {}
        self.split_special = regex.compile("|".join(regex.escape(s) for s in special)) if special else None
        letters = byte_letters()
        self.automaton = ahocorasick.Automaton()
        reachable: set[int] = set()
        for string, token in sorted(vocabulary.items(), key=lambda x: x[1]):
            pair = self.parts.get(token)
            if pair and not (reachable.issuperset(pair) and self._holds(*pair, token)):
                continue
            reachable.add(token)
            ends = string.endswith(WORD_END) and string != WORD_END
            units = [letters[c] for c in (string[: -len(WORD_END)] if ends else string)]
            units[-1] += 256 * ends
            self.automaton.add_word("".join(map(chr, units)), (len(units), token))
        self.automaton.make_automaton()

    def __reduce__(self):
        return _unpacked, (self.source,)

    def forget(self) -> None:
        """Free the memory of all results kept."""
        self.clear()
        self.earlier = {}
        self.compatible = {}

    def _holds(self, left: int, right: int, limit: float = math.inf) -> bool:
        """Whether no merge before ``limit`` joins the two tokens across their boundary.

        The younger of the two tokens is taken apart again and again, which
        shows what stood at the boundary at each moment of merging.
        """
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            if left > right and left in self.parts:
                limit, left = left, self.parts[left][1]
            elif right in self.parts:
                limit, right = right + 1, self.parts[right][0]
            else:
                return True

    def _fits(self, left: int, right: int) -> bool:
        pair = (left, right)
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) > MAX_CACHED_PAIRS:
                self.compatible.clear()
            known = self.compatible[pair] = self._holds(left, right)
        return known

    def _encode_word(self, word: str) -> list[int]:
        content = word.encode()
        units = content[:-1].decode("latin-1") + chr(content[-1] + 256)
        found: list[list[tuple[int, int]]] = [[] for _ in units]
        for end, entry in self.automaton.iter(units):
            found[end + 1 - entry[0]].append(entry)  # shorter ones come first
        tokens: list[int] = []
        starts: list[int] = []
        at, size = 0, len(units)
        while at < size:
            if found[at]:
                length, token = found[at].pop()
                if not tokens or self._fits(tokens[-1], token):
                    starts.append(at)
                    tokens.append(token)
                    at += length
            else:  # no token fits here: another one must end before
                at = starts.pop()
                tokens.pop()
        return tokens

    def __missing__(self, chunk: str) -> bytes:
        tokens = self.earlier.get(chunk)
        if tokens is None:
            words = WORDS.findall(chunk)
            # A word is a chunk too.
            tokens = array("i", self._encode_word(chunk)).tobytes() if words == [chunk] else b"".join(map(self.__getitem__, words))
        if len(chunk) <= LONGEST_CACHED_CHUNK:
            if len(self) >= MAX_CACHED_CHUNKS:
                self.earlier = dict(self)
                self.clear()
            self[chunk] = tokens
        return tokens

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        # Letter by letter: a final sigma gets no form of its own.
        lower = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return map(self.__getitem__, [lower] if SEPARATORS.search(lower) else lower.split())

    def token_ids(self, text: str) -> np.ndarray:
        """Token ids of a text as 32-bit integers."""
        parts: list[bytes] = []
        at = 0
        if self.split_special and "<|" in text:
            for match in self.split_special.finditer(text):
                parts += self._encode_plain(text[at : match.start()])
                parts.append(array("i", [self.special[match[0]]]).tobytes())
                at = match.end()
        parts += self._encode_plain(text[at:])
        return np.frombuffer(b"".join(parts), np.int32)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        return self.token_ids(text).tolist()


def _unpacked(source: bytes) -> BpeEncoder:
    return BpeEncoder(*pickle.loads(source))


class OffsetTable:
    """All token strings in one buffer, with the offset at which each begins."""

    def __init__(self, strings: list[str]):
        contents = [s.encode() + b" " for s in strings]
        self.buffer = np.frombuffer(b"".join(contents), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(c) for c in contents])]).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' strings, joined by one space."""
        begins, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        if not len(ends):
            return b""
        shift = np.repeat(begins - (ends - sizes), sizes)
        return self.buffer[np.arange(ends[-1]) + shift][:-1].tobytes()


def load_vocabulary(path: str) -> tuple[BpeEncoder, OffsetTable]:
    """Encoder and decoder for a tokenizer file (BPE with word ends)."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    strings = {i: s for s, i in (vocabulary | special).items()}
    table = OffsetTable([strings.get(i, "") for i in range(max(strings) + 1)])
    return BpeEncoder(vocabulary, content["model"]["merges"], special), table


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def _replace(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = batch.drop_columns([name]) if name in batch.schema.names else batch
    return kept.append_column(name, values)


def encode_texts(df: DataFrame, encoder: BpeEncoder, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``df`` with the token ids of its texts; a column already named ``ids_col`` is replaced.

    The vocabulary is sent to every executor; its size doesn't depend on the data.
    """
    shared = df.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [shared.value.token_ids(t or "") for t in part.column(text_col).to_pylist()]
                yield _replace(part, ids_col, pa.array(ids, pa.list_(pa.int32())))
        shared.value.forget()

    return df.mapInArrow(freeing_memory(run), _with_column(df, ids_col, T.ArrayType(T.IntegerType())))


def decode_ids(df: DataFrame, table: OffsetTable, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text of its token ids; a column already named ``text_col`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column(ids_col).fill_null([])
                flat, ends = lists.flatten().to_numpy(), np.cumsum(pa.compute.list_value_length(lists).to_numpy())
                texts = [shared.value.decode(ids) for ids in np.split(flat, ends[:-1])] if len(ends) else []
                yield _replace(part, text_col, pa.array(texts, pa.binary()).cast(pa.string()))

    return df.mapInArrow(freeing_memory(run), _with_column(df, text_col, T.StringType()))


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and digests of its token ids and of the text they decode to."""
    encoder, table = load_vocabulary(vocabulary_path)
    encoded = encode_texts(docs.select("doc_id", "text"), encoder).drop("text")
    return decode_ids(encoded, table).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again (see :func:`encode_documents`).

    ``tokenizer_dir`` defaults to the folder named by the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_documents(read_table(spark, f"{data_dir}/documents.parquet"), path)
