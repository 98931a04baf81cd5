"""Personal data: exact patterns, and a conditional random field for what they miss.

E-mail and IP addresses, card and phone numbers are found by their patterns.
A linear-chain conditional random field (CRF) over word shapes adds stretches
that mean the same but break the patterns: a phone number without its country
code, a card number with dots.  It learns from lines that the patterns label and
from a small table labelled by hand.  Lines with numbers that only nearly fit are
left to that table: the patterns would teach that they are nothing.  Labels come
from Viterbi for a batch of texts at once; a stretch is added only if its digits
can be what the label says.

Words are what white space separates.  A chain of words is cut where two words
in a row have neither digit nor ``@``: nothing personal spans such a gap.

A NULL text counts as empty and has no spans.  Found spans never overlap those
of the patterns.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.spans import SPANS_TYPE, count_kind, list_spans
from orderlake.sources.lake import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL_SIGN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Runs of digits are taken whole, which leaves nothing to try again.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

MAX_TRAINING_TEXTS = 2_000
# Only so many words of a chain are learnt from; all words of all texts are labelled.
MAX_TRAINING_WORDS = 60
# Words of all chains decoded at once, padding included; about 300 bytes each.  A longer chain goes alone.
MAX_BLOCK_WORDS = 1 << 17
# Made-up lines labelled by hand: what stands in brackets is a phone number, other numbers are nothing.
LABELLED = [
    "call me on [020 7946 0958] after six", "ring [(555) 010-0199] or come by", "phone: [01632 960 123]", "my number is [555-010-0142] at home",
    "tel. [01632 960983], ask for Sam", "text [0171 5550 134] when you arrive", "fax [030 5550 1234] or phone [030 5550 1235]",
    "order 20394 0193 was sent", "invoice no 4402 7719 3381 2205 is due", "see pages 120 134 and 512", "in 1999 2004 and 2012 it rose",
    "batch 00394857 of 2024-05-17 passed", "the code is 8847 2210 today", "rooms 101 102 103 are free", "part 55-2301-77 fits", "about 12 000 000 people",
]
BRACKETED = re.compile(r"\[([^]]*)\]")
# Numbers that could be personal: seven digits or more with at most two signs between them.
NEAR_MISS = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6}")
SHAPE_BUCKETS = 1 << 12
ITERATIONS = 120
Span = tuple[int, int, int]


def luhn_valid(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_address(parts: list[str]) -> bool:
    """Whether no part is over 255, however many zeros lead it."""
    shortened = [p.lstrip("0") or "0" for p in parts]
    return all(len(p) < 4 and int(p) < 256 for p in shortened)


def plausible(kind: int, found: str) -> bool:
    """Whether the digits of a stretch can be what the model takes it for."""
    digits = NOT_DIGITS.sub("", found)
    if kind == 0:
        return "@" in found
    if kind == 1:
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and _is_address(parts)
    return (14 <= len(digits) <= 19 and luhn_valid(digits)) if kind == 2 else 7 <= len(digits) <= 15


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses; each ``@`` is tried with all name characters before it."""
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in EMAIL_NAME:
            start -= 1
        if start < at and (match := EMAIL_SIGN.match(text, at)):
            last = match.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def find_patterns(text: str) -> list[Span]:
    """Spans (start, kind's number, end) of all patterns, in order."""
    spans = [(s, 0, e) for s, e in find_emails(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if _is_address(m[0].split("."))]
    for match in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", match[0])
        if 14 <= len(digits) <= 19 and luhn_valid(digits):
            spans.append((match.start(), 2, match.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(spans)


WORD = re.compile(r"\S+")
MARKED = re.compile(r"[0-9@]")
_SHAPES = [(re.compile(r"[^\W\d_]{2,}"), "a"), (re.compile(r"[^\W\d_]"), "a"), (re.compile(r"[0-9]{5,}"), "8"), (re.compile(r"[0-9]"), "9")]


def word_shape(word: str) -> str:
    """Letters as one a, digits as 9 (five or more as 8), signs as they are."""
    for pattern, mark in _SHAPES:
        word = pattern.sub(mark, word)
    return word


def _bucket(shape: str) -> int:
    return zlib.crc32(shape.encode()) % 4_093


@dataclass
class Chain:
    """Neighbouring words of one text: which text, their places and their shapes' numbers."""

    text: int
    places: list[tuple[int, int]]
    shapes: list[int]


def word_chains(number: int, text: str) -> Iterator[Chain]:
    """The chains of words around digits and ``@``, with one plain word at either side."""
    if not MARKED.search(text):
        return
    chain: list[tuple[int, int]] = []
    marked, plain = False, 0
    for line in re.finditer(r"[^\n]+", text):
        if not MARKED.search(line[0]):
            continue
        for match in WORD.finditer(text, line.start(), line.end()):
            if MARKED.search(match[0]):
                marked, plain = True, 0
                chain.append(match.span())
                continue
            plain += 1
            if not marked:
                chain = [match.span()]
            elif plain == 1:
                chain.append(match.span())
            else:
                yield _chain(number, text, chain)
                chain, marked = [match.span()], False
        if marked:
            yield _chain(number, text, chain)
        chain, marked, plain = [], False, 0


def _chain(number: int, text: str, places: list[tuple[int, int]]) -> Chain:
    return Chain(number, places, [_bucket(word_shape(text[s:e])) for s, e in places])


def padded(rows: list[list[int]], fill: int) -> np.ndarray:
    """Lists of different lengths as one array."""
    out = np.full((len(rows), max(map(len, rows))), fill, np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


class ShapeCrf:
    """Linear-chain CRF: labels 0 (nothing) and 1 to 4 (:data:`KINDS`), features are shapes at -1, 0 and 1."""

    def __init__(self) -> None:
        self.labels = len(KINDS) + 1
        self.weights = np.zeros((3, SHAPE_BUCKETS, self.labels))
        self.changes = np.zeros((self.labels, self.labels))

    @staticmethod
    def _around(shapes: np.ndarray) -> list[np.ndarray]:
        edge = np.full((len(shapes), 1), SHAPE_BUCKETS - 1)
        return [np.hstack([edge, shapes[:, :-1]]), shapes, np.hstack([shapes[:, 1:], edge])]

    def _scores(self, around: list[np.ndarray]) -> np.ndarray:
        return sum(w[a] for w, a in zip(self.weights, around))

    def fit(self, shapes: np.ndarray, labels: np.ndarray, known: np.ndarray, iterations: int = ITERATIONS) -> ShapeCrf:
        """Maximise the labels' likelihood with a small quadratic penalty, by Adam on all chains."""
        around, (n, length) = self._around(shapes), shapes.shape
        target = np.eye(self.labels)[labels] * known[..., None]
        params = [self.weights, self.changes]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, iterations + 1):
            nodes, pairs = self._expected(self._scores(around), known)
            gap = (target - nodes) / n
            slopes = [np.zeros_like(self.weights), np.einsum("ntl,ntm->lm", target[:, :-1], target[:, 1:]) / n - pairs / n]
            for k, index in enumerate(around):
                for label in range(self.labels):
                    slopes[0][k, :, label] = np.bincount(index.ravel(), gap[..., label].ravel(), SHAPE_BUCKETS)
            for p, slope, m, v in zip(params, slopes, first, second):
                slope -= 1e-4 * p
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                p += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def _expected(self, scores: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every word, and the expected number of each change (forward-backward)."""
        n, length, _ = scores.shape
        emit = np.exp(scores - scores.max(axis=2, keepdims=True)) * known[..., None] + ~known[..., None]
        change = np.exp(self.changes)
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            now = (forward[:, t - 1] @ change) * emit[:, t]
            forward[:, t] = now / now.sum(axis=1, keepdims=True)
        pairs = np.zeros_like(change)
        for t in range(length - 1, 0, -1):
            inside = np.where(known[:, t, None], emit[:, t] * backward[:, t], 1.0)
            joint = forward[:, t - 1, :, None] * change * inside[:, None, :]
            joint *= (known[:, t] / joint.sum(axis=(1, 2)))[:, None, None]
            pairs += joint.sum(axis=0)
            back = np.where(known[:, t, None], inside @ change.T, 1.0)
            backward[:, t - 1] = back / back.sum(axis=1, keepdims=True)
        nodes = forward * backward
        return nodes / nodes.sum(axis=2, keepdims=True) * known[..., None], pairs

    def decode(self, shapes: np.ndarray) -> np.ndarray:
        """The likeliest labels of every chain (Viterbi)."""
        scores = self._scores(self._around(shapes))
        n, length, _ = scores.shape
        best, came = scores[:, 0], np.zeros((n, length, self.labels), np.int8)
        for t in range(1, length):
            through = best[:, :, None] + self.changes
            came[:, t] = through.argmax(axis=1)
            best = through.max(axis=1) + scores[:, t]
        labels = np.zeros((n, length), np.int64)
        labels[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            labels[:, t - 1] = came[np.arange(n), t, labels[:, t]]
        return labels


def _labelled_by_hand() -> Iterator[tuple[str, list[Span]]]:
    """The lines of :data:`LABELLED` without brackets, and the spans that these mark."""
    for line in LABELLED:
        spans = [(m.start() - 2 * i, 3, m.end() - 2 * i - 2) for i, m in enumerate(BRACKETED.finditer(line))]
        yield BRACKETED.sub(r"\1", line), spans


def train_crf(texts: list[str]) -> ShapeCrf:
    """A CRF from ``texts`` that the patterns label word by word, and from the table labelled by hand."""
    chains, labels = [], []
    by_patterns = [(text, find_patterns(text)) for text in texts]
    clear = [
        (text, spans) for text, spans in by_patterns if all(any(s < m.end() and m.start() < e for s, _, e in spans) for m in NEAR_MISS.finditer(text))
    ]
    by_hand = list(_labelled_by_hand())
    # Together the lines labelled by hand weigh about a quarter of the others.
    for text, spans in clear + by_hand * (1 + len(clear) // (4 * len(by_hand))):
        for chain in word_chains(0, text):
            chains.append(chain.shapes[:MAX_TRAINING_WORDS])
            places = chain.places[:MAX_TRAINING_WORDS]
            labels.append([next((k + 1 for s, k, e in spans if s < end and start < e), 0) for start, end in places])
    known = padded([[1] * len(c) for c in chains], 0).astype(bool)
    return ShapeCrf().fit(padded(chains, SHAPE_BUCKETS - 1), padded(labels, 0), known)


def _blocks(chains: list[Chain]) -> Iterator[list[Chain]]:
    """Chains of similar length, together at most ``MAX_BLOCK_WORDS`` words when padded."""
    block: list[Chain] = []
    for chain in sorted(chains, key=lambda c: len(c.shapes)):
        if block and (len(block) + 1) * len(chain.shapes) > MAX_BLOCK_WORDS:
            yield block
            block = []
        block.append(chain)
    if block:
        yield block


def likely_spans(model: ShapeCrf, texts: list[str]) -> list[list[Span]]:
    """Plausible stretches that the model labels, for each text; neighbouring words of one kind are joined."""
    out: list[list[Span]] = [[] for _ in texts]
    for block in _blocks([c for i, t in enumerate(texts) for c in word_chains(i, t)]):
        for chain, labels in zip(block, model.decode(padded([c.shapes for c in block], SHAPE_BUCKETS - 1)).tolist()):
            before = 0
            for (start, end), label in zip(chain.places, labels):
                if label and label == before:
                    out[chain.text][-1] = (*out[chain.text][-1][:2], end)
                elif label:
                    out[chain.text].append((start, label - 1, end))
                before = label
    return [[(s, k, e) for s, k, e in spans if plausible(k, text[s:e])] for text, spans in zip(texts, out)]


def find_personal_data(df: DataFrame, model: ShapeCrf, text_col: str = "text") -> DataFrame:
    """Every row without its text, with the ``exact`` spans of the patterns and the ``likely`` ones of the model.

    The model is sent to every executor; its size doesn't depend on the data.
    Columns already named exact or likely are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    others = [f for f in df.schema.fields if f.name not in (text_col, "exact", "likely")]
    span_list = df.sparkSession.createDataFrame([], f"s {SPANS_TYPE}").schema["s"].dataType
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def column(found: list[list[Span]], prefix: str) -> pa.Array:
        return pa.array([[{"start": s, "rank": k, "end": e, "kind": prefix + KINDS[k]} for s, k, e in spans] for spans in found], kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            exact = [find_patterns(t) for t in texts]
            likely = [
                [x for x in found if not any(s < x[2] and x[0] < e for s, _, e in spans)]
                for found, spans in zip(likely_spans(shared.value, texts), exact)
            ]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in others], column(exact, ""), column(likely, "likely_")],
                [*[f.name for f in others], "exact", "likely"],
            )

    schema = T.StructType([*others, T.StructField("exact", span_list), T.StructField("likely", span_list)])
    return df.mapInArrow(run, schema)


def training_texts(docs: DataFrame, text_col: str = "text", max_texts: int = MAX_TRAINING_TEXTS) -> list[str]:
    """At most ``max_texts`` lines with digits or ``@``, the least of each hash bucket; 1,000 characters of each."""
    lines = docs.select(F.explode(F.split(text_col, "\n")).alias("line")).filter(F.col("line").rlike("[0-9@]"))
    line, place = F.substring("line", 1, 1000).alias("line"), F.xxhash64("line")
    chosen = lines.groupBy(F.pmod(place, F.lit(max_texts)).alias("bucket")).agg(F.min(F.struct(place.alias("place"), line)).alias("least"))
    return [row["line"] for row in chosen.select("least.line").orderBy("line").collect()]


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: exact spans counted and digested, all spans listed.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the exact spans) and spans.
    """
    docs = read_table(spark, f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train_crf(training_texts(docs)))
    return found.select(
        "doc_id",
        *[count_kind("exact", kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(list_spans(F.col("exact")), 256).alias("base_sha256"),
        list_spans(F.concat("exact", "likely")).alias("spans"),
    )
