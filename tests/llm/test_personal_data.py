"""Personal data against plain regular expressions.  All addresses and numbers here are made up."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np

from orderlake.llm.personal_data import (
    ShapeCrf,
    document_personal_data,
    find_patterns,
    find_personal_data,
    likely_spans,
    train_crf,
)
from orderlake.sources.lake import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def base_spans(text: str | None) -> list[tuple[int, int, int]]:
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def made_up_texts(n: int, seed: int = 2) -> list[str]:
    rng = random.Random(seed)
    parts = ["a.b", "me", "@", "@@", "x-y.example", ".com", ".", "-", " ", "  ", "+", "+1", "(", ")", "4111 1111 1111 1111", "4111111111111111", "0", "192.168.0.1",
             "256.1.1.1", "1.2.3.4.5.6.7.8", "12", "555-0100", "+44 20 7946 0958", "\n", "é", "😀", "٣", "000001.2.3.4"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(n)]


def test_patterns_equal_plain_regular_expressions():
    for text in ["", "1" * 30_000, "a" * 30_000 + "@", "1." * 5_000, *made_up_texts(20_000)]:
        assert find_patterns(text) == base_spans(text), repr(text[:200])


def test_viterbi_finds_the_likeliest_labels():
    rng = np.random.default_rng(4)
    model = ShapeCrf()
    model.weights = rng.normal(size=model.weights.shape)
    model.changes = rng.normal(size=model.changes.shape)
    shapes = rng.integers(0, 50, size=(6, 4))
    scores = model._scores(model._around(shapes))
    for row, labels in zip(scores, model.decode(shapes)):
        every = np.stack(np.meshgrid(*[range(model.labels)] * 4, indexing="ij"), -1).reshape(-1, 4)
        totals = row[np.arange(4), every].sum(axis=1) + model.changes[every[:, :-1], every[:, 1:]].sum(axis=1)
        assert every[totals.argmax()].tolist() == labels.tolist()


def test_model_learns_labels_that_it_has_not_seen():
    rng = random.Random(1)

    def line() -> str:
        return f"write to user{rng.randrange(999)}@mail.example or call +1 555 {rng.randrange(100, 999)} {rng.randrange(1000, 9999)} in {rng.randrange(1990, 2030)}"

    model = train_crf([line() for _ in range(200)])
    texts = [line() for _ in range(100)]
    hits = sum([s for s in found if s[1] in (0, 3)] == find_patterns(t) for t, found in zip(texts, likely_spans(model, texts)))
    assert hits >= 90


def test_numbers_of_any_length_are_addresses_or_not():
    zeros = "0" * 5_000
    assert [k for _, k, _ in find_patterns(f"{zeros}.1.1.1 and {zeros}7.1.1.255 but 1{zeros}.1.1.1")] == [1, 1]


def test_finds_numbers_without_country_code_and_leaves_order_numbers_alone():
    """Made-up lines: local phone numbers in unseen forms, and numbers that fail the card checksum."""
    rng = random.Random(8)
    lines = [f"write to user{rng.randrange(999)}@mail.example or pay with 4111 1111 1111 1111 by {rng.randrange(1990, 2030)}" for _ in range(200)]
    model = train_crf(lines + [f"ask at 020 7946 {rng.randrange(1000, 9999)} today" for _ in range(100)])
    text = "please call 020 7946 0811 before noon"
    assert likely_spans(model, [text]) == [[(12, 3, 25)]]
    assert likely_spans(model, ["pay with 4111 1111 1111 1112 by then", "see 4 of 1998"]) == [[], []]


def test_a_long_line_of_numbers_is_decoded_alone():
    line = "1234 " * 200_000  # 1 MB
    model = train_crf([])
    tracemalloc.start()
    likely_spans(model, [line, "a 1 b", *["x 12 y"] * 600])
    assert tracemalloc.get_traced_memory()[1] < 400e6
    tracemalloc.stop()


def test_odd_rows_and_clashing_columns(spark):
    model = train_crf([])
    rows = [(1, None, "e"), (1, None, "e"), (None, "", None), (3, "ask me@example.com", "e")]
    df = spark.createDataFrame(rows, "doc_id long, text string, exact string")
    found = find_personal_data(df, model).collect()
    assert sorted(len(r["exact"]) for r in found) == [0, 0, 0, 1]
    assert find_personal_data(df.limit(0), model).isEmpty()


def test_documents(spark, mid_dir):
    found = {r["doc_id"]: r for r in document_personal_data(spark, mid_dir).collect()}
    docs = read_table(spark, f"{mid_dir}/documents.parquet").collect()
    assert len(found) == len(docs)
    for doc in docs:
        spans, row = base_spans(doc["text"]), found[doc["doc_id"]]
        listing = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert row["base_sha256"] == hashlib.sha256(listing.encode()).hexdigest()
        assert {s for s in listing.split(",") if s} <= set(row["spans"].split(","))
