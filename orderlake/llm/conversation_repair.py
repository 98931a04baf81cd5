"""Repair of broken conversations with the fewest edits, by Hirschberg's divide and conquer.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation.  Each turn is kept (K, free), given the role
that fits (R, 3) or deleted (D, 4); turns without text are inserted (I, 3).
Blank and repeated turns must be deleted, and a cut-off turn that stays adds 3.
Among the cheapest repairs the one whose edits, written in order, come first in
ASCII order is taken.

What is written so far matters only by its last role, so a conversation is in
one of four states.  Its turns are halved: costs of the four states are computed
forwards over the first half and backwards over the second, the best crossing
between them is chosen, and each half is solved on its own.  Only cost vectors
are held, never a table of all turns, so memory grows with one byte a turn.

Turns are taken by number, NULLs first, and at equal numbers by role and a digest of
the text.  A NULL or blank text is blank; a NULL or unknown role never fits and is
replaced.  A conversation is planned by one task, from a few bytes a turn; texts
stream past the finished plan and are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import materialize

SPACE = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# States: nothing written, or the last turn written is by system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# A turn is one letter: the initial of its role (upper case if cut off), or one of these.
OTHER, UNWANTED, END = "o", "x", "$"

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = f"conv_id long, {', '.join(f'`{name}` long' for name in COUNTS)}, audit string"

Way = tuple[int, str]


def _edits(turn: str, state: int) -> Iterator[tuple[int, int, str]]:
    """The state after each possible edit of a turn, with its cost and letter."""
    if turn == END:
        if state in (START, ASSISTANT):
            yield START, 0, ""
        return
    yield state, DELETE, "D"
    if turn != UNWANTED:
        extra = CUT_OFF * turn.isupper()
        own = STATE_OF.get(turn.lower())
        if own == FOLLOWS[state] or (own, state) == (SYSTEM, START):
            yield own, extra, "K"
        yield FOLLOWS[state], RETYPE + extra, "R"


def _ways(turn: str) -> dict[tuple[int, int], Way]:
    """Per state before and after a turn the best edits between them, insertions before the turn included."""
    best: dict[tuple[int, int], Way] = {}
    for before in FOLLOWS:
        state = before
        for inserted in range(3):  # a third insertion would only repeat a state
            for after, cost, letter in _edits(turn, state):
                way = (cost + INSERT * inserted, "I" * inserted + letter)
                best[before, after] = min(way, best.get((before, after), way))
            state = FOLLOWS[state]
    return best


WAYS = {turn: _ways(turn) for turn in [*"suaoSUAO", UNWANTED, END]}


def _forward(turns: str, start: int) -> dict[int, tuple[int, int]]:
    """Per state that ``turns`` can end in its least cost, and the rank of its audit among the states'.

    No audit is the beginning of another one over the same turns, so ranks decide however both go on.
    """
    reached = {start: (0, 0)}
    for turn in turns:
        best: dict[int, tuple[int, int, str]] = {}
        for (before, after), (cost, letters) in WAYS[turn].items():
            if before in reached:
                way = (reached[before][0] + cost, reached[before][1], letters)
                best[after] = min(way, best.get(after, way))
        ranked = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], rank) for rank, state in enumerate(ranked)}
    return reached


def _backward(turns: str, end: int) -> dict[int, int]:
    """Per state before ``turns`` the least cost of reaching ``end``."""
    left = {end: 0}
    for turn in reversed(turns):
        costs: dict[int, int] = {}
        for (before, after), (cost, _) in WAYS[turn].items():
            if after in left:
                costs[before] = min(cost + left[after], costs.get(before, cost + left[after]))
        left = costs
    return left


def _audit(turns: str, start: int, end: int) -> str:
    if len(turns) == 1:
        return WAYS[turns][start, end][1]
    first, second = turns[: len(turns) // 2], turns[len(turns) // 2 :]
    back = _backward(second, end)
    crossing = min((cost + back[state], rank, state) for state, (cost, rank) in _forward(first, start).items() if state in back)[2]
    return _audit(first, start, crossing) + _audit(second, crossing, end)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation, given as one letter a turn."""
    return _forward(turns + END, START)[START][0], _audit(turns + END, START, START)


@lru_cache(maxsize=100_000)
def _short_repair(turns: str) -> tuple[int, str]:
    return cheapest_repair(turns)


LONGEST_CACHED = 40


def _apply(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired (role, text) turns."""
    state, rows = START, iter(turns)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(rows)
        if edit != "D":
            state = STATE_OF[role[0]] if edit == "K" else FOLLOWS[state]
            yield (role if edit == "K" else ROLES[state]), text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield from zip(*[c.to_pylist() for c in batch.slice(start, 500).columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most 1,000 rows or, beyond one row, about 16 MB of text."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == 1000 or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _in_order(df: DataFrame, *first: str) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "digest")


def _ordered_columns(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"),
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text) its faults and its best repair.

    Returns conv_id; gaps (missing turn numbers); blank, duplicate and truncated
    turns, each turn counted by its first fault; illegal (neighbours whose roles
    don't follow one another); cost; audit, one letter an edit.
    """
    end = F.substring(F.rtrim(F.col("text"), F.lit(SPACE)), -1, 1)
    facts = _ordered_columns(turns).withColumn("last", end).drop("text")
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in COUNTS], ("audit", pa.string())])

    def report(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
        seen: set[tuple[str, bytes]] = set()
        letters, initials, numbers = [], [], []
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, turn, role, digest, last in rows:
            if turn is not None and (not numbers or numbers[-1] != turn):
                numbers.append(turn)
            fault = "blank" if not last else "duplicate" if (role, digest) in seen else "" if last in ".!?" else "truncated"
            if fault:
                faults[fault] += 1
            seen.add((role, digest))
            initials.append(role[:1])
            letter = role[:1] if role[:1] in STATE_OF else OTHER
            letters.append(UNWANTED if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
        cost, audit = (_short_repair if len(letters) <= LONGEST_CACHED else cheapest_repair)("".join(letters))
        return conv_id, gaps, *faults.values(), illegal, cost, audit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((report(c, rows) for c, rows in groupby(_rows(batches), itemgetter(0))), schema)

    return _in_order(facts).mapInArrow(run, REPORT)


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0, without gaps), role and text.

    ``plans`` comes from :func:`plan_repairs`.  Rows of a conversation follow one another in order.
    """
    rows = _ordered_columns(turns).withColumn("planned", F.lit(1)).withColumn("audit", F.lit(None).cast("string"))
    audits = plans.select("conv_id", "audit", F.lit(0).alias("planned"))
    both = _in_order(rows.unionByName(audits, allowMissingColumns=True), "planned")
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in groupby(_rows(batches), itemgetter(0)):
            audit = next(group)[3]
            for turn, (role, text) in enumerate(_apply(audit, (row[1:3] for row in group))):
                yield conv_id, turn, role, text

    return both.select("conv_id", "role", "text", "audit").mapInArrow(
        lambda batches: _batches(repaired(batches), schema), "conv_id long, turn long, role string, text string"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each conversation's ``role:text`` lines, joined by newlines."""

    def digests() -> Iterator[tuple]:
        for conv_id, group in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for _, turn, role, text in group:
                digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return _batches(digests(), pa.schema([("repaired_id", pa.int64()), ("digest", pa.string())]))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults and repair of each conversation, with repaired_sha256, a digest of its repaired turns.

    ``conversations`` (conv_id) may name further conversations, which have lost
    all their turns: they count nothing and are repaired to nothing.
    """
    plans = materialize(plan_repairs(turns))
    digests = repair_turns(turns, plans).mapInArrow(_digests, "repaired_id long, digest string")
    found = plans.join(digests, plans["conv_id"].eqNullSafe(digests["repaired_id"]), "left")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("named_id")).distinct()
        found = found.join(named, found["conv_id"].eqNullSafe(named["named_id"]), "full")
        found = found.withColumn("conv_id", F.coalesce("conv_id", "named_id"))
    return found.select(
        "conv_id",
        *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
