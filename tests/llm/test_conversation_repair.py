"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from orderlake.llm.conversation_repair import cheapest_repair, plan_repairs, repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SOUND = re.compile(r"(s?(ua)+)?")


def search(turns: str) -> tuple[int, str]:
    """The cheapest edits that end in a sound conversation, least first, without states or halves."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, at, written = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(written):
            return cost, audit
        if len(written) < len(turns) + 3:
            for role in "ua":
                heapq.heappush(queue, (cost + 3, audit + "I", at, written + role))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, written))
            if turn != "x":
                extra = 3 * turn.isupper()
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, written + turn.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, written + role))


@pytest.mark.parametrize("size", range(6))
def test_repairs_are_the_cheapest_and_least(size):
    rng = random.Random(size)
    for _ in range(60):
        turns = "".join(rng.choices("suaxoSUAO", k=size))
        assert cheapest_repair(turns) == search(turns), turns


def test_long_conversations_cost_what_one_pass_finds():
    rng = random.Random(9)
    turns = "".join(rng.choices("uauauasxoUA", k=5000))
    cost, audit = cheapest_repair(turns)
    kept = [t for t, edit in zip(turns, audit.replace("I", "")) if edit in "KR"]
    assert cost == 3 * audit.count("R") + 4 * audit.count("D") + 3 * audit.count("I") + 3 * sum(t.isupper() for t in kept)
    assert len(audit.replace("I", "")) == len(turns)


# Made up for the test: turns with gaps, repeats, blanks and missing values.
TURNS = [
    (1, 0, "system", "Be brief.", "z"),
    (1, 1, "user", "How are you?", "z"),
    (1, 4, "assistant", "Well.", "z"),
    (2, 3, "assistant", "Hello.", None),
    (2, 3, "assistant", "Hello.", None),
    (2, None, "user", " \n", None),
    (2, 7, None, "and so", None),
    (3, None, None, None, None),
    (None, 0, "user", "Who?", None),
    (None, 1, "assistant", "Nobody.\n ", None),
]


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).repartition(3)
    found = {r["conv_id"]: tuple(r)[1:-1] for r in repair_report(turns, spark.createDataFrame([(1,), (9,)], "conv_id long")).collect()}
    assert found == {
        1: (2, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 15, "DIKDD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        9: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = repair_turns(turns, plan_repairs(turns))
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r["turn"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines[1] == ["system:Be brief.", "user:How are you?", "assistant:Well."]
    assert lines[2] == ["user:", "assistant:Hello."]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair_report(turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines.get(c, [])).encode()).hexdigest() for c in (1, 2, 3, None)}


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).isEmpty()
