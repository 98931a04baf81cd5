"""Chat formatting: exact round trips.  All chat turns here are made up."""

from __future__ import annotations

import hashlib
import random

from orderlake.llm.chat_format import chat_digests, format_chats, read_chats

SCHEMA = "conv_id long, turn int, role string, text string, turns string, segments int"


def made_up_turns() -> list[tuple]:
    rng = random.Random(6)
    parts = ["<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|", "<\\|", "<\\\\|", "\\", "|>", "<", "|", "$1", "\\E", "\n", "é", "😀", "hello ", "assistant"]
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "system", "tool<|im_sep|>", None])
            text = rng.choice([None, "", "".join(rng.choices(parts, k=rng.randrange(1, 12)))])
            rows.append((conv, turn, role, text, "t", 1))
    return rows + [(-5, i, ("user", "assistant")[i % 2], "long " * 2_000, "t", 1) for i in range(60)]


def test_turns_and_trained_text_read_back_unchanged(spark):
    rows = made_up_turns()
    found = read_chats(format_chats(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    expected: dict[int, list[tuple[str, str]]] = {}
    for conv, _, role, text, *_ in sorted(rows, key=lambda r: r[:2]):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == expected
    for row in found:
        assert row["loss_text"] == "".join(text for role, text in expected[row["conv_id"]] if role == "assistant")
        assert row["formatted"] == "".join(s["text"] for s in row["segments"])
        assert row["formatted"].count("<|im_end|>") == len(expected[row["conv_id"]])


def test_state_machine_marks_wrong_turn_orders(spark):
    orders = {
        ("user", "assistant"): True,
        ("system", "user", "assistant", "user", "assistant"): True,
        ("user",): False,
        ("assistant", "user"): False,
        ("user", "user", "assistant"): False,
        ("user", "assistant", "system", "user", "assistant"): False,
        ("user", "robot", "assistant"): False,
    }
    rows = [(i, turn, role, "x", "", 0) for i, roles in enumerate(orders) for turn, role in enumerate(roles)]
    found = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["conv_id"]: r["valid"] for r in found} == dict(enumerate(orders.values()))


def test_digests_and_odd_rows(spark):
    rows = [(None, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, "assistant", "b😀")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat_digests(df).collect()}
    assert found[None]["n_turns"] == 1 and found[1]["n_turns"] == 3
    assert found[1]["turns_sha256"] == hashlib.sha256("user\na\nuser\na\nassistant\nb😀\n".encode()).hexdigest()
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (2, hashlib.sha256("b😀".encode()).hexdigest())
    assert chat_digests(df.limit(0)).isEmpty()
