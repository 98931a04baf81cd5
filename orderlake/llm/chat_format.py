"""Chat formatting: conversations to training text with a loss mask.

A declarative template names the control strings around each turn, the roles
that are trained on, and the allowed role changes.  One state machine runs over
a conversation's roles in turn order; where no change is allowed the
conversation is marked invalid from that turn on, but still formatted whole.

Texts never hold a control string after formatting: a backslash is put into
every ``<|`` (and one more into every ``<\\|``), which :func:`unescape` undoes.

Rows of a conversation are ordered by turn, then role and text; NULL turns come
first.  NULL texts and roles count as empty.  An empty table gives no rows.
A conversation becomes one row, so it must fit into one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID = "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings (each starts with ``<|``), trained roles, and role changes by state."""

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    start: str = "open"
    end_states: tuple[str, ...] = ("answered",)
    changes: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("open", "system"): "instructed",
            ("open", "user"): "asked",
            ("instructed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )


CHAT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    """Text in which no control string can occur."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _final_state(turns: Column, template: ChatTemplate) -> Column:
    changes = F.create_map(
        *[F.lit(x) for (state, role), after in template.changes.items() for x in (f"{state}>{role}", after)]
    )
    return F.aggregate(
        turns,
        F.lit(template.start),
        lambda state, turn: F.coalesce(
            F.try_element_at(changes, F.concat(state, F.lit(">"), turn["role"])), F.lit(INVALID)
        ),
    )


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """One row per conversation: ``formatted``, its ``segments`` and whether the turn order is ``valid``.

    ``turns`` has conv_id, turn, role and text.  ``segments`` are the pieces of
    ``formatted`` in order, each with ``loss``: true where a model is trained on it.
    """
    rows = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(rows)).alias("turns"))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), escape(turn["role"]), F.lit(template.text_start))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(*template.trained_roles).alias("loss")),
            F.struct(F.lit(template.turn_end).alias("text"), F.lit(False).alias("loss")),
        )

    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", pieces)).alias("segments"),
        _final_state(F.col("turns"), template).isin(*template.end_states).alias("valid"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_chats(formatted: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """The turns held by ``formatted`` and the text under its loss mask, both unescaped."""
    # What stands before the first turn is empty.
    parts = F.filter(F.split("formatted", rf"\Q{template.turn_start}\E"), lambda _, i: i > 0)

    def turn(part: Column) -> Column:
        sides = F.split(part, rf"\Q{template.text_start}\E")
        text = F.substring(sides[1], F.lit(1), F.length(sides[1]) - len(template.turn_end))
        return F.struct(unescape(sides[0]).alias("role"), unescape(text).alias("text"))

    trained = F.filter("segments", lambda s: s["loss"])
    return formatted.withColumns(
        {
            "turns": F.transform(parts, turn),
            "loss_text": F.array_join(F.transform(trained, lambda s: unescape(s["text"])), ""),
        }
    )


def chat_digests(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Format conversations, read them back, and return digests of what is read.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text and newline
    for each turn), loss_chars, loss_sha256 (of all trained text),
    formatted_chars and valid.
    """
    read = read_chats(format_chats(turns, template), template)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
