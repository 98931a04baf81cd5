"""Marked stretches of text: their column type and their listing as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``rank`` orders kinds that start at the same place; positions count code points, ends exclusive.
SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string>>"


def no_spans() -> Column:
    return F.expr(f"cast(array() as {SPANS_TYPE})")


def list_spans(spans: Column) -> Column:
    """Spans in order as text: kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(
            F.array_sort(spans),
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def count_kind(spans: str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
