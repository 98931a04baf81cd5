"""Named row rules and the order row contract.

A rule is a name and a predicate that is true when a row breaks it.  A
predicate that evaluates to NULL does not break the rule, so every rule
set should cover NULL inputs with an explicit rule of its own (the order
contract has ``null_order_value`` next to ``negative_order_value``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    broken: Column


def order_contract(parsed_time: str = "event_ts_parsed") -> list[Rule]:
    """The order row contract, in reporting order.

    Empty identifiers count as present, amounts of 0 and above 10,000 pass,
    and NaN is not negative.
    """
    return [
        Rule("null_order_id", F.col("order_id").isNull()),
        Rule("null_customer_id", F.col("customer_id").isNull()),
        Rule("bad_event_ts", F.col(parsed_time).isNull()),
        Rule("null_order_value", F.col("order_value_usd").isNull()),
        Rule("negative_order_value", F.col("order_value_usd") < 0),
    ]


def broken_rules(rules: list[Rule]) -> Column:
    """Names of all broken rules joined by ',' in rule order; '' when none."""
    return F.concat_ws(
        ",", *[F.when(F.coalesce(r.broken, F.lit(False)), F.lit(r.name)) for r in rules]
    )
