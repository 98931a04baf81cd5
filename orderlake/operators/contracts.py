"""The row contract: one tagging pass that splits rows into valid and rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.rules import Rule, broken_rules, order_contract
from orderlake.functions.timeparse import parse_iso_instant
from orderlake.schemas import BRONZE_COLUMNS, QUARANTINE_COLUMNS, SILVER_COLUMNS


def with_event_time(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``event_ts_parsed``, the instant the text denotes."""
    return bronze.withColumn("event_ts_parsed", parse_iso_instant(F.col("event_ts")))


def tag_rows(bronze: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Bronze columns, the parsed event time and ``_reject_reason``.

    ``_reject_reason`` lists every broken rule in rule order, '' when the
    row is valid, so each row is tagged once and placed exactly once.
    """
    rules = rules if rules is not None else order_contract()
    return with_event_time(bronze.select(*BRONZE_COLUMNS)).withColumn(
        "_reject_reason", broken_rules(rules)
    )


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Rows meeting the contract, in Silver's shape (parsed event time last)."""
    return (
        tagged.filter(F.col("_reject_reason") == "")
        .drop("event_ts", "_reject_reason")
        .withColumnRenamed("event_ts_parsed", "event_ts")
        .select(*SILVER_COLUMNS)
    )


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with their reasons."""
    return tagged.filter(F.col("_reject_reason") != "").select(*QUARANTINE_COLUMNS)


def contract_filter(bronze: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    return valid_rows(tag_rows(bronze, rules))


def quarantine_split(bronze: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    return rejected_rows(tag_rows(bronze, rules))
