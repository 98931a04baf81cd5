"""Column-level helpers: time parsing, JSON payloads, row rules, lifecycle."""

from orderlake.functions.lifecycle import LIFECYCLE, status_rank
from orderlake.functions.payload import encode_json_object, encode_key, with_json_fields
from orderlake.functions.rules import Rule, broken_rules, order_contract
from orderlake.functions.timeparse import day_start, format_iso_utc, hour_start, parse_iso_instant

__all__ = [
    "LIFECYCLE",
    "Rule",
    "broken_rules",
    "day_start",
    "encode_json_object",
    "encode_key",
    "format_iso_utc",
    "hour_start",
    "order_contract",
    "parse_iso_instant",
    "with_json_fields",
    "status_rank",
]
