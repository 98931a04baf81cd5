"""Event-time text to timestamps, and timestamps back to ISO text.

Producers write ISO-8601 date-time text: a date, ``T`` or a space, hours and
minutes, seconds or none, a fraction after ``.`` or ``,`` or none, and ``Z``, an
offset (``+hh:mm``, ``+hhmm`` or ``+hh``) or neither, meaning UTC.  Anything else,
including impossible calendar dates, is not an event time and parses to
NULL; parsing never fails a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, hour and minute, optional second with optional fraction (1-9 digits), optional zone (Z, +hh:mm, +hhmm or +hh)
ISO_DATETIME_PATTERN = r"\A(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?::(\d{2})(?:[.,](\d{1,9}))?)?(Z|[+-]\d{2}(?::?\d{2})?)?\z"

# The canonical form every accepted text is rewritten to before parsing.
CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Output form of event times in encoded messages: UTC, six fraction digits.
ISO_OUTPUT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def parse_iso_instant(text: Column) -> Column:
    """The instant denoted by ISO-8601 date-time text, else NULL.

    The text is checked against the pattern, rewritten to one canonical
    form (fraction padded to microseconds, missing zone as UTC) and parsed
    strictly, so that June 31 or a zero date give NULL.
    """
    date = F.regexp_extract(text, ISO_DATETIME_PATTERN, 1)
    clock = F.regexp_extract(text, ISO_DATETIME_PATTERN, 2)
    second = F.regexp_extract(text, ISO_DATETIME_PATTERN, 3)
    fraction = F.regexp_extract(text, ISO_DATETIME_PATTERN, 4)
    zone = F.regexp_extract(text, ISO_DATETIME_PATTERN, 5)
    canonical = F.concat(
        date,
        F.lit("T"),
        clock,
        F.lit(":"),
        F.rpad(second, 2, "0"),
        F.lit("."),
        F.rpad(F.substring(fraction, 1, 6), 6, "0"),
        F.when(zone.isin("", "Z"), F.lit("Z")).otherwise(F.concat(F.substring(zone, 1, 3), F.lit(":"), F.when(F.length(zone) > 3, F.right(zone, F.lit(2))).otherwise("00"))),
    )
    return F.when(
        text.rlike(ISO_DATETIME_PATTERN),
        F.try_to_timestamp(canonical, F.lit(CANONICAL_FORMAT)),
    )


def format_iso_utc(ts: Column) -> Column:
    """ISO text of a timestamp, e.g. ``2025-06-03T10:00:00.000000+00:00``.

    Formats in the session time zone, which the jobs pin to UTC.
    """
    return F.date_format(ts, ISO_OUTPUT_FORMAT)


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``.

    Exact integer arithmetic on epoch microseconds, independent of the
    session time zone, and usable any number of times in one projection.
    """
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return bucket_start(ts, 3600)


def day_start(ts: Column) -> Column:
    """UTC midnight starting the day of ``ts``."""
    return bucket_start(ts, 86400)
