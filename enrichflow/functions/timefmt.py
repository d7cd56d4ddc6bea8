"""Time columns: ISO-8601 instants on the wire, millisecond arithmetic, sweep grids.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation. The session time zone must be UTC (see ``enrichflow.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO-8601 instant as the activity producer writes it: date, the letter T,
# time to the second, an optional fraction of 1 to 9 digits, then Z or +hh:mm/-hh:mm.
# Matched after upper-casing, so t and z are accepted too.
ISO_INSTANT_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                       r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z")

# How verdict stamps are written: UTC, milliseconds, trailing Z.
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

DATE_VALID = "valid"
DATE_MISSING = "missing"
DATE_INVALID = "invalid"


def to_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (sub-millisecond digits dropped)."""
    return F.unix_millis(ts)


def from_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def truncate_to_millis(ts: Column) -> Column:
    return from_millis(to_millis(ts))


def parse_instant(text: Column) -> Column:
    """The instant a DATE text names, cut to whole milliseconds; null unless the
    text is a full ISO instant naming a real calendar time."""
    upper = F.upper(text)
    parsed = F.try_to_timestamp(upper)
    return F.when(upper.rlike(ISO_INSTANT_PATTERN), truncate_to_millis(parsed))


def date_state(text: Column, instant: Column) -> Column:
    """'missing' for null text, 'valid' when it parses, else 'invalid'."""
    return (F.when(text.isNull(), F.lit(DATE_MISSING))
            .when(instant.isNotNull(), F.lit(DATE_VALID))
            .otherwise(F.lit(DATE_INVALID)))


def iso_millis(ts: Column) -> Column:
    return F.date_format(ts, ISO_MILLIS_FORMAT)


def floor_to_period_ms(ms: Column, period_ms: int) -> Column:
    """Largest multiple of the period (since the epoch) at or before ``ms``."""
    return F.floor(ms / F.lit(period_ms)).cast("long") * F.lit(period_ms)


def ceil_to_period_ms(ms: Column, period_ms: int) -> Column:
    """Smallest multiple of the period (since the epoch) at or after ``ms``."""
    return F.ceil(ms / F.lit(period_ms)).cast("long") * F.lit(period_ms)


def millis_literal(ts_text: str) -> Column:
    """Epoch milliseconds of a fixed ISO instant, e.g. a batch's ``now``."""
    return F.unix_millis(F.to_timestamp(F.lit(ts_text)))


def sweep_floor_ms(now_ms: int, period_ms: int | None) -> int:
    """The latest sweep at or before ``now``: ``now`` itself without a period."""
    if not period_ms:
        return now_ms
    return (now_ms // period_ms) * period_ms
