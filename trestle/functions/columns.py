"""Scalar column expressions: money, clocks, collation and enum labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive collation used by the restaurant schema.
RESTAURANT_COLLATION = "UNICODE_CI_AI"

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def line_amount(qty: str | Column = "qty", cents: str | Column = "unit_price_cents") -> Column:
    """``qty * unit_price_cents`` as an exact 64-bit integer (null if either is null)."""
    q = F.col(qty) if isinstance(qty, str) else qty
    c = F.col(cents) if isinstance(cents, str) else cents
    return q.cast("long") * c.cast("long")


def collated(c: str | Column) -> Column:
    """The value under the restaurant collation (ignores case and accents)."""
    return F.collate(F.col(c) if isinstance(c, str) else c, RESTAURANT_COLLATION)


def collated_equals(c: str | Column, value: str) -> Column:
    return collated(c) == F.collate(F.lit(value), RESTAURANT_COLLATION)


def enum_label(c: str | Column, labels: tuple[str, ...]) -> Column:
    """The declared label a value equals under the collation, else null.

    ``'main'`` and ``'Main'`` become ``'MAIN'``; unknown values and nulls give
    null.  Spaces stay significant.
    """
    expr = None
    for label in labels:
        hit = collated_equals(c, label)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def wall_clock_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, so no time zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_wall_clock(instant: str | Column) -> Column:
    """An instant as UTC wall-clock time (``timestamp_ntz``), whatever the session zone."""
    c = F.col(instant) if isinstance(instant, str) else instant
    epoch = wall_clock_literal(dt.datetime(1970, 1, 1))
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)


def add_millis(instant: str | Column, millis: int) -> Column:
    """An instant plus an exact duration in milliseconds (no calendar arithmetic)."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_micros(F.unix_micros(c) + F.lit(millis * 1000))


# ISO-8601 instants must carry an offset or 'Z'.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)


def parse_instant(s: str | Column) -> Column:
    """Parse an ISO-8601 string with offset or 'Z' into an instant; else null.

    Strings without an offset are wall-clock times, not instants, so they are
    refused instead of being read in the session time zone.
    """
    c = F.col(s) if isinstance(s, str) else s
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def as_wall_clock(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
