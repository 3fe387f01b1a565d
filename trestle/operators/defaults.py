"""Declared column defaults for insert batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.sources.catalog import TableSpec


def as_instant(as_of: str | dt.datetime) -> dt.datetime:
    """An instant given as ISO-8601 text (``Z`` or offset) or an aware datetime, in UTC."""
    value = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(
        as_of.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def apply_defaults(batch: DataFrame, spec: TableSpec, as_of: str | dt.datetime) -> DataFrame:
    """Add every declared column the batch omits, filled with its default.

    Columns present in the batch are never replaced, even where null.  The
    clock defaults use ``as_of``: ``now`` is that instant and ``today`` its
    UTC date.  Columns are returned in declared order.
    """
    now = as_instant(as_of)
    out = batch
    for c in spec.cols:
        if c.name in batch.columns:
            continue
        if c.default == "now":
            value = F.lit(now).cast("timestamp")
        elif c.default == "today":
            value = F.lit(now.date())
        elif c.default is not None:
            value = F.lit(c.default)
        else:
            value = F.lit(None)
        out = out.withColumn(c.name, value.cast(c.dtype))
    return out.select(*spec.column_names)
