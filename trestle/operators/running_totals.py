"""Totals of everything before a moment, for very many moments and keys at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Microseconds of one bucket of time.
DAY = 86_400_000_000


def totals_before(points: DataFrame, events: DataFrame, key: str, sums: Sequence[str]) -> DataFrame:
    """``points`` with the sums over all events of the same ``key`` before them, and the time ``last`` of the latest.

    Both tables have ``key`` and ``at`` in microseconds.  Events add up by day, the
    days of a key add up in order, and only events of the same day are compared in
    time.  So a key with very many events is spread over its days, and no event
    meets another one in a join.
    """
    columns = [c for c in points.columns if c not in (key, "at")]
    marked = (points.select(key, "at", F.struct(*columns).alias("point"),
                            *[F.lit(None).cast("bigint").alias(s) for s in sums])
              .unionByName(events.select(key, "at", *[F.col(s).cast("bigint").alias(s) for s in sums]),
                           allowMissingColumns=True)
              .withColumn("day", F.floor(F.col("at") / DAY))
              .withColumn("event_at", F.when(F.col("point").isNull(), F.col("at"))))
    days = marked.groupBy(key, "day").agg(*[F.sum(s).alias(s) for s in sums], F.max("event_at").alias("last"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col(key).alias("of_key"), F.col("day").alias("of_day"),
                       *[F.sum(s).over(earlier).alias(f"{s}_until") for s in sums],
                       F.max("last").over(earlier).alias("last_until"))
    same_day = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (marked.select(key, "day", "at", "point", *[F.sum(s).over(same_day).alias(s) for s in sums],
                           F.max("event_at").over(same_day).alias("last"))
             .where(F.col("point").isNotNull())
             .join(days, (F.col(key) == F.col("of_key")) & (F.col("day") == F.col("of_day"))))
    none = F.lit(0).cast("bigint")
    return found.select(key, "at", "point.*",
                        *[(F.coalesce(s, none) + F.coalesce(f"{s}_until", none)).alias(s) for s in sums],
                        F.coalesce("last", "last_until").alias("last"))
