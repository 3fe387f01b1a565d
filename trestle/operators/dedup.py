"""Removing resent copies and merging record versions.

Resent copies share their key and are identical, so keeping any one row per
key is exact.  Rows are dealt out by their key before they are compared: keys
hardly repeat, so a hash table of all keys in an input file would fill a task's
memory and save no shuffling.  A popular foreign key (say, one menu item that
appears on a tenth of all lines) causes no skew here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over all of the session's shuffle partitions.

    Adaptive execution doesn't merge these, so a task holds few rows in memory
    where several hash tables or sorts of them follow.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_by_key(df: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
    """One row per key value; for tables whose equal-key rows are copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return deal_out(df, *keys).dropDuplicates(keys)


def version_order(updated_at: str = "updated_at", created_at: str = "created_at",
                  price: str = "price", extra: Sequence[str] = ()) -> Column:
    """Sort key of listing versions: latest ``updated_at`` wins (null is oldest),
    then the larger ``created_at``, then the larger ``price``."""
    parts = [F.col(updated_at).isNotNull(), F.col(updated_at), F.col(created_at), F.col(price)]
    parts += [F.col(c) for c in extra]
    return F.struct(*parts)


def latest_versions(df: DataFrame, key: str = "_id", columns: Sequence[str] | None = None,
                    order: Column | None = None) -> DataFrame:
    """The current version of every record, an upsert by ``key``.

    A grouped ``max_by`` keeps exactly one row per key, independent of input
    order and partitioning; the partial aggregate before the shuffle means
    each key crosses the network at most once per input partition.  Only the
    requested ``columns`` are carried, so the Parquet scan stays pruned.
    """
    if columns is None:
        columns = [c for c in df.columns if c != key]
    columns = [c for c in columns if c != key]
    order = order if order is not None else version_order(
        extra=[c for c in ("title", "status", "type") if c in df.columns])
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("__v")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"__v.{c}").alias(c) for c in columns])
