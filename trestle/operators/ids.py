"""Generated keys that do not depend on how the data is split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the row's position within its
# partition in the low 33 bits.
_ROW_BITS = 33


def assign_ids(batch: DataFrame, order_by: Sequence[str], start: int, work_path: str,
               id_col: str = "id") -> DataFrame:
    """Consecutive ids ``start, start+1, ...`` in the order of ``order_by``.

    No global window: the batch is range-partitioned on the order and
    sorted within partitions, each row records (partition, position) and
    the result is written to ``work_path`` so both passes see the same
    rows.  Then per-partition counts (one row per partition) give each
    partition's offset; the offsets table has one row per shuffle
    partition, so its broadcast is bounded by configuration, not data.
    Equal order keys are tied on the remaining
    columns; rows equal in every column are interchangeable.
    """
    order = list(order_by) + [c for c in batch.columns if c not in order_by]
    placed = (batch.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    placed.write.mode("errorifexists").parquet(f"{work_path}/placed")
    stored = batch.sparkSession.read.parquet(f"{work_path}/placed")
    counts = stored.groupBy("__part").agg(F.count("*").alias("__n"))
    offsets = counts.withColumn(
        "__offset", F.sum("__n").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1))).fillna(0, ["__offset"])
    return (stored.join(F.broadcast(offsets.select("__part", "__offset")), "__part")
            .withColumn(id_col, (F.lit(start) + F.col("__offset") + F.col("__pos")).cast("long"))
            .drop("__part", "__pos", "__offset"))
