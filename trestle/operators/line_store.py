"""Order lines stored in buckets of their orders, with a total kept for every order.

A batch of lines touches few of all orders.  The store deals lines out by a hash
of their order into a fixed number of buckets.  Reading the lines of a batch's
orders then needs only those orders' buckets, and as they are already dealt out,
no stored line is shuffled to be compared or summed.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.columns import line_amount
from trestle.sources.catalog import SCHEMAS
from trestle.sources.readers import stored_table

#: Buckets of a new store; choose so many that one bucket fits a task.
BUCKETS = 64

#: So many orders are looked up in their buckets alone; with more, all buckets are read.
LOOKED_UP = 1000


def open_lines(spark: SparkSession, path: str, buckets: int = BUCKETS) -> str:
    """The name of the bucketed table at ``path``, known to this session from now on."""
    name = f"order_lines_{sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({SCHEMAS['order_items'].toDDL()}) USING parquet "
              f"CLUSTERED BY (order_id) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def lines_of(spark: SparkSession, table: str, orders: DataFrame) -> DataFrame:
    """The stored lines of the distinct ``order_id`` values in ``orders``."""
    few = [row.order_id for row in orders.limit(LOOKED_UP + 1).collect()]
    stored = spark.table(table)
    return stored.where(F.col("order_id").isin(few)) if len(few) <= LOOKED_UP else stored.join(orders, "order_id", "left_semi")


def add_lines(spark: SparkSession, path: str, lines: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Store the lines that are new and return ``order_id, total_cents`` of all orders in ``lines``.

    Lines are known by order and id, so adding a batch again stores nothing and
    gives the same totals.
    """
    table = open_lines(spark, path, buckets)
    touched = lines.select("order_id").distinct()
    known = lines_of(spark, table, touched).select("order_id", "id")
    fresh = lines.join(known, ["order_id", "id"], "left_anti").select(*SCHEMAS["order_items"].names)
    fresh.repartition(buckets, "order_id").write.insertInto(table)
    return lines_of(spark, table, touched).groupBy("order_id").agg(
        F.coalesce(F.sum(line_amount()), F.lit(0).cast("bigint")).alias("total_cents"))


def save_totals(totals: DataFrame, path: str) -> None:
    """Keep the totals of a batch's orders (``order_id, total_cents``) as the latest ones."""
    earlier = stored_table(totals.sparkSession, path)
    # Taken from the files, as a batch that was rejected whole has a number but no totals.
    files = earlier.inputFiles() if earlier is not None else []
    number = 1 + max((int(file.rsplit("/batch=", 1)[1].split("/")[0]) for file in files), default=0)
    totals.write.mode("errorifexists").parquet(f"{path}/batch={number}")


def with_totals(orders: DataFrame, path: str) -> DataFrame:
    """``orders`` with the latest saved total as ``subtotal_cents``; orders without one stay as stored."""
    saved = stored_table(orders.sparkSession, path)
    if saved is None:
        return orders
    latest = saved.groupBy(F.col("order_id").alias("of_order")).agg(F.max_by("total_cents", "batch").alias("latest"))
    return (orders.join(latest, F.col("id") == F.col("of_order"), "left")
            .withColumn("subtotal_cents", F.coalesce("latest", "subtotal_cents")).select(*orders.columns))
