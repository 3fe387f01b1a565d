"""Number and value of every customer's orders, from a stream of orders and a stream of order lines.

A line may arrive long before its order or after it.  Both streams become rows
of one shape and meet in a running total for each order, which needs neither a
time limit nor stored copies of rows that wait for a partner: the state store
keeps one row for each order and the ids of lines seen.  Lines whose order has not
arrived count in that order's total alone, and for a customer once it does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trestle.functions.columns import line_amount
from trestle.sources.catalog import SCHEMAS
from trestle.streaming.subtotals import line_stream


def totals_by_order(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``order_id, customer_id`` (null until the order arrives) and ``total_cents`` over distinct lines."""
    nobody, nothing = F.lit(None).cast("bigint"), F.lit(0).cast("bigint")
    placed = orders.select(F.col("id").alias("order_id"), "customer_id", nothing.alias("cents"))
    ordered = lines.dropDuplicates(["id"]).select("order_id", nobody.alias("customer_id"),
                                                  F.coalesce(line_amount(), nothing).alias("cents"))
    return placed.unionByName(ordered).groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.sum("cents").alias("total_cents"))


def start_customer_stream(spark: SparkSession, orders_dir: str, lines_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Keep the changed orders of every micro-batch in a folder named by its number, so a replay writes the same."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    # Readers find an empty table until the first batch is written.
    spark.createDataFrame([], "order_id bigint, customer_id bigint, total_cents bigint").write.mode("ignore").parquet(f"{out_dir}/batch=-1")
    orders = (spark.readStream.schema(SCHEMAS["dine_orders"]).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(orders_dir))
    writer = (totals_by_order(orders, line_stream(spark, lines_dir, max_files_per_trigger))
              .writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def customer_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``customer_id, orders, total_cents`` as of the last completed batch."""
    latest = spark.read.parquet(out_dir).groupBy("order_id").agg(F.max_by(F.struct("customer_id", "total_cents"),
                                                                          "batch").alias("now"))
    return (latest.select("now.*").where("customer_id IS NOT NULL").groupBy("customer_id")
            .agg(F.count("*").alias("orders"), F.sum("total_cents").alias("total_cents")))


# SQL (DuckDB dialect) stating the final result over both tables.
CUSTOMER_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM order_items),
sums AS (SELECT order_id, sum(CAST(qty AS BIGINT) * unit_price_cents) AS cents FROM lines GROUP BY order_id)
SELECT customer_id, count(*) AS orders, CAST(coalesce(sum(cents), 0) AS BIGINT) AS total_cents
FROM (SELECT DISTINCT ON (id) * FROM dine_orders) o LEFT JOIN sums s ON s.order_id = o.id GROUP BY customer_id
"""
