"""Order subtotals kept current while order lines arrive as a stream.

Plan: ``dropDuplicates("id")`` (streaming state: every line id seen, kept
in the RocksDB state store and checkpointed) followed by a per-order sum
(streaming state: one running total per order).  In update mode each
micro-batch emits the orders whose totals changed; ``foreachBatch``
writes them, and the touched orders with their new subtotal, to folders
named by the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trestle.functions.columns import line_amount
from trestle.sources.catalog import SCHEMAS


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["order_items"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))


def running_totals(lines: DataFrame) -> DataFrame:
    """Per order, the running sum of distinct lines' amounts (0 when none has an amount)."""
    return (lines.dropDuplicates(["id"]).groupBy("order_id")
            .agg(F.coalesce(F.sum(line_amount()), F.lit(0).cast("long")).alias("total_cents")))


def start_subtotal_stream(spark: SparkSession, source_dir: str, orders: DataFrame, out_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int = 1000,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``orders`` is the starting state of the orders table."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumnRenamed("order_id", "id")
        updates.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")
        stored = batch.sparkSession.read.parquet(f"{out_dir}/updates/batch={batch_id}")
        (orders.join(stored, "id")
         .withColumn("subtotal_cents", F.col("total_cents")).select(*orders.columns)
         .write.mode("overwrite").parquet(f"{out_dir}/orders/batch={batch_id}"))

    # Readers of the updates find an empty table until the first batch is written.
    spark.createDataFrame([], "id bigint, total_cents bigint").write.mode("ignore").parquet(f"{out_dir}/updates/batch=-1")
    writer = (running_totals(line_stream(spark, source_dir, max_files_per_trigger))
              .writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_orders(spark: SparkSession, orders: DataFrame, out_dir: str) -> DataFrame:
    """The orders table with every streamed subtotal applied (latest batch wins)."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    latest = updates.groupBy("id").agg(F.max_by("total_cents", "batch").alias("__total"))
    return (orders.join(latest, "id", "left")
            .withColumn("subtotal_cents", F.coalesce("__total", "subtotal_cents"))
            .select(*orders.columns))
