"""Revenue per menu category kept current as order lines stream in.

Resent copies of a line are dropped by streaming deduplication on the line
id (state: every id seen); lines then join the static menu (labels folded
ignoring case and accents) and a streaming sum per category keeps four
running totals.  Each micro-batch writes the changed categories to a
folder named by its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trestle.functions.columns import enum_label, line_amount
from trestle.sources.catalog import MENU_CATEGORIES
from trestle.streaming.subtotals import line_stream


def category_menu(menu_items: DataFrame) -> DataFrame:
    return (menu_items.select(F.col("id").alias("menu_item_id"),
                              enum_label("category", MENU_CATEGORIES).alias("category"))
            .where(F.col("category").isNotNull()))


def start_revenue_stream(spark: SparkSession, source_dir: str, menu_items: DataFrame,
                         out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1000,
                         available_now: bool = True) -> StreamingQuery:
    lines = line_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["id"])
    totals = (lines.join(category_menu(menu_items), "menu_item_id")
              .select("category", line_amount().alias("amount"))
              .where(F.col("amount").isNotNull())
              .groupBy("category").agg(F.sum("amount").alias("revenue_cents")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Revenue per category as of the last completed batch, largest first."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    return (updates.groupBy("category").agg(F.max_by("revenue_cents", "batch").alias("revenue_cents"))
            .orderBy(F.desc("revenue_cents"), "category"))
