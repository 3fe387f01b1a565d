"""Keeping stored order subtotals equal to the sum of their lines.

The restaurant schema recomputes an order's subtotal from all of its lines
whenever a line is inserted.  Here that runs once per batch: the orders a
batch touches are found with a distinct on the batch's order ids, only
their lines are summed (a semi-join restricts the stored lines before the
aggregate; the batch's own lines all belong to touched orders), and the result
is joined back to the orders table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.functions.columns import line_amount
from trestle.operators.dedup import distinct_by_key

LINE_COLUMNS = ["id", "order_id", "menu_item_id", "qty", "unit_price_cents"]


def order_sums(lines: DataFrame) -> DataFrame:
    """(order_id, total_cents): sum of amounts over distinct line ids, 0 when none count."""
    return distinct_by_key(lines).groupBy("order_id").agg(
        F.coalesce(F.sum(line_amount()), F.lit(0).cast("long")).alias("total_cents"))


def refresh_subtotals(orders: DataFrame, stored_lines: DataFrame | None,
                      new_lines: DataFrame) -> DataFrame:
    """Orders with ``subtotal_cents`` recomputed for the orders ``new_lines`` touch.

    Untouched orders keep their stored value, stale or not; lines of unknown
    orders change nothing; replaying a batch gives the same result because
    each line id counts once.
    """
    batch = new_lines.select(*LINE_COLUMNS)
    lines = batch.where(F.col("order_id").isNotNull())
    if stored_lines is not None:
        touched = distinct_by_key(lines.select("order_id"), "order_id")
        lines = stored_lines.select(*LINE_COLUMNS).join(touched, "order_id", "left_semi").unionByName(lines)
    sums = order_sums(lines).withColumnRenamed("order_id", "id")
    return (orders.join(sums, "id", "left")
            .withColumn("subtotal_cents", F.when(F.col("total_cents").isNotNull(),
                                                 F.col("total_cents"))
                        .otherwise(F.col("subtotal_cents")))
            .select(*orders.columns))
