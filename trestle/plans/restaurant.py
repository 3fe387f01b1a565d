"""Restaurant reports and lookups.

Money is kept in integer cents as 64-bit longs; a line's amount is
``qty * unit_price_cents`` at the price charged on the line.  Resent copies
of a line (same id) count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.columns import (
    as_date, as_wall_clock, collated_equals, enum_label, line_amount, utc_wall_clock,
    wall_clock_literal)
from trestle.operators.dedup import distinct_by_key
from trestle.operators.subtotals import order_sums
from trestle.plans.loading import LOAD_RESTAURANT_TABLES_SQL, load_restaurant_tables
from trestle.session import new_work_dir
from trestle.sources.catalog import MENU_CATEGORIES
from trestle.sources.readers import read_table

LINE_COLUMNS = ["id", "order_id", "menu_item_id", "qty", "unit_price_cents"]


def order_lines(spark: SparkSession, tables_dir: str, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Order lines with resent copies removed (one row per line id)."""
    cols = list(dict.fromkeys(["id", *columns]))
    return distinct_by_key(read_table(spark, tables_dir, "order_items").select(*cols), "id")


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue in cents per menu category, largest first.

    Every order status counts, at the line's own price.  Categories are
    matched to their labels ignoring case and accents; unknown categories and
    lines of unknown items are left out.  Plan: dedup lines by id (hash
    aggregate, partial before the shuffle), join the menu (tiny, so the
    planner broadcasts it by its measured size), then a two-phase sum over
    four groups.
    """
    menu = read_table(spark, tables_dir, "menu_items").select(
        F.col("id").alias("menu_item_id"),
        enum_label("category", MENU_CATEGORIES).alias("category"))
    # Copies of a line are identical, so filtering and joining before the
    # dedup is exact and shrinks what the dedup shuffles to (id, category, amount).
    amounts = (
        read_table(spark, tables_dir, "order_items")
        .select("id", "menu_item_id", line_amount().alias("amount"))
        .where(F.col("amount").isNotNull())
        .join(menu.where(F.col("category").isNotNull()), "menu_item_id")
        .select("id", "category", "amount")
    )
    amounts = distinct_by_key(amounts, "id")
    return (amounts.groupBy("category").agg(F.sum("amount").alias("revenue_cents"))
            .orderBy(F.desc("revenue_cents"), F.asc("category")))


def todays_reservations(spark: SparkSession, tables_dir: str,
                        as_of: str | dt.date = "2025-03-14") -> DataFrame:
    """Every reservation on the calendar day ``as_of`` with the customer's name.

    The day is a half-open wall-clock range on ``reserved_at`` so the filter
    reaches the Parquet scan; every status counts.
    """
    day = as_date(as_of)
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    res = read_table(spark, tables_dir, "reservations").where(
        (F.col("reserved_at") >= wall_clock_literal(start))
        & (F.col("reserved_at") < wall_clock_literal(end))
    ).select("id", "customer_id", "reserved_at", "party_size", "status")
    res = distinct_by_key(res, "id")
    customers = read_table(spark, tables_dir, "customers").select(
        F.col("id").alias("customer_id"), "name")
    return res.join(customers, "customer_id").select(
        "id", "name", "reserved_at", "party_size", "status")


def line_totals(lines: DataFrame) -> DataFrame:
    """Per order: the sum of line amounts over deduplicated lines (null when
    no line has an amount) and the number of lines."""
    return lines.groupBy("order_id").agg(
        F.sum(line_amount()).alias("total_cents"), F.count("*").alias("lines"))


def menu_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, quantity and revenue per menu item, for items with at least one line.

    The line table is skewed (one item carries a large share of the lines);
    the grouped sum pre-aggregates inside every task before the shuffle, so
    the hot item reaches the final step as one partial row per task.
    """
    lines = order_lines(spark, tables_dir, ["menu_item_id", "qty", "unit_price_cents"])
    per_item = lines.groupBy("menu_item_id").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("qty").cast("long")).alias("qty"),
        F.sum(line_amount()).alias("revenue_cents"))
    menu = read_table(spark, tables_dir, "menu_items").select(
        F.col("id").alias("menu_item_id"), "name")
    return per_item.join(menu, "menu_item_id").select(
        "menu_item_id", "name", "lines", "qty", "revenue_cents")


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the sum of its line amounts; 0 for orders without lines."""
    totals = line_totals(order_lines(spark, tables_dir, ["order_id", "qty", "unit_price_cents"]))
    orders = read_table(spark, tables_dir, "dine_orders").select("id")
    return orders.join(totals.withColumnRenamed("order_id", "id"), "id", "left").select(
        "id", F.coalesce("total_cents", F.lit(0).cast("long")).alias("total_cents"))


def subtotal_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stored subtotal differs from the sum of their lines."""
    totals = line_totals(order_lines(spark, tables_dir, ["order_id", "qty", "unit_price_cents"]))
    orders = read_table(spark, tables_dir, "dine_orders").select(
        "id", F.col("subtotal_cents").alias("stored_cents"))
    audited = orders.join(totals.withColumnRenamed("order_id", "id"), "id", "left").select(
        "id", "stored_cents",
        F.coalesce("total_cents", F.lit(0).cast("long")).alias("computed_cents"))
    return audited.where(~F.col("stored_cents").eqNullSafe(F.col("computed_cents")))


def customer_history(spark: SparkSession, tables_dir: str, customer_id: int = 1,
                     start: str | dt.datetime = "2024-01-01 00:00:00",
                     end: str | dt.datetime = "2026-01-01 00:00:00") -> DataFrame:
    """One customer's reservations and orders in ``[start, end)``, oldest first.

    Reservations are placed by their wall-clock ``reserved_at``; orders by
    ``created_at`` read as UTC wall-clock time.  The order filter is applied
    to the instant itself (the same range in UTC) so it reaches the scan.
    """
    lo, hi = as_wall_clock(start), as_wall_clock(end)
    res = read_table(spark, tables_dir, "reservations").where(
        (F.col("customer_id") == customer_id)
        & (F.col("reserved_at") >= wall_clock_literal(lo))
        & (F.col("reserved_at") < wall_clock_literal(hi))
    ).select(F.lit("reservation").alias("kind"), "id", F.col("reserved_at").alias("at"), "status")
    lo_utc = lo.replace(tzinfo=dt.timezone.utc)
    hi_utc = hi.replace(tzinfo=dt.timezone.utc)
    orders = read_table(spark, tables_dir, "dine_orders").where(
        (F.col("customer_id") == customer_id)
        & (F.col("created_at") >= F.lit(lo_utc)) & (F.col("created_at") < F.lit(hi_utc))
    ).select(F.lit("order").alias("kind"), "id", utc_wall_clock("created_at").alias("at"), "status")
    return (distinct_by_key(res.unionByName(orders), ["kind", "id"])
            .orderBy("at", "kind", "id"))


def collated_customer_lookup(spark: SparkSession, tables_dir: str,
                             name: str = "Renee Kalo") -> DataFrame:
    """Customers whose name equals ``name`` ignoring case and accents (spaces count)."""
    customers = read_table(spark, tables_dir, "customers")
    return customers.where(collated_equals("name", name)).select("id", "name", "phone", "email")


def menu_item_lines(spark: SparkSession, tables_dir: str,
                    menu_item_ids: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """All order lines of the given menu items, one row per line id.

    The id list is a pushed ``IN`` filter, so the scan skips row groups whose
    ``menu_item_id`` range misses the list (on a table written by
    ``clustered_write`` that is all but the matching files); the dedup then
    shuffles on the line id, which spreads the popular item evenly.
    """
    ids = [int(i) for i in menu_item_ids]
    lines = read_table(spark, tables_dir, "order_items").where(F.col("menu_item_id").isin(ids))
    return distinct_by_key(lines, "id")


def restaurant_daily_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reservations, guests, orders and revenue of each day, from the rows that pass the restaurant's rules.

    Loads the raw tables into a clean store below ``out_dir``, rejected rows beside
    it, and writes ``orders_refreshed``: the accepted orders with their subtotals
    summed from accepted lines.  Reservations count on their wall-clock date,
    orders and their lines on the order's UTC date.
    """
    path = out_dir or new_work_dir(spark, "restaurant_daily_summary")
    load_restaurant_tables(spark, tables_dir, path)
    orders = spark.read.parquet(f"{path}/dine_orders")
    sums = order_sums(spark.read.parquet(f"{path}/order_items")).withColumnRenamed("order_id", "id")
    (orders.join(sums, "id", "left").withColumn("subtotal_cents", F.coalesce("total_cents", F.lit(0).cast("bigint")))
     .select(*orders.columns).write.mode("errorifexists").parquet(f"{path}/orders_refreshed"))
    none = F.lit(0).cast("bigint")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    booked = spark.read.parquet(f"{path}/reservations").select(
        F.col("reserved_at").cast("date").alias("day"), F.lit(1).alias("reservations"),
        F.col("party_size").alias("guests"), none.alias("orders"), none.alias("revenue_cents"))
    ordered = spark.read.parquet(f"{path}/orders_refreshed").select(
        utc_day.alias("day"), none.alias("reservations"), none.alias("guests"), F.lit(1).alias("orders"),
        F.col("subtotal_cents").alias("revenue_cents"))
    counts = ("reservations", "guests", "orders", "revenue_cents")
    return booked.unionByName(ordered).groupBy("day").agg(*[F.sum(c).alias(c) for c in counts])


def items_ordered_together(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many orders hold both of two menu items, and how far that exceeds chance (``lift``).

    Lines count when their order and item exist; repeated lines add nothing.  An
    order's distinct items are at most the menu, whose size is fixed, so its
    pairs are counted inside its row and summed before they are shuffled.
    """
    path = out_dir or new_work_dir(spark, "items_ordered_together")
    orders = read_table(spark, tables_dir, "dine_orders").select(F.col("id").alias("order_id"))
    menu = read_table(spark, tables_dir, "menu_items").select(F.col("id").alias("menu_item_id"))
    held = (read_table(spark, tables_dir, "order_items").select("order_id", "menu_item_id")
            .join(menu, "menu_item_id", "left_semi")
            .groupBy("order_id").agg(F.array_sort(F.collect_set("menu_item_id")).alias("items"))
            .join(orders, "order_id", "left_semi"))
    # An item paired with itself counts its orders; the pair of nulls counts all orders.
    pairs = (held.select("items", F.posexplode(F.concat(F.array(F.lit(None).cast("bigint")), "items")).alias("at", "item_a"))
             .select("item_a", F.explode(F.when(F.col("at") == 0, F.array(F.lit(None).cast("bigint")))
                                         .otherwise(F.slice("items", F.greatest("at", F.lit(1)), F.size("items"))))
                     .alias("item_b")))
    pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("orders")).write.mode("errorifexists").parquet(path)
    counted = spark.read.parquet(path)
    single = counted.where("item_a = item_b")
    return (counted.where("item_a < item_b")
            .join(single.select("item_a", F.col("orders").alias("a")), "item_a")
            .join(single.select("item_b", F.col("orders").alias("b")), "item_b")
            .join(F.broadcast(counted.where("item_a IS NULL").select(F.col("orders").alias("n"))), how="inner")
            .select("item_a", "item_b", "orders",
                    (F.col("orders").cast("double") * F.col("n") / (F.col("a").cast("double") * F.col("b")))
                    .alias("lift")))


# SQL (DuckDB dialect) stating the same results over the raw tables.
REVENUE_BY_CATEGORY_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM order_items),
menu AS (
  SELECT id, upper(strip_accents(category)) AS category FROM menu_items
  WHERE upper(strip_accents(category)) IN ('APPETIZER', 'MAIN', 'DESSERT', 'DRINK')
)
SELECT m.category, CAST(sum(CAST(l.qty AS BIGINT) * l.unit_price_cents) AS BIGINT) AS revenue_cents
FROM lines l JOIN menu m ON m.id = l.menu_item_id
WHERE l.unit_price_cents IS NOT NULL
GROUP BY m.category
ORDER BY revenue_cents DESC, m.category
"""

MENU_ITEM_SALES_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM order_items)
SELECT l.menu_item_id, m.name, count(*) AS lines, CAST(sum(l.qty) AS BIGINT) AS qty,
       CAST(sum(CAST(l.qty AS BIGINT) * l.unit_price_cents) AS BIGINT) AS revenue_cents
FROM lines l JOIN menu_items m ON m.id = l.menu_item_id
GROUP BY l.menu_item_id, m.name
"""

ORDER_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM order_items),
t AS (SELECT order_id, sum(CAST(qty AS BIGINT) * unit_price_cents) AS s FROM lines GROUP BY order_id)
SELECT o.id, CAST(coalesce(t.s, 0) AS BIGINT) AS total_cents
FROM dine_orders o LEFT JOIN t ON t.order_id = o.id
"""

SUBTOTAL_AUDIT_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM order_items),
t AS (SELECT order_id, sum(CAST(qty AS BIGINT) * unit_price_cents) AS s FROM lines GROUP BY order_id),
a AS (SELECT o.id, o.subtotal_cents AS stored_cents, CAST(coalesce(t.s, 0) AS BIGINT) AS computed_cents
      FROM dine_orders o LEFT JOIN t ON t.order_id = o.id)
SELECT * FROM a WHERE stored_cents IS DISTINCT FROM computed_cents
"""

CUSTOMER_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT 'reservation' AS kind, id, reserved_at AS "at", status FROM reservations
           WHERE customer_id = 1 AND reserved_at >= TIMESTAMP '2024-01-01 00:00:00'
             AND reserved_at < TIMESTAMP '2026-01-01 00:00:00'),
o AS (SELECT DISTINCT 'order' AS kind, id, CAST(timezone('UTC', created_at) AS TIMESTAMP) AS "at", status
      FROM dine_orders WHERE customer_id = 1),
u AS (SELECT * FROM r UNION ALL
      SELECT * FROM o WHERE "at" >= TIMESTAMP '2024-01-01 00:00:00' AND "at" < TIMESTAMP '2026-01-01 00:00:00')
SELECT * FROM u ORDER BY "at", kind, id
"""

MENU_ITEM_LINES_SQL = """
SELECT DISTINCT ON (id) * FROM order_items WHERE menu_item_id IN (1, 2, 3)
"""

# Ignoring case and Latin accents, as the restaurant collation does for these names.
COLLATED_CUSTOMER_LOOKUP_SQL = """
SELECT id, name, phone, email FROM customers
WHERE lower(strip_accents(name)) = lower(strip_accents('Renee Kalo'))
"""

ITEMS_ORDERED_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, menu_item_id AS item FROM order_items
              WHERE order_id IN (SELECT id FROM dine_orders) AND menu_item_id IN (SELECT id FROM menu_items)),
single AS (SELECT item, count(*) AS orders FROM held GROUP BY item),
pairs AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS orders
          FROM held x JOIN held y ON x.order_id = y.order_id AND x.item < y.item GROUP BY x.item, y.item)
SELECT p.item_a, p.item_b, p.orders,
       p.orders * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (a.orders * b.orders) AS lift
FROM pairs p JOIN single a ON a.item = p.item_a JOIN single b ON b.item = p.item_b
"""

RESTAURANT_DAILY_SUMMARY_SQL = LOAD_RESTAURANT_TABLES_SQL[:LOAD_RESTAURANT_TABLES_SQL.rindex(")\nSELECT") + 1] + """
SELECT day, CAST(sum(r) AS BIGINT) AS reservations, CAST(sum(g) AS BIGINT) AS guests,
       CAST(sum(o) AS BIGINT) AS orders, CAST(sum(c) AS BIGINT) AS revenue_cents FROM (
  SELECT CAST(reserved_at AS DATE) AS day, 1 AS r, party_size AS g, 0 AS o, 0 AS c FROM r_ok
  UNION ALL SELECT CAST(created_at AS DATE), 0, 0, 1, 0 FROM o_ok
  UNION ALL SELECT CAST(o.created_at AS DATE), 0, 0, 0, CAST(i.qty AS BIGINT) * i.unit_price_cents
            FROM i_ok i JOIN o_ok o ON o.id = i.order_id)
GROUP BY day
"""
