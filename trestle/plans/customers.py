"""Jobs about who the restaurant's customers are and what they did before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.columns import collated, wall_clock_literal
from trestle.operators.changes import remap
from trestle.operators.components import connected_components
from trestle.operators.dedup import distinct_by_key
from trestle.operators.running_totals import DAY, totals_before
from trestle.operators.subtotals import order_sums
from trestle.session import new_work_dir, run_together
from trestle.sources.readers import read_table


def same_person(customers: DataFrame, contacts: tuple[str, ...] = ("email", "phone")) -> DataFrame:
    """``id, keep_id`` for every customer who shares a contact with a smaller id, directly or through others.

    Contacts compare ignoring case and accents; empty ones and those of spaces
    alone say nothing.  All holders of a contact are linked to the smallest id
    among them, so a contact that very many share makes as many links, not pairs.
    """
    held = (customers.select("id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.col(c).alias("contact")) for c in contacts])).alias("x"))
        .select("id", "x.kind", collated("x.contact").alias("contact"))
        .where(F.trim("contact") != ""))
    shared = (held.groupBy("kind", "contact").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").drop("last"))
    links = held.join(shared, ["kind", "contact"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    return connected_components(links).where("node > root").select(F.col("node").alias("id"),
                                                                   F.col("root").alias("keep_id"))


def merge_duplicate_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep one record of every person and move the reservations and orders of the others to it.

    Returns ``id, keep_id`` for every customer.  Writes ``customers.parquet``
    (the records kept, as they were), ``reservations.parquet`` and
    ``dine_orders.parquet`` below ``out_dir``, which can itself be merged again.
    References without a customer stay, as do repeated rows.
    """
    path = out_dir or new_work_dir(spark, "merge_duplicate_customers")
    customers = read_table(spark, tables_dir, "customers")
    same_person(customers).write.mode("errorifexists").parquet(f"{path}/merged")
    merged = spark.read.parquet(f"{path}/merged")
    moves = merged.select(F.col("id").alias("old"), F.col("keep_id").alias("new"))

    def write(rows: DataFrame, name: str):
        return lambda: rows.write.mode("errorifexists").parquet(f"{path}/{name}.parquet")

    run_together(write(customers.join(merged, "id", "left_anti").select(*customers.columns), "customers"),
                 *[write(remap(read_table(spark, tables_dir, name), "customer_id", moves), name)
                   for name in ("reservations", "dine_orders")])
    return customers.select("id").distinct().join(merged, "id", "left").select("id",
                                                                               F.coalesce("keep_id", "id").alias("keep_id"))


def guest_briefing(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """What each reservation's customer reserved, ordered and spent in the ``days`` before it.

    Periods are exact multiples of 24 hours, their start included.  Each period is the
    difference of two running totals, so a customer with very many reservations
    costs no more for each of them than others do.
    """
    wall_clock = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', reserved_at)"
    booked = distinct_by_key(read_table(spark, tables_dir, "reservations")
                             .select("id", "customer_id", F.expr(wall_clock).alias("at")))
    sums = order_sums(read_table(spark, tables_dir, "order_items")).withColumnRenamed("order_id", "id")
    orders = distinct_by_key(read_table(spark, tables_dir, "dine_orders")
                             .select("id", "customer_id", F.unix_micros("created_at").alias("at")))
    events = (booked.select("customer_id", "at", F.lit(1).alias("reservations"), F.lit(0).alias("orders"),
                            F.lit(0).cast("bigint").alias("spent_cents"))
              .unionByName(orders.join(sums, "id", "left").select(
                  "customer_id", "at", F.lit(0).alias("reservations"), F.lit(1).alias("orders"),
                  F.col("total_cents").alias("spent_cents"))))
    length = days * DAY
    counted = ("reservations", "orders", "spent_cents")
    ends = booked.select("id", "customer_id", F.explode(F.array(F.lit(0), F.lit(length))).alias("back"),
                         "at").withColumn("at", F.col("at") - F.col("back"))
    totals = totals_before(ends, events, "customer_id", counted)
    end = F.col("back") == 0
    last = F.max(F.when(end & (F.col("last") >= F.col("at") - length), F.col("last")))
    return totals.groupBy("id", "customer_id").agg(
        *[F.sum(F.when(end, F.col(c)).otherwise(-F.col(c))).alias(c) for c in counted],
        F.timestamp_add("MICROSECOND", last, wall_clock_literal(dt.datetime(1970, 1, 1))).alias("last_at"))


# SQL (DuckDB dialect) stating the same results over the raw tables.
MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH RECURSIVE held AS (
  SELECT id, 'email' AS kind, lower(strip_accents(email)) AS contact FROM customers WHERE trim(email) <> ''
  UNION SELECT id, 'phone', lower(strip_accents(phone)) FROM customers WHERE trim(phone) <> ''
), linked AS (
  SELECT DISTINCT a.id, b.id AS other FROM held a JOIN held b USING (kind, contact)
), reached AS (
  SELECT id, id AS other FROM customers
  UNION SELECT r.id, l.other FROM reached r JOIN linked l ON l.id = r.other
)
SELECT id, min(other) AS keep_id FROM reached GROUP BY id
"""

GUEST_BRIEFING_SQL = """
WITH r AS (SELECT DISTINCT ON (id) id, customer_id, reserved_at FROM reservations),
lines AS (SELECT DISTINCT ON (id) * FROM order_items),
spent AS (SELECT order_id, sum(CAST(qty AS BIGINT) * unit_price_cents) AS cents FROM lines GROUP BY order_id),
events AS (
  SELECT customer_id, reserved_at AS at, 1 AS r, 0 AS o, 0 AS cents FROM r
  UNION ALL SELECT customer_id, created_at AT TIME ZONE 'UTC', 0, 1, coalesce(cents, 0)
  FROM (SELECT DISTINCT ON (id) * FROM dine_orders) o LEFT JOIN spent s ON s.order_id = o.id)
SELECT r.id, r.customer_id, CAST(coalesce(sum(e.r), 0) AS BIGINT) AS reservations, CAST(coalesce(sum(e.o), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(e.cents), 0) AS BIGINT) AS spent_cents, max(e.at) AS last_at
FROM r LEFT JOIN events e ON e.customer_id = r.customer_id AND e.at < r.reserved_at AND e.at >= r.reserved_at - INTERVAL 2160 HOUR
GROUP BY r.id, r.customer_id
"""
