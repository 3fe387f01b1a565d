"""Table maintenance jobs: subtotal refresh, validated line ingestion,
typed and clustered writes, deduplication, key generation and defaults."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions import documents as J
from trestle.functions.columns import parse_instant
from trestle.operators import constraints as C
from trestle.operators.dedup import distinct_by_key
from trestle.operators.defaults import apply_defaults as fill_defaults
from trestle.operators.ids import assign_ids as number_rows
from trestle.operators.line_store import add_lines, save_totals, with_totals
from trestle.operators.subtotals import LINE_COLUMNS, refresh_subtotals as refresh
from trestle.session import new_work_dir, run_together
from trestle.sources.catalog import SCHEMAS, TABLES
from trestle.sources.readers import read_table
from trestle.sources.writers import conform, create_if_absent, write_clustered


def refresh_subtotals(spark: SparkSession, tables_dir: str, new_lines: DataFrame | None = None,
                      stored_lines: DataFrame | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Recompute the subtotals of orders touched by a batch of lines and write the orders.

    By default the whole line table is the batch over an empty store.
    """
    orders = read_table(spark, tables_dir, "dine_orders")
    batch = new_lines if new_lines is not None else read_table(spark, tables_dir, "order_items")
    path = out_dir or new_work_dir(spark, "refresh_subtotals")
    refresh(orders, stored_lines, batch).write.mode("errorifexists").parquet(f"{path}/dine_orders")
    return spark.read.parquet(f"{path}/dine_orders")


def ingest_verdicts(lines: DataFrame, orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Line verdicts for ingestion: mandatory columns, non-negative amount,
    existing order and menu item, and first (smallest id) holder of each pair."""
    spec = TABLES["order_items"]
    rules = C.not_null_rules(spec) + C.line_amount_rule()
    return C.with_verdicts(
        lines, spec, rules, keep_first_unique=spec.unique,
        parents={"order_id": orders.select(F.col("id").alias("key")),
                 "menu_item_id": menu.select(F.col("id").alias("key"))},
        check_primary_key=False)


def ingest_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       batch: DataFrame | None = None) -> DataFrame:
    """Append a validated batch of order lines and refresh the orders it touches.

    ``out_dir`` holds the line store (``lines``, in buckets of their orders), the
    latest totals, the quarantine and each run's refreshed orders.  Only the
    buckets of the batch's orders are read.  Lines already in the store are not
    appended again, so re-running a batch changes nothing.
    Returns (id, subtotal_cents) for every order.
    """
    path = out_dir or new_work_dir(spark, "ingest_order_lines")
    run = uuid.uuid4().hex[:12]
    lines = batch if batch is not None else read_table(spark, tables_dir, "order_items")
    orders = read_table(spark, tables_dir, "dine_orders")
    menu = read_table(spark, tables_dir, "menu_items")
    verdicts = _reject_held_pairs(ingest_verdicts(lines, orders, menu), f"{path}/verdicts")
    verdicts.write.mode("errorifexists").parquet(f"{path}/verdicts/run={run}")
    checked = spark.read.parquet(f"{path}/verdicts/run={run}")
    (checked.where("NOT accepted").select(*LINE_COLUMNS, "rules")
     .write.mode("errorifexists").parquet(f"{path}/rejected/run={run}"))
    save_totals(add_lines(spark, f"{path}/lines", checked.where("accepted")), f"{path}/totals")
    with_totals(orders, f"{path}/totals").write.mode("errorifexists").parquet(f"{path}/orders/run={run}")
    return spark.read.parquet(f"{path}/orders/run={run}").select("id", "subtotal_cents")


def _reject_held_pairs(verdicts: DataFrame, seen_path: str) -> DataFrame:
    """Also reject new lines whose (order, menu item) pair an earlier batch brought, accepted or not."""
    verdicts.where("false").write.mode("ignore").parquet(f"{seen_path}/run=initial")
    seen = verdicts.sparkSession.read.schema(verdicts.schema).parquet(seen_path)
    held = (verdicts.join(seen.select("id"), "id", "left_anti")
            .join(seen.select("order_id", "menu_item_id"), ["order_id", "menu_item_id"], "left_semi")
            .select("id", F.lit(True).alias("__held")))
    rules = F.when(F.col("__held"), F.array_sort(F.array_distinct(
        F.array_append("rules", F.lit(C.UNIQUE_COMPOSITE))))).otherwise(F.col("rules"))
    return (verdicts.join(held, "id", "left").withColumn("rules", rules)
            .withColumn("accepted", F.size("rules") == 0).drop("__held"))


def distinct_order_lines(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write order lines with resent copies removed, one row per line id."""
    path = out_dir or new_work_dir(spark, "distinct_order_lines")
    lines = distinct_by_key(read_table(spark, tables_dir, "order_items"))
    lines.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def typed_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Conform reservations to the declared schema and create the table only if absent.

    Values that do not fit a declared type become null; an existing table
    at ``target`` is left untouched and its rows are returned.
    """
    path = target or new_work_dir(spark, "typed_load")
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/reservations.parquet")
    return create_if_absent(conform(raw, SCHEMAS["reservations"]), path)


# Lookup keys each table is laid out by, and the column that tells rows of equal keys apart.
CLUSTER_LAYOUTS = (
    ("order_items", "order_items", ("menu_item_id",), "id"),
    ("reservations", "reservations", ("customer_id", "reserved_at"), "id"),
    ("dine_orders", "dine_orders", ("customer_id", "created_at"), "id"),
    ("sections", "sections", ("term_id", "course_id"), "id"),
    ("enrollments_by_student", "enrollments", ("student_id",), "id"),
    ("enrollments_by_section", "enrollments", ("section_id",), "id"),
    ("properties_by_price", "properties", ("status", "type", "price"), "_id"),
    ("properties_by_city", "properties", ("address.city",), "_id"),
)

# The same for raw documents: collection, text key and time key inside the body.
DOCUMENT_LAYOUTS = (
    ("inquiries", "inquiries", "property_id", "created_at"),
    ("appointments_by_agent", "appointments", "agent_id", "scheduled_at"),
    ("appointments_by_property", "appointments", "property_id", "scheduled_at"),
)


def clustered_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write tables laid out by their lookup keys; returns rows written per table.

    Documents whose body is a JSON object get their keys as columns beside the
    body, null where absent or unreadable.
    """
    path = out_dir or new_work_dir(spark, "clustered_write")
    writes = [(name, read_table(spark, tables_dir, source), keys, last) for name, source, keys, last in CLUSTER_LAYOUTS]
    docs = read_table(spark, tables_dir, "estate_docs")
    for name, collection, key, time in DOCUMENT_LAYOUTS:
        body = F.col("__parsed")
        rows = (docs.where(F.col("collection") == collection).withColumn("__parsed", J.parse("body"))
                .where(J.is_object(body))
                .withColumn(key, J.as_string(J.get(body, key)))
                .withColumn(time, parse_instant(J.as_string(J.get(body, time)))).drop("__parsed"))
        writes.append((name, rows, (key, time), "doc_seq"))
    run_together(*[lambda rows=rows, name=name, keys=keys, last=last: write_clustered(rows, f"{path}/{name}", keys, last)
                   for name, rows, keys, last in writes])
    return C.union_all([spark.read.parquet(f"{path}/{name}").agg(F.lit(name).alias("table"), F.count("*").alias("rows"))
                        for name, *_ in writes])


def assign_customer_ids(spark: SparkSession, batch: DataFrame, start: int = 1,
                        state_dir: str | None = None) -> DataFrame:
    """Number a batch of new customers from ``start`` in (created_at, name, phone) order.

    Saves the new high-water mark ``start + n - 1`` to ``state_dir``.
    """
    path = state_dir or new_work_dir(spark, "assign_ids")
    numbered = number_rows(batch, ["created_at", "name", "phone"], start, f"{path}/work")
    numbered.write.mode("errorifexists").parquet(f"{path}/assigned")
    stored = spark.read.parquet(f"{path}/assigned")
    (stored.agg(F.coalesce(F.max("id"), F.lit(start - 1)).alias("high_water_mark"))
     .write.mode("overwrite").json(f"{path}/high_water_mark"))
    return stored.select("id", "name", "created_at")


def read_high_water_mark(spark: SparkSession, state_dir: str) -> int:
    return spark.read.json(f"{state_dir}/high_water_mark").first()["high_water_mark"]


# Stand-in insert batches omit the columns that have declared defaults.
DEFAULTED_COLUMNS = {
    "reservations": ("status", "created_at"),
    "dine_orders": ("status", "subtotal_cents", "created_at"),
    "sections": ("capacity",),
    "enrollments": ("enrolled_on",),
}


def defaults_report(batches: dict[str, DataFrame], as_of: str | dt.datetime) -> DataFrame:
    """Fill omitted columns of insert batches with defaults; one row per input row.

    Returns table, id and the defaulted columns (null where a table has no
    such column).
    """
    frames = []
    for name, batch in batches.items():
        filled = fill_defaults(batch, TABLES[name], as_of)
        cols = []
        for c, dtype in (("status", "string"), ("subtotal_cents", "bigint"), ("capacity", "int"),
                         ("created_at", "timestamp"), ("enrolled_on", "date")):
            value = F.col(c) if c in filled.columns else F.lit(None)
            cols.append(value.cast(dtype).alias(c))
        frames.append(filled.select(F.lit(name).alias("table"), F.col("id").cast("long"), *cols))
    return C.union_all(frames)


# SQL (DuckDB dialect) stating the same results over the raw tables.
REFRESH_SUBTOTALS_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM order_items),
t AS (SELECT order_id, CAST(coalesce(sum(CAST(qty AS BIGINT) * unit_price_cents), 0) AS BIGINT) AS s
      FROM lines GROUP BY order_id)
SELECT o.id, o.customer_id, o.table_number, o.status,
       CAST(coalesce(t.s, o.subtotal_cents) AS BIGINT) AS subtotal_cents, o.created_at
FROM dine_orders o LEFT JOIN t ON t.order_id = o.id
"""

DISTINCT_ORDER_LINES_SQL = "SELECT DISTINCT ON (id) * FROM order_items"

INGEST_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT ON (id) * FROM order_items),
firsts AS (SELECT order_id, menu_item_id, min(id) AS first_id FROM l
           WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL GROUP BY order_id, menu_item_id),
ok AS (
  SELECT l.* FROM l LEFT JOIN firsts f ON f.order_id = l.order_id AND f.menu_item_id = l.menu_item_id
  WHERE l.id IS NOT NULL AND l.order_id IS NOT NULL AND l.menu_item_id IS NOT NULL AND l.qty IS NOT NULL
    AND l.unit_price_cents IS NOT NULL AND CAST(l.qty AS BIGINT) * l.unit_price_cents >= 0
    AND l.order_id IN (SELECT id FROM dine_orders) AND l.menu_item_id IN (SELECT id FROM menu_items)
    AND l.id <= f.first_id),
t AS (SELECT order_id, CAST(sum(CAST(qty AS BIGINT) * unit_price_cents) AS BIGINT) AS s FROM ok GROUP BY order_id)
SELECT o.id, coalesce(t.s, o.subtotal_cents) AS subtotal_cents FROM dine_orders o LEFT JOIN t ON t.order_id = o.id
"""

TYPED_LOAD_SQL = """
SELECT id, customer_id, reserved_at, party_size, status, created_at FROM reservations
"""

CLUSTERED_WRITE_SQL = """
SELECT 'order_items' AS "table", count(*) AS rows FROM order_items
UNION ALL SELECT 'reservations', count(*) FROM reservations
UNION ALL SELECT 'enrollments_by_student', count(*) FROM enrollments
UNION ALL SELECT 'enrollments_by_section', count(*) FROM enrollments
UNION ALL SELECT 'dine_orders', count(*) FROM dine_orders
UNION ALL SELECT 'sections', count(*) FROM sections
UNION ALL SELECT 'properties_by_price', count(*) FROM properties
UNION ALL SELECT 'properties_by_city', count(*) FROM properties
UNION ALL SELECT t, count(*) FROM (
  SELECT unnest(CASE collection WHEN 'inquiries' THEN ['inquiries']
                WHEN 'appointments' THEN ['appointments_by_agent', 'appointments_by_property'] END) AS t
  FROM estate_docs WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT')
GROUP BY t
"""
