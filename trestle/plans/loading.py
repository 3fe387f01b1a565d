"""Validated loads of the relational tables, with quarantines.

A load evaluates every declared rule over the incoming rows, writes the
accepted rows as the table and the rejected rows (with the names of the
rules they break) as a quarantine.  Parents load before children, and a
child is checked against the parent rows that were accepted, so a child of
a rejected parent is rejected too.  Each accepted table is written before
its children are checked, which also cuts the lineage between steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.columns import enum_label
from trestle.operators import constraints as C
from trestle.session import new_work_dir, run_together
from trestle.sources.catalog import TABLES
from trestle.sources.readers import read_table


def line_verdicts(lines: DataFrame, order_keys: DataFrame, menu_keys: DataFrame) -> DataFrame:
    """Verdicts for order lines: not null, unsigned, parents, non-negative amount,
    and one line per (order, menu item) -- the smallest id keeps the pair."""
    spec = TABLES["order_items"]
    rules = C.not_null_rules(spec) + C.unsigned_rules(spec) + C.line_amount_rule()
    return C.with_verdicts(lines, spec, rules, keep_first_unique=spec.unique,
                           parents={"order_id": order_keys, "menu_item_id": menu_keys},
                           check_primary_key=False)


def quarantine_order_lines(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Split order lines into accepted and rejected, naming every broken rule.

    Writes ``accepted`` (the lines) and ``rejected`` (the lines with their
    rules) below ``out_dir``; returns one row per distinct line id.
    """
    lines = read_table(spark, tables_dir, "order_items")
    orders = read_table(spark, tables_dir, "dine_orders").select(F.col("id").alias("key"))
    menu = read_table(spark, tables_dir, "menu_items").select(F.col("id").alias("key"))
    verdicts = line_verdicts(lines, orders, menu)
    path = out_dir or new_work_dir(spark, "quarantine_order_lines")
    verdicts.write.mode("errorifexists").parquet(f"{path}/verdicts")
    stored = spark.read.parquet(f"{path}/verdicts")
    stored.where("accepted").drop("accepted", "rules").write.parquet(f"{path}/accepted")
    stored.where("NOT accepted").drop("accepted").write.parquet(f"{path}/rejected")
    return stored.select("id", "accepted", "rules")


def _normalize_restaurant(df: DataFrame, name: str) -> DataFrame:
    """Apply declared defaults for null enum values and store the upper-case label."""
    spec = TABLES[name]
    for c in spec.cols:
        if c.labels is None:
            continue
        label = enum_label(c.name, c.labels)
        if c.default is not None:
            value = F.when(F.col(c.name).isNull(), F.lit(c.default)).otherwise(label)
        else:
            value = label
        df = df.withColumn(c.name, F.when(label.isNull() & F.col(c.name).isNotNull(),
                                          F.col(c.name)).otherwise(value))
    return df


def _new_run(path: str) -> str:
    """Where one load into ``path`` keeps its judged rows."""
    return f"{path}/load-{uuid.uuid4().hex[:12]}"


def _load_table(spark: SparkSession, rows: DataFrame, name: str, path: str, run: str,
                rules, keep_first=(), parents=None, schemas: dict | None = None) -> DataFrame:
    """Judge all rows, then write the accepted ones as a table with its declared columns.

    Judged rows are written once, to ``{run}/{name}`` by ``outcome``: those under
    ``outcome=rejected`` are the quarantine, each with the rules it breaks, which
    ``{run}/rejected_rules/{name}`` lists as (table, rule, row_key).  The table
    ``{path}/{name}`` is created if absent; one that exists is left as it is.
    Returns the accepted keys.
    """
    spec = TABLES[name]
    verdicts = C.with_verdicts(rows, spec, rules, keep_first_unique=keep_first, parents=parents)
    marked = (verdicts.withColumn("outcome", F.when(F.col("accepted"), "accepted")
                                  .otherwise("rejected")).drop("accepted"))
    marked.write.mode("errorifexists").partitionBy("outcome").parquet(f"{run}/{name}")
    if schemas is not None:
        schemas[name] = marked.schema
    stored = _read_outcomes(spark, f"{run}/{name}", marked.schema)
    (stored.where(F.col("outcome") == "rejected")
     .select(F.lit(name).alias("table"), F.explode("rules").alias("rule"),
             F.col(spec.primary_key).cast("long").alias("row_key"))
     .write.mode("errorifexists").parquet(f"{run}/rejected_rules/{name}"))
    accepted = stored.where(F.col("outcome") == "accepted")
    accepted.select(*spec.schema.names).write.mode("ignore").parquet(f"{path}/{name}")
    return accepted.select(F.col(spec.primary_key).alias("key"))


def _read_outcomes(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table written partitioned by outcome, read with its known schema
    (an outcome with no rows has no folder)."""
    return spark.read.schema(schema).parquet(path)


def _summary(spark: SparkSession, path: str, schemas: dict) -> DataFrame:
    frames = []
    for name, schema in sorted(schemas.items()):
        stored = _read_outcomes(spark, f"{path}/{name}", schema)
        frames.append(stored.agg(
            F.lit(name).alias("table"),
            F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted"),
            F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected")))
    return C.union_all(frames)


def load_restaurant_tables(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Load customers, menu items, reservations, orders and order lines.

    Rules: mandatory columns, primary keys, lengths, labels (ignoring case
    and accents), unsigned ranges, parents, non-negative line amounts and one
    line per (order, menu item) where the smallest id keeps the pair.  Null
    statuses take their declared default and labels are stored upper-case.
    Returns accepted and rejected distinct-row counts per table.
    """
    path = out_dir or new_work_dir(spark, "load_restaurant_tables")

    def row_rules(name):
        spec = TABLES[name]
        return (C.not_null_rules(spec) + C.unsigned_rules(spec) + C.max_length_rules(spec)
                + C.enum_rules(spec))

    def rows(name):
        return _normalize_restaurant(read_table(spark, tables_dir, name), name)

    run, schemas = _new_run(path), {}

    def load(name, extra_rules=(), keep_first=(), parents=None):
        return lambda: _load_table(spark, rows(name), name, path, run, row_rules(name) + list(extra_rules),
                                   keep_first=keep_first, parents=parents, schemas=schemas)

    # Parents first; tables at the same level load side by side.
    customers, menu = run_together(load("customers"), load("menu_items"))
    _, orders = run_together(load("reservations", parents={"customer_id": customers}),
                             load("dine_orders", parents={"customer_id": customers}))
    load("order_items", C.line_amount_rule(), keep_first=TABLES["order_items"].unique,
         parents={"order_id": orders, "menu_item_id": menu})()
    return _summary(spark, run, schemas)


def load_student_portal_tables(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Load terms, courses, students, sections and enrollments, parents first.

    Rules: mandatory columns, primary keys, unique values and pairs (the
    smallest id keeps a repeated value), row predicates and parents among
    the shipped tables.  Returns accepted and rejected counts per table.
    """
    path = out_dir or new_work_dir(spark, "load_student_portal_tables")

    run, schemas = _new_run(path), {}

    def load(name, parents=None):
        spec = TABLES[name]
        rules = C.not_null_rules(spec) + C.predicate_rules(spec)
        return _load_table(spark, read_table(spark, tables_dir, name), name, path, run, rules,
                           keep_first=spec.unique, parents=parents, schemas=schemas)

    terms, courses, students = run_together(
        lambda: load("terms"), lambda: load("courses"), lambda: load("students"))
    sections = load("sections", {"course_id": courses, "term_id": terms})
    load("enrollments", {"student_id": students, "section_id": sections})
    return _summary(spark, run, schemas)


# SQL (DuckDB dialect) stating the quarantine verdicts over the raw tables.
QUARANTINE_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT ON (id) * FROM order_items),
firsts AS (SELECT order_id, menu_item_id, min(id) AS first_id FROM l
           WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL GROUP BY order_id, menu_item_id),
r AS (
  SELECT l.id, list_sort(list_distinct(list_filter([
    CASE WHEN l.id IS NULL OR l.order_id IS NULL OR l.menu_item_id IS NULL OR l.qty IS NULL
              OR l.unit_price_cents IS NULL THEN 'check_not_null' END,
    CASE WHEN l.id < 0 OR l.order_id < 0 OR l.menu_item_id < 0 OR l.unit_price_cents < 0
              OR l.unit_price_cents > 4294967295 THEN 'check_unsigned' END,
    CASE WHEN (l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT id FROM dine_orders WHERE id IS NOT NULL))
              OR (l.menu_item_id IS NOT NULL
                  AND l.menu_item_id NOT IN (SELECT id FROM menu_items WHERE id IS NOT NULL))
         THEN 'check_foreign_key' END,
    CASE WHEN CAST(l.qty AS BIGINT) * l.unit_price_cents < 0 THEN 'check_line_amount' END,
    CASE WHEN l.id > f.first_id THEN 'check_unique_composite' END], lambda x: x IS NOT NULL))) AS rules
  FROM l LEFT JOIN firsts f ON f.order_id = l.order_id AND f.menu_item_id = l.menu_item_id)
SELECT id, len(rules) = 0 AS accepted, rules FROM r
"""

# SQL (DuckDB dialect) stating the restaurant load's counts over the raw tables.
LOAD_RESTAURANT_TABLES_SQL = """
WITH
c AS (SELECT DISTINCT * FROM customers),
c_ok AS (SELECT * FROM c WHERE id IS NOT NULL AND name IS NOT NULL AND phone IS NOT NULL
           AND created_at IS NOT NULL AND id >= 0 AND length(name) <= 200 AND length(phone) <= 20
           AND coalesce(length(email) <= 255, true)
           AND id NOT IN (SELECT id FROM c WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
m0 AS (SELECT id, name,
              CASE WHEN upper(strip_accents(category)) IN ('APPETIZER', 'MAIN', 'DESSERT', 'DRINK')
                   THEN upper(strip_accents(category)) ELSE category END AS category,
              price_cents, available, created_at FROM menu_items),
m AS (SELECT DISTINCT * FROM m0),
m_ok AS (SELECT * FROM m WHERE id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL
           AND price_cents IS NOT NULL AND available IS NOT NULL AND created_at IS NOT NULL
           AND id >= 0 AND price_cents BETWEEN 0 AND 4294967295 AND length(name) <= 255
           AND category IN ('APPETIZER', 'MAIN', 'DESSERT', 'DRINK')
           AND id NOT IN (SELECT id FROM m WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
r0 AS (SELECT id, customer_id, reserved_at, party_size,
              CASE WHEN status IS NULL THEN 'BOOKED'
                   WHEN upper(strip_accents(status)) IN ('BOOKED', 'SEATED', 'CANCELLED', 'COMPLETED')
                   THEN upper(strip_accents(status)) ELSE status END AS status, created_at
       FROM reservations),
r AS (SELECT DISTINCT * FROM r0),
r_ok AS (SELECT * FROM r WHERE id IS NOT NULL AND customer_id IS NOT NULL AND reserved_at IS NOT NULL
           AND party_size IS NOT NULL AND created_at IS NOT NULL AND id >= 0 AND customer_id >= 0
           AND status IN ('BOOKED', 'SEATED', 'CANCELLED', 'COMPLETED')
           AND customer_id IN (SELECT id FROM c_ok)
           AND id NOT IN (SELECT id FROM r WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
o0 AS (SELECT id, customer_id, table_number,
              CASE WHEN status IS NULL THEN 'OPEN'
                   WHEN upper(strip_accents(status)) IN ('OPEN', 'PAID', 'CANCELLED')
                   THEN upper(strip_accents(status)) ELSE status END AS status,
              subtotal_cents, created_at FROM dine_orders),
o AS (SELECT DISTINCT * FROM o0),
o_ok AS (SELECT * FROM o WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL
           AND subtotal_cents IS NOT NULL AND created_at IS NOT NULL AND id >= 0 AND customer_id >= 0
           AND subtotal_cents BETWEEN 0 AND 4294967295 AND status IN ('OPEN', 'PAID', 'CANCELLED')
           AND customer_id IN (SELECT id FROM c_ok)
           AND id NOT IN (SELECT id FROM o WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
i AS (SELECT DISTINCT * FROM order_items),
firsts AS (SELECT order_id, menu_item_id, min(id) AS first_id FROM i
           WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL GROUP BY order_id, menu_item_id),
i_ok AS (SELECT i.* FROM i LEFT JOIN firsts f ON f.order_id = i.order_id AND f.menu_item_id = i.menu_item_id
         WHERE i.id IS NOT NULL AND i.order_id IS NOT NULL AND i.menu_item_id IS NOT NULL
           AND i.qty IS NOT NULL AND i.unit_price_cents IS NOT NULL AND i.id >= 0 AND i.order_id >= 0
           AND i.menu_item_id >= 0 AND i.unit_price_cents BETWEEN 0 AND 4294967295
           AND CAST(i.qty AS BIGINT) * i.unit_price_cents >= 0 AND i.id <= f.first_id
           AND i.order_id IN (SELECT id FROM o_ok) AND i.menu_item_id IN (SELECT id FROM m_ok)
           AND i.id NOT IN (SELECT id FROM i WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
SELECT 'customers' AS "table", (SELECT count(*) FROM c_ok) AS accepted,
       (SELECT count(*) FROM c) - (SELECT count(*) FROM c_ok) AS rejected
UNION ALL SELECT 'menu_items', (SELECT count(*) FROM m_ok), (SELECT count(*) FROM m) - (SELECT count(*) FROM m_ok)
UNION ALL SELECT 'reservations', (SELECT count(*) FROM r_ok), (SELECT count(*) FROM r) - (SELECT count(*) FROM r_ok)
UNION ALL SELECT 'dine_orders', (SELECT count(*) FROM o_ok), (SELECT count(*) FROM o) - (SELECT count(*) FROM o_ok)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM i_ok), (SELECT count(*) FROM i) - (SELECT count(*) FROM i_ok)
"""

# SQL (DuckDB dialect) stating the student-portal load's counts over the raw tables.
LOAD_STUDENT_PORTAL_TABLES_SQL = """
WITH
t AS (SELECT DISTINCT * FROM terms),
t_first AS (SELECT name, min(id) AS first_id FROM t WHERE name IS NOT NULL GROUP BY name),
t_ok AS (SELECT t.* FROM t LEFT JOIN t_first f USING (name)
         WHERE t.id IS NOT NULL AND t.name IS NOT NULL AND t.start_date IS NOT NULL
           AND t.end_date IS NOT NULL AND coalesce(t.start_date < t.end_date, true)
           AND t.id <= f.first_id
           AND t.id NOT IN (SELECT id FROM t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
c AS (SELECT DISTINCT * FROM courses),
c_first AS (SELECT department_id, code, min(id) AS first_id FROM c
            WHERE department_id IS NOT NULL AND code IS NOT NULL GROUP BY department_id, code),
c_ok AS (SELECT c.* FROM c LEFT JOIN c_first f ON f.department_id = c.department_id AND f.code = c.code
         WHERE c.id IS NOT NULL AND c.department_id IS NOT NULL AND c.code IS NOT NULL
           AND c.title IS NOT NULL AND c.credit_hours IS NOT NULL
           AND coalesce(c.credit_hours BETWEEN 1 AND 6, true) AND c.id <= f.first_id
           AND c.id NOT IN (SELECT id FROM c WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
s AS (SELECT DISTINCT * FROM students),
s_no AS (SELECT student_no, min(id) AS first_id FROM s WHERE student_no IS NOT NULL GROUP BY student_no),
s_em AS (SELECT email, min(id) AS first_id FROM s WHERE email IS NOT NULL GROUP BY email),
s_ok AS (SELECT s.* FROM s LEFT JOIN s_no n USING (student_no) LEFT JOIN s_em e USING (email)
         WHERE s.id IS NOT NULL AND s.student_no IS NOT NULL AND s.full_name IS NOT NULL
           AND s.enrolled_at IS NOT NULL AND s.id <= n.first_id AND (s.email IS NULL OR s.id <= e.first_id)
           AND s.id NOT IN (SELECT id FROM s WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
se AS (SELECT DISTINCT * FROM sections),
se_first AS (SELECT course_id, term_id, section_code, min(id) AS first_id FROM se
             WHERE course_id IS NOT NULL AND term_id IS NOT NULL AND section_code IS NOT NULL
             GROUP BY course_id, term_id, section_code),
se_ok AS (SELECT se.* FROM se LEFT JOIN se_first f ON f.course_id = se.course_id
            AND f.term_id = se.term_id AND f.section_code = se.section_code
          WHERE se.id IS NOT NULL AND se.course_id IS NOT NULL AND se.term_id IS NOT NULL
            AND se.section_code IS NOT NULL AND se.capacity IS NOT NULL
            AND coalesce(se.capacity > 0, true) AND se.id <= f.first_id
            AND se.course_id IN (SELECT id FROM c_ok) AND se.term_id IN (SELECT id FROM t_ok)
            AND se.id NOT IN (SELECT id FROM se WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
e AS (SELECT DISTINCT * FROM enrollments),
e_first AS (SELECT student_id, section_id, min(id) AS first_id FROM e
            WHERE student_id IS NOT NULL AND section_id IS NOT NULL GROUP BY student_id, section_id),
e_ok AS (SELECT e.* FROM e LEFT JOIN e_first f ON f.student_id = e.student_id AND f.section_id = e.section_id
         WHERE e.id IS NOT NULL AND e.student_id IS NOT NULL AND e.section_id IS NOT NULL
           AND e.enrolled_on IS NOT NULL AND e.id <= f.first_id
           AND e.student_id IN (SELECT id FROM s_ok) AND e.section_id IN (SELECT id FROM se_ok)
           AND e.id NOT IN (SELECT id FROM e WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
SELECT 'terms' AS "table", (SELECT count(*) FROM t_ok) AS accepted,
       (SELECT count(*) FROM t) - (SELECT count(*) FROM t_ok) AS rejected
UNION ALL SELECT 'courses', (SELECT count(*) FROM c_ok), (SELECT count(*) FROM c) - (SELECT count(*) FROM c_ok)
UNION ALL SELECT 'students', (SELECT count(*) FROM s_ok), (SELECT count(*) FROM s) - (SELECT count(*) FROM s_ok)
UNION ALL SELECT 'sections', (SELECT count(*) FROM se_ok), (SELECT count(*) FROM se) - (SELECT count(*) FROM se_ok)
UNION ALL SELECT 'enrollments', (SELECT count(*) FROM e_ok), (SELECT count(*) FROM e) - (SELECT count(*) FROM e_ok)
"""
