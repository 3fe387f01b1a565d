"""Constraint reports over the shipped relational tables.

Each job returns (table, rule, row_key, column) rows: one per violating
distinct row and rule, with ``column`` naming the constrained column (or
columns joined by ','), ``row_key`` the row's id.  Identical repeated rows
count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.operators import constraints as C
from trestle.sources.catalog import RESTAURANT_TABLES, SHIPPED_RELATIONAL, TABLES
from trestle.sources.readers import read_table


def _report(frames: list[DataFrame]) -> DataFrame:
    return C.union_all(frames).distinct().select(*C.VIOLATION_COLUMNS)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in mandatory columns of the ten relational tables."""
    return _report([
        C.row_rule_violations(read_table(spark, tables_dir, t), TABLES[t], C.not_null_rules(TABLES[t]))
        for t in SHIPPED_RELATIONAL])


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by more than one distinct row."""
    return _report([C.primary_key_violations(read_table(spark, tables_dir, t), TABLES[t])
                    for t in SHIPPED_RELATIONAL])


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of single-column unique keys (students.student_no, students.email, terms.name)."""
    frames = []
    for t in ("students", "terms"):
        spec = TABLES[t]
        for key in spec.unique:
            if len(key) == 1:
                frames.append(C.unique_violations(read_table(spark, tables_dir, t), spec, key, C.UNIQUE))
    return _report(frames)


def check_unique_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated multi-column keys of order lines, courses, sections and enrollments."""
    frames = []
    for t in ("order_items", "courses", "sections", "enrollments"):
        spec = TABLES[t]
        for key in spec.unique:
            if len(key) > 1:
                frames.append(C.unique_violations(
                    read_table(spark, tables_dir, t), spec, key, C.UNIQUE_COMPOSITE))
    return _report(frames)


def _parent_keys(spark: SparkSession, tables_dir: str, parent: str) -> DataFrame:
    return read_table(spark, tables_dir, parent).select(F.col("id").alias("key"))


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null references without a parent among the shipped tables."""
    frames = []
    for t in SHIPPED_RELATIONAL:
        spec = TABLES[t]
        for fk in spec.foreign_keys:
            if fk.parent not in SHIPPED_RELATIONAL:
                continue
            frames.append(C.foreign_key_violations(
                read_table(spark, tables_dir, t), spec, fk.column,
                _parent_keys(spark, tables_dir, fk.parent)))
    return _report(frames)


def _row_rule_report(spark: SparkSession, tables_dir: str, tables, rules_of) -> DataFrame:
    frames = []
    for t in tables:
        rules = rules_of(TABLES[t])
        if rules:
            frames.append(C.row_rule_violations(read_table(spark, tables_dir, t), TABLES[t], rules))
    return _report(frames)


def check_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking terms start < end, course credits 1..6 or section capacity > 0."""
    return _row_rule_report(spark, tables_dir, ("terms", "courses", "sections"), C.predicate_rules)


def check_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant labels outside their enum, compared ignoring case and accents."""
    return _row_rule_report(spark, tables_dir, ("menu_items", "reservations", "dine_orders"),
                            C.enum_rules)


def check_max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant strings longer than their declared length in characters."""
    return _row_rule_report(spark, tables_dir, ("customers", "menu_items"), C.max_length_rules)


def check_unsigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant keys below 0 and cents outside 0..4,294,967,295."""
    return _row_rule_report(spark, tables_dir, RESTAURANT_TABLES, C.unsigned_rules)


# SQL (DuckDB dialect) for some of the reports.
CHECK_PREDICATE_SQL = """
SELECT DISTINCT 'terms' AS "table", 'check_predicate' AS rule, CAST(id AS BIGINT) AS row_key,
       'start_date,end_date' AS "column" FROM terms WHERE NOT coalesce(start_date < end_date, true)
UNION ALL
SELECT DISTINCT 'courses', 'check_predicate', id, 'credit_hours' FROM courses
WHERE NOT coalesce(credit_hours BETWEEN 1 AND 6, true)
UNION ALL
SELECT DISTINCT 'sections', 'check_predicate', id, 'capacity' FROM sections
WHERE NOT coalesce(capacity > 0, true)
"""

CHECK_MAX_LENGTH_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'customers' AS "table", 'check_max_length' AS rule, id AS row_key, 'name' AS "column" FROM customers WHERE length(name) > 200
  UNION ALL SELECT 'customers', 'check_max_length', id, 'phone' FROM customers WHERE length(phone) > 20
  UNION ALL SELECT 'customers', 'check_max_length', id, 'email' FROM customers WHERE length(email) > 255
  UNION ALL SELECT 'menu_items', 'check_max_length', id, 'name' FROM menu_items WHERE length(name) > 255)
"""

CHECK_UNIQUE_SQL = """
WITH s AS (SELECT DISTINCT * FROM students), t AS (SELECT DISTINCT * FROM terms)
SELECT DISTINCT * FROM (
  SELECT 'students' AS "table", 'check_unique' AS rule, id AS row_key, 'student_no' AS "column" FROM s
  WHERE student_no IN (SELECT student_no FROM s WHERE student_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'students', 'check_unique', id, 'email' FROM s
  WHERE email IN (SELECT email FROM s WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'terms', 'check_unique', CAST(id AS BIGINT), 'name' FROM t
  WHERE name IN (SELECT name FROM t WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'reservations' AS "table", 'check_foreign_key' AS rule, id AS row_key, 'customer_id' AS "column"
  FROM reservations WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'dine_orders', 'check_foreign_key', id, 'customer_id' FROM dine_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'order_items', 'check_foreign_key', id, 'order_id' FROM order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM dine_orders WHERE id IS NOT NULL)
  UNION ALL SELECT 'order_items', 'check_foreign_key', id, 'menu_item_id' FROM order_items
  WHERE menu_item_id IS NOT NULL AND menu_item_id NOT IN (SELECT id FROM menu_items WHERE id IS NOT NULL)
  UNION ALL SELECT 'sections', 'check_foreign_key', id, 'course_id' FROM sections
  WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM courses WHERE id IS NOT NULL)
  UNION ALL SELECT 'sections', 'check_foreign_key', id, 'term_id' FROM sections
  WHERE term_id IS NOT NULL AND term_id NOT IN (SELECT id FROM terms WHERE id IS NOT NULL)
  UNION ALL SELECT 'enrollments', 'check_foreign_key', id, 'student_id' FROM enrollments
  WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM students WHERE id IS NOT NULL)
  UNION ALL SELECT 'enrollments', 'check_foreign_key', id, 'section_id' FROM enrollments
  WHERE section_id IS NOT NULL AND section_id NOT IN (SELECT id FROM sections WHERE id IS NOT NULL))
"""

CHECK_UNIQUE_COMPOSITE_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM courses),
s AS (SELECT DISTINCT * FROM sections), e AS (SELECT DISTINCT * FROM enrollments)
SELECT DISTINCT * FROM (
  SELECT 'order_items' AS "table", 'check_unique_composite' AS rule, id AS row_key,
         'order_id,menu_item_id' AS "column" FROM oi
  WHERE (order_id, menu_item_id) IN (SELECT (order_id, menu_item_id) FROM oi
        WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'courses', 'check_unique_composite', id, 'department_id,code' FROM c
  WHERE (department_id, code) IN (SELECT (department_id, code) FROM c
        WHERE department_id IS NOT NULL AND code IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'sections', 'check_unique_composite', id, 'course_id,term_id,section_code' FROM s
  WHERE (course_id, term_id, section_code) IN (SELECT (course_id, term_id, section_code) FROM s
        WHERE course_id IS NOT NULL AND term_id IS NOT NULL AND section_code IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'enrollments', 'check_unique_composite', id, 'student_id,section_id' FROM e
  WHERE (student_id, section_id) IN (SELECT (student_id, section_id) FROM e
        WHERE student_id IS NOT NULL AND section_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
"""

CHECK_UNSIGNED_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'customers' AS "table", 'check_unsigned' AS rule, id AS row_key, 'id' AS "column" FROM customers WHERE id < 0
  UNION ALL SELECT 'menu_items', 'check_unsigned', id, 'id' FROM menu_items WHERE id < 0
  UNION ALL SELECT 'menu_items', 'check_unsigned', id, 'price_cents' FROM menu_items
    WHERE price_cents < 0 OR price_cents > 4294967295
  UNION ALL SELECT 'reservations', 'check_unsigned', id, 'id' FROM reservations WHERE id < 0
  UNION ALL SELECT 'reservations', 'check_unsigned', id, 'customer_id' FROM reservations WHERE customer_id < 0
  UNION ALL SELECT 'dine_orders', 'check_unsigned', id, 'id' FROM dine_orders WHERE id < 0
  UNION ALL SELECT 'dine_orders', 'check_unsigned', id, 'customer_id' FROM dine_orders WHERE customer_id < 0
  UNION ALL SELECT 'dine_orders', 'check_unsigned', id, 'subtotal_cents' FROM dine_orders
    WHERE subtotal_cents < 0 OR subtotal_cents > 4294967295
  UNION ALL SELECT 'order_items', 'check_unsigned', id, 'id' FROM order_items WHERE id < 0
  UNION ALL SELECT 'order_items', 'check_unsigned', id, 'order_id' FROM order_items WHERE order_id < 0
  UNION ALL SELECT 'order_items', 'check_unsigned', id, 'menu_item_id' FROM order_items WHERE menu_item_id < 0
  UNION ALL SELECT 'order_items', 'check_unsigned', id, 'unit_price_cents' FROM order_items
    WHERE unit_price_cents < 0 OR unit_price_cents > 4294967295)
"""

CHECK_ENUM_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'menu_items' AS "table", 'check_enum' AS rule, id AS row_key, 'category' AS "column" FROM menu_items
  WHERE category IS NOT NULL
    AND upper(strip_accents(category)) NOT IN ('APPETIZER', 'MAIN', 'DESSERT', 'DRINK')
  UNION ALL SELECT 'reservations', 'check_enum', id, 'status' FROM reservations
  WHERE status IS NOT NULL
    AND upper(strip_accents(status)) NOT IN ('BOOKED', 'SEATED', 'CANCELLED', 'COMPLETED')
  UNION ALL SELECT 'dine_orders', 'check_enum', id, 'status' FROM dine_orders
  WHERE status IS NOT NULL AND upper(strip_accents(status)) NOT IN ('OPEN', 'PAID', 'CANCELLED'))
"""

CHECK_PRIMARY_KEY_SQL = """
WITH rows AS (
  SELECT 'customers' AS t, id, md5(CAST(c AS VARCHAR)) AS h FROM customers c
  UNION ALL SELECT 'menu_items', id, md5(CAST(m AS VARCHAR)) FROM menu_items m
  UNION ALL SELECT 'reservations', id, md5(CAST(r AS VARCHAR)) FROM reservations r
  UNION ALL SELECT 'dine_orders', id, md5(CAST(o AS VARCHAR)) FROM dine_orders o
  UNION ALL SELECT 'order_items', id, md5(CAST(i AS VARCHAR)) FROM order_items i
  UNION ALL SELECT 'students', id, md5(CAST(s AS VARCHAR)) FROM students s
  UNION ALL SELECT 'terms', id, md5(CAST(t2 AS VARCHAR)) FROM terms t2
  UNION ALL SELECT 'courses', id, md5(CAST(c2 AS VARCHAR)) FROM courses c2
  UNION ALL SELECT 'sections', id, md5(CAST(s2 AS VARCHAR)) FROM sections s2
  UNION ALL SELECT 'enrollments', id, md5(CAST(e AS VARCHAR)) FROM enrollments e)
SELECT t AS "table", 'check_primary_key' AS rule, CAST(id AS BIGINT) AS row_key, 'id' AS "column"
FROM rows WHERE id IS NOT NULL GROUP BY t, id HAVING count(DISTINCT h) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'customers' AS "table", 'check_not_null' AS rule, id AS row_key, c AS "column"
  FROM (SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END,
               CASE WHEN phone IS NULL THEN 'phone' END, CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c
        FROM customers)
  UNION ALL SELECT 'menu_items', 'check_not_null', id, c
  FROM (SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END,
               CASE WHEN category IS NULL THEN 'category' END, CASE WHEN price_cents IS NULL THEN 'price_cents' END,
               CASE WHEN available IS NULL THEN 'available' END,
               CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c FROM menu_items)
  UNION ALL SELECT 'reservations', 'check_not_null', id, c
  FROM (SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END,
               CASE WHEN reserved_at IS NULL THEN 'reserved_at' END, CASE WHEN party_size IS NULL THEN 'party_size' END,
               CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c FROM reservations)
  UNION ALL SELECT 'dine_orders', 'check_not_null', id, c
  FROM (SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END,
               CASE WHEN status IS NULL THEN 'status' END, CASE WHEN subtotal_cents IS NULL THEN 'subtotal_cents' END,
               CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c FROM dine_orders)
  UNION ALL SELECT 'order_items', 'check_not_null', id, c
  FROM (SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN order_id IS NULL THEN 'order_id' END,
               CASE WHEN menu_item_id IS NULL THEN 'menu_item_id' END, CASE WHEN qty IS NULL THEN 'qty' END,
               CASE WHEN unit_price_cents IS NULL THEN 'unit_price_cents' END]) AS c FROM order_items)
  UNION ALL SELECT 'students', 'check_not_null', id, c
  FROM (SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN student_no IS NULL THEN 'student_no' END,
               CASE WHEN full_name IS NULL THEN 'full_name' END,
               CASE WHEN enrolled_at IS NULL THEN 'enrolled_at' END]) AS c FROM students)
  UNION ALL SELECT 'terms', 'check_not_null', id, c
  FROM (SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END,
               CASE WHEN start_date IS NULL THEN 'start_date' END,
               CASE WHEN end_date IS NULL THEN 'end_date' END]) AS c FROM terms)
  UNION ALL SELECT 'courses', 'check_not_null', id, c
  FROM (SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN department_id IS NULL THEN 'department_id' END,
               CASE WHEN code IS NULL THEN 'code' END, CASE WHEN title IS NULL THEN 'title' END,
               CASE WHEN credit_hours IS NULL THEN 'credit_hours' END]) AS c FROM courses)
  UNION ALL SELECT 'sections', 'check_not_null', id, c
  FROM (SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN course_id IS NULL THEN 'course_id' END,
               CASE WHEN term_id IS NULL THEN 'term_id' END, CASE WHEN section_code IS NULL THEN 'section_code' END,
               CASE WHEN capacity IS NULL THEN 'capacity' END]) AS c FROM sections)
  UNION ALL SELECT 'enrollments', 'check_not_null', id, c
  FROM (SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN student_id IS NULL THEN 'student_id' END,
               CASE WHEN section_id IS NULL THEN 'section_id' END,
               CASE WHEN enrolled_on IS NULL THEN 'enrolled_on' END]) AS c FROM enrollments))
WHERE "column" IS NOT NULL
"""
