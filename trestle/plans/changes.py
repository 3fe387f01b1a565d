"""Deletes and key changes along the declared foreign keys.

Each job checks every restricting edge first and changes nothing when a
row still refers to a key being removed (all or nothing).  Changed tables
are written below ``out_dir`` (a fresh folder in the shared area by
default); input tables are never overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.operators.changes import (
    key_frame, mapping_frame, referencing_rows, remap, set_null_where, without_keys)
from trestle.session import new_work_dir
from trestle.sources.readers import read_table


def _persist(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def delete_restrict_customers(spark: SparkSession, tables_dir: str,
                              customer_ids: Iterable[int] | DataFrame = (1,),
                              out_dir: str | None = None) -> DataFrame:
    """Delete customers only if no reservation or order refers to them.

    Returns the blocking child rows (customer_id, child_table, child_id).
    With no blocker the customers table is written without the listed
    customers; with any blocker nothing is written.
    """
    path = out_dir or new_work_dir(spark, "delete_restrict_customers")
    keys = key_frame(spark, customer_ids)
    blockers = None
    for child in ("reservations", "dine_orders"):
        rows = referencing_rows(read_table(spark, tables_dir, child), "customer_id", keys).select(
            "customer_id", F.lit(child).alias("child_table"), F.col("id").alias("child_id"))
        blockers = rows if blockers is None else blockers.unionByName(rows)
    blockers = _persist(blockers.distinct(), f"{path}/blockers")
    if blockers.isEmpty():
        customers = read_table(spark, tables_dir, "customers")
        without_keys(customers, "id", keys).write.mode("errorifexists").parquet(f"{path}/customers")
    return blockers


def _cascade(spark: SparkSession, tables_dir: str, parent: str, child: str, fk: str,
             ids, path: str) -> DataFrame:
    keys = key_frame(spark, ids)
    parents = read_table(spark, tables_dir, parent)
    children = read_table(spark, tables_dir, child)
    removed = (referencing_rows(parents, "id", keys).select(F.lit(parent).alias("table"), "id")
               .unionByName(referencing_rows(children, fk, keys)
                            .select(F.lit(child).alias("table"), "id"))
               .distinct())
    without_keys(parents, "id", keys).write.mode("errorifexists").parquet(f"{path}/{parent}")
    without_keys(children, fk, keys).write.mode("errorifexists").parquet(f"{path}/{child}")
    return _persist(removed, f"{path}/removed")


def delete_cascade_orders(spark: SparkSession, tables_dir: str,
                          order_ids: Iterable[int] | DataFrame = (1, 2, 3),
                          out_dir: str | None = None) -> DataFrame:
    """Delete orders with all their lines; returns the removed (table, id) rows."""
    path = out_dir or new_work_dir(spark, "delete_cascade_orders")
    return _cascade(spark, tables_dir, "dine_orders", "order_items", "order_id", order_ids, path)


def delete_cascade_students(spark: SparkSession, tables_dir: str,
                            student_ids: Iterable[int] | DataFrame = (1, 2, 3),
                            out_dir: str | None = None) -> DataFrame:
    """Delete students with all their enrollments; returns the removed rows."""
    path = out_dir or new_work_dir(spark, "delete_cascade_students")
    return _cascade(spark, tables_dir, "students", "enrollments", "student_id", student_ids, path)


def delete_set_null_instructors(spark: SparkSession, tables_dir: str,
                                instructor_ids: Iterable[int] | DataFrame = (1, 2),
                                out_dir: str | None = None) -> DataFrame:
    """Remove instructors: their sections keep existing with no instructor."""
    path = out_dir or new_work_dir(spark, "delete_set_null_instructors")
    sections = read_table(spark, tables_dir, "sections")
    changed = set_null_where(sections, "instructor_id", key_frame(spark, instructor_ids))
    return _persist(changed, f"{path}/sections")


def delete_departments(spark: SparkSession, tables_dir: str,
                       department_ids: Iterable[int] | DataFrame = (1,),
                       out_dir: str | None = None) -> DataFrame:
    """Delete departments unless courses refer to them (restrict wins over set null).

    Returns the blocking (department_id, course_id) rows.  With none, the
    departments would be removed and instructors' references cleared; no
    departments or instructors table is stored, so nothing else is written.
    """
    path = out_dir or new_work_dir(spark, "delete_departments")
    keys = key_frame(spark, department_ids, "int")
    courses = read_table(spark, tables_dir, "courses")
    blockers = referencing_rows(courses, "department_id", keys).select(
        "department_id", F.col("id").alias("course_id")).distinct()
    return _persist(blockers, f"{path}/blockers")


# Example key change: customer 1 moves to a new, unused id.
DEFAULT_KEY_CHANGE = {1: 9000000000001}


def update_cascade_customer_keys(spark: SparkSession, tables_dir: str,
                                 mapping: Mapping[int, int] | DataFrame | None = None,
                                 out_dir: str | None = None) -> DataFrame:
    """Change customer ids and carry them to reservations and orders.

    The new customer table is checked for repeated ids first; if the change
    would repeat one, nothing is written and no rows are returned.  Returns
    (table, id, customer_id) for every changed row.
    """
    path = out_dir or new_work_dir(spark, "update_cascade_customer_keys")
    m = mapping_frame(spark, mapping if mapping is not None else DEFAULT_KEY_CHANGE)
    stored = read_table(spark, tables_dir, "customers")
    customers = remap(stored, "id", m)
    clash = (remap(stored.select("id", F.col("id").alias("was")), "id", m)
             .groupBy("id").agg(F.count_distinct("was").alias("n")).where("n > 1"))
    empty = spark.createDataFrame([], "table string, id bigint, customer_id bigint")
    if not clash.isEmpty():
        return empty
    old = m.select(F.col("old").alias("key"))
    customers.write.mode("errorifexists").parquet(f"{path}/customers")
    changed = remap(referencing_rows(stored, "id", old), "id", m).select(
        F.lit("customers").alias("table"), "id", F.col("id").alias("customer_id"))
    for child in ("reservations", "dine_orders"):
        rows = read_table(spark, tables_dir, child)
        remap(rows, "customer_id", m).write.mode("errorifexists").parquet(f"{path}/{child}")
        moved = remap(referencing_rows(rows, "customer_id", old), "customer_id", m)
        changed = changed.unionByName(moved.select(F.lit(child).alias("table"), "id", "customer_id"))
    return _persist(changed.distinct(), f"{path}/changed")


# SQL (DuckDB dialect) stating the default runs' results over the raw tables.
DELETE_RESTRICT_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, 'reservations' AS child_table, id AS child_id FROM reservations
WHERE customer_id IN (1)
UNION
SELECT DISTINCT customer_id, 'dine_orders', id FROM dine_orders WHERE customer_id IN (1)
"""

DELETE_CASCADE_ORDERS_SQL = """
SELECT DISTINCT 'dine_orders' AS "table", id FROM dine_orders WHERE id IN (1, 2, 3)
UNION SELECT DISTINCT 'order_items', id FROM order_items WHERE order_id IN (1, 2, 3)
"""

DELETE_CASCADE_STUDENTS_SQL = """
SELECT DISTINCT 'students' AS "table", id FROM students WHERE id IN (1, 2, 3)
UNION SELECT DISTINCT 'enrollments', id FROM enrollments WHERE student_id IN (1, 2, 3)
"""

DELETE_SET_NULL_INSTRUCTORS_SQL = """
SELECT id, course_id, term_id, section_code,
       CASE WHEN instructor_id IN (1, 2) THEN NULL ELSE instructor_id END AS instructor_id,
       capacity, schedule, room
FROM sections
"""

DELETE_DEPARTMENTS_SQL = """
SELECT DISTINCT department_id, id AS course_id FROM courses WHERE department_id IN (1)
"""

UPDATE_CASCADE_CUSTOMER_KEYS_SQL = """
WITH m AS (SELECT 1::BIGINT AS old, 9000000000001::BIGINT AS new),
clash AS (SELECT count(*) AS n FROM customers c WHERE c.id IN (SELECT new FROM m)
          AND c.id NOT IN (SELECT old FROM m))
SELECT * FROM (
  SELECT DISTINCT 'customers' AS "table", m.new AS id, m.new AS customer_id
  FROM customers c JOIN m ON c.id = m.old
  UNION SELECT DISTINCT 'reservations', r.id, m.new FROM reservations r JOIN m ON r.customer_id = m.old
  UNION SELECT DISTINCT 'dine_orders', o.id, m.new FROM dine_orders o JOIN m ON o.customer_id = m.old)
WHERE (SELECT n FROM clash) = 0
"""
