"""Deletes and key changes in any relational table, carried along the declared foreign keys.

The catalog says which columns refer to which tables and what a delete does to
the rows behind them.  Nothing is written until no row stands in the way, and
then only tables with changed rows are, below ``out_dir``.  Tables without
stored rows (departments, instructors) count as holding every requested id.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.operators.changes import key_frame, mapping_frame, referencing_rows
from trestle.session import new_work_dir
from trestle.sources.catalog import SHIPPED_RELATIONAL, TABLES
from trestle.sources.readers import read_table

DEFAULT_DELETES = {"dine_orders": [1], "sections": [1], "instructors": [1]}
DEFAULT_CHANGES = {"menu_items": {1: 9000000000001}, "terms": {1: 2, 2: 1}}


def _flagged(rows: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """All rows, with ``flag`` telling whether ``column`` is one of the distinct ``keys``."""
    hits = keys.select(F.col("key").alias(f"{flag}_key"), F.lit(True).alias(flag))
    return (rows.join(hits, F.col(column) == F.col(f"{flag}_key"), "left").drop(f"{flag}_key")
            .withColumn(flag, F.coalesce(flag, F.lit(False))))


def _any(flags: list[str]) -> F.Column:
    return reduce(lambda a, b: a | b, map(F.col, flags), F.lit(False))


def delete_by_foreign_keys(spark: SparkSession, tables_dir: str,
                           ids: Mapping[str, Iterable[int]] | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Delete rows by id and apply the declared delete rules to the rows that refer to them.

    Returns ``table, id, outcome``: rows ``deleted`` or ``cleared`` of a
    reference, or, if any row forbids the delete, only the ``blocking`` ones,
    and then nothing is written.  Ids that a table lacks have no effect.
    """
    path = out_dir or new_work_dir(spark, "delete_by_foreign_keys")
    asked = ids if ids is not None else DEFAULT_DELETES
    gone = {name: key_frame(spark, asked[name]) for name in asked if name not in SHIPPED_RELATIONAL}
    judged = {}
    for name in SHIPPED_RELATIONAL:  # parents stand before the tables that refer to them
        rows, removed, blocked, cleared = read_table(spark, tables_dir, name), [], [], []
        if name in asked:
            rows, removed = _flagged(rows, "id", key_frame(spark, asked[name]), "__asked"), ["__asked"]
        for key in TABLES[name].foreign_keys:
            if key.parent in gone:
                flag = f"__{key.column}"
                rows = _flagged(rows, key.column, gone[key.parent], flag)
                {"cascade": removed, "set_null": cleared}.get(key.on_delete, blocked).append(flag)
        if removed or blocked or cleared:
            judged[name] = rows.withColumn("__outcome", F.when(_any(removed), "deleted").when(
                _any(blocked), "blocking").when(_any(cleared), "cleared")), cleared
        if removed:
            gone[name] = judged[name][0].where("__outcome = 'deleted'").select(F.col("id").alias("key")).distinct()
    none = spark.createDataFrame([], "table string, id bigint, outcome string")
    found = reduce(DataFrame.unionByName, [
        rows.where("__outcome IS NOT NULL").select(
            F.lit(name).alias("table"), F.col("id").cast("bigint").alias("id"), F.col("__outcome").alias("outcome"))
        for name, (rows, _) in judged.items()], none)
    found.distinct().write.mode("errorifexists").parquet(f"{path}/affected")
    affected = spark.read.parquet(f"{path}/affected")
    blocking = affected.where("outcome = 'blocking'")
    if not blocking.isEmpty():
        return blocking
    for table in affected.select("table").distinct().collect():  # at most one row for each declared table
        rows, cleared = judged[table["table"]]
        kept = rows.where("__outcome IS NULL OR __outcome <> 'deleted'")
        for flag in cleared:
            kept = kept.withColumn(flag[2:], F.when(~F.col(flag), F.col(flag[2:])))
        kept.select(*TABLES[table["table"]].schema.names).write.mode("errorifexists").parquet(
            f"{path}/{table['table']}")
    return affected


def update_by_foreign_keys(spark: SparkSession, tables_dir: str,
                           changes: Mapping[str, Mapping[int, int]] | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Give rows new ids and carry them to every row that refers to them; ids may be swapped.

    Returns ``table, id, column, old_value, new_value`` for every changed value,
    with the row's id after the change.  If two rows of a table would then share
    an id, nothing is written and no row is returned.
    """
    path = out_dir or new_work_dir(spark, "update_by_foreign_keys")
    asked = changes if changes is not None else DEFAULT_CHANGES
    schema = "table string, id bigint, column string, old_value bigint, new_value bigint"
    moves = {}
    for name, mapping in asked.items():
        moves[name] = mapping_frame(spark, mapping).where("old <> new")
        if name in SHIPPED_RELATIONAL:
            stored = read_table(spark, tables_dir, name).select(F.col("id").cast("bigint").alias("old"))
            moves[name] = moves[name].join(stored, "old", "left_semi")
            targets = moves[name].select(F.col("new").alias("key"))
            staying = referencing_rows(stored, "old", targets).join(moves[name], "old", "left_anti")
            if not staying.isEmpty() or not targets.groupBy("key").count().where("count > 1").isEmpty():
                return spark.createDataFrame([], schema)
    reports = [spark.createDataFrame([], schema)]
    for name in SHIPPED_RELATIONAL:
        columns = {"id": name} | {key.column: key.parent for key in TABLES[name].foreign_keys}
        columns = {column: parent for column, parent in columns.items() if parent in moves}
        if not columns:
            continue
        rows = read_table(spark, tables_dir, name)
        types = dict(rows.dtypes)
        for column, parent in columns.items():
            move = moves[parent].select(F.col("old").alias(f"__old_{column}"), F.col("new").alias(f"__new_{column}"))
            rows = (rows.join(move, F.col(column) == F.col(f"__old_{column}"), "left")
                    .withColumn(column, F.coalesce(F.col(f"__new_{column}").cast(types[column]), F.col(column))))
        rows.select(*types).write.mode("errorifexists").parquet(f"{path}/{name}")
        values = F.array(*[F.struct(F.lit(column).alias("column"), F.col(f"__old_{column}").alias("old_value"),
                                    F.col(f"__new_{column}").alias("new_value")) for column in columns])
        reports.append(rows.select(F.lit(name).alias("table"), F.col("id").cast("bigint").alias("id"),
                                   F.inline(F.filter(values, lambda v: v["new_value"].isNotNull()))))
    reduce(DataFrame.unionByName, reports).distinct().write.mode("errorifexists").parquet(f"{path}/changed")
    return spark.read.parquet(f"{path}/changed")


# SQL (DuckDB dialect) stating the default runs' results over the raw tables.
DELETE_BY_FOREIGN_KEYS_SQL = """
SELECT 'dine_orders' AS "table", id, 'deleted' AS outcome FROM dine_orders WHERE id = 1
UNION SELECT 'order_items', id, 'deleted' FROM order_items
  WHERE order_id IN (SELECT id FROM dine_orders WHERE id = 1)
UNION SELECT 'sections', id, CASE WHEN id = 1 THEN 'deleted' ELSE 'cleared' END FROM sections
  WHERE id = 1 OR instructor_id = 1
UNION SELECT 'enrollments', id, 'deleted' FROM enrollments
  WHERE section_id IN (SELECT id FROM sections WHERE id = 1)
"""

UPDATE_BY_FOREIGN_KEYS_SQL = """
SELECT 'menu_items' AS "table", 9000000000001 AS id, 'id' AS "column", 1 AS old_value, 9000000000001 AS new_value
FROM menu_items WHERE id = 1
UNION SELECT 'order_items', id, 'menu_item_id', 1, 9000000000001 FROM order_items
  WHERE menu_item_id = 1 AND 1 IN (SELECT id FROM menu_items)
UNION SELECT 'terms', 3 - id, 'id', id, 3 - id FROM terms WHERE id IN (1, 2)
UNION SELECT 'sections', id, 'term_id', term_id, 3 - term_id FROM sections
  WHERE term_id IN (1, 2) AND term_id IN (SELECT id FROM terms)
"""
