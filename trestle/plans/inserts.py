"""Inserting batches into stored relational tables under their declared rules.

A stored table lives in its own folder below a store folder.  An insert
fills omitted columns with their defaults, numbers rows without ids above
the table's saved high-water mark, checks every declared rule against the
batch and the stored rows, and then either appends the accepted rows and
quarantines the rest (``mode="quarantine"``) or, if any row is rejected,
raises before writing anything (``mode="strict"``, one bad row rejects the
statement).  On a repeated key the stored row wins, then the batch row
with the smallest id.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.columns import enum_label
from trestle.operators import constraints as C
from trestle.operators.dedup import deal_out, distinct_by_key
from trestle.operators.defaults import apply_defaults
from trestle.operators.ids import assign_ids
from trestle.operators.line_store import save_totals, with_totals
from trestle.operators.subtotals import order_sums
from trestle.sources.catalog import SCHEMAS, SHIPPED_RELATIONAL, TABLES


class RejectedBatch(ValueError):
    """A strict insert found rows breaking a rule; nothing was written."""


def _stored(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """The stored table, created empty on first use."""
    spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(f"{store_dir}/{name}")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{store_dir}/{name}")


def _high_water_mark(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    path = f"{store_dir}/_ids/{name}/initial"
    spark.createDataFrame([(0,)], "high_water_mark bigint").write.mode("ignore").json(path)
    return spark.read.schema("high_water_mark bigint").json(f"{store_dir}/_ids/{name}/*")


def current_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored orders, with the subtotals of those whose lines were inserted here."""
    return with_totals(_stored(spark, store_dir, "dine_orders"), f"{store_dir}/_order_totals")


def insert_verdicts(spark: SparkSession, store_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Distinct ``rows`` with ``accepted`` and the ``rules`` they break, alone or beside the stored tables.

    The batch's keys are dealt out over all shuffle partitions before stored keys
    meet them, so a task compares few rows however large the batch is.
    """
    spec = TABLES[name]
    stored = _stored(spark, store_dir, name)
    row_rules = (C.not_null_rules(spec) + C.unsigned_rules(spec) + C.max_length_rules(spec)
                 + C.enum_rules(spec) + C.predicate_rules(spec))
    if name == "order_items":
        row_rules += C.line_amount_rule()
    # With a small batch, of the stored tables only the keys that it holds too leave their tasks.
    parents = {fk.column: _stored(spark, store_dir, fk.parent).select(F.col("id").alias("key"))
               .join(distinct_by_key(rows.where(F.col(fk.column).isNotNull())
                                     .select(F.col(fk.column).alias("key")), "key"), "key", "left_semi")
               for fk in spec.foreign_keys if fk.parent in SHIPPED_RELATIONAL}
    verdicts = C.with_verdicts(rows, spec, row_rules, keep_first_unique=spec.unique,
                               parents=parents)
    # Keys already stored win over the batch.
    clashes = [("id",)] + [tuple(k) for k in spec.unique]
    for i, key in enumerate(clashes):
        key = list(key)
        rule = (C.PRIMARY_KEY if key == ["id"] else
                C.UNIQUE if len(key) == 1 else C.UNIQUE_COMPOSITE)
        held = (stored.where(C.all_present(key)).select(*key)
                .join(deal_out(rows.where(C.all_present(key)).select(*key), *key), key, "left_semi").distinct()
                .withColumn(f"__held{i}", F.lit(True)))
        verdicts = (verdicts.join(held, key, "left")
                    .withColumn("rules", F.when(F.col(f"__held{i}"), F.array_sort(F.array_distinct(
                        F.array_append("rules", F.lit(rule))))).otherwise(F.col("rules")))
                    .drop(f"__held{i}"))
    return verdicts.withColumn("accepted", F.size("rules") == 0)


def insert_rows(spark: SparkSession, store_dir: str, name: str, batch: DataFrame,
                mode: str = "quarantine", as_of: str | dt.datetime | None = None,
                order_by: Sequence[str] | None = None) -> DataFrame:
    """Insert ``batch`` into table ``name``; returns (id, accepted, rules) per distinct row.

    Inserted order lines refresh their orders' subtotals, which ``current_orders`` shows.
    """
    if mode not in ("quarantine", "strict"):
        raise ValueError("mode must be 'quarantine' or 'strict'")
    spec = TABLES[name]
    run = uuid.uuid4().hex[:12]
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    rows = batch
    if "id" not in batch.columns:
        # Next ids continue above the saved mark (not max(id) + 1, which
        # would hand out the ids of deleted rows again).
        mark = _high_water_mark(spark, store_dir, name).agg(F.max("high_water_mark")).first()[0]
        order = list(order_by or batch.columns)
        rows = assign_ids(batch, order, mark + 1, f"{store_dir}/_work/{run}")
    rows = apply_defaults(rows, spec, as_of)
    for c in spec.cols:
        if c.labels is not None and spec.collated:
            label = enum_label(c.name, c.labels)
            rows = rows.withColumn(c.name, F.when(label.isNotNull(), label).otherwise(F.col(c.name)))

    verdicts = insert_verdicts(spark, store_dir, name, rows)
    verdicts.write.mode("errorifexists").parquet(f"{store_dir}/_runs/{run}/verdicts")
    checked = spark.read.parquet(f"{store_dir}/_runs/{run}/verdicts")
    if mode == "strict" and not checked.where("NOT accepted").isEmpty():
        raise RejectedBatch(f"insert into {name} rejected; see {store_dir}/_runs/{run}/verdicts")
    (checked.where("NOT accepted").drop("accepted")
     .write.mode("errorifexists").parquet(f"{store_dir}/_rejected/{name}/run={run}"))
    accepted = checked.where("accepted").select(*spec.column_names)
    accepted.write.mode("append").parquet(f"{store_dir}/{name}")
    if name == "order_items":
        touched = distinct_by_key(accepted.select("order_id"), "order_id")
        save_totals(order_sums(_stored(spark, store_dir, name)
                               .join(touched, "order_id", "left_semi")), f"{store_dir}/_order_totals")
    generated = "id" not in batch.columns
    if generated or spec.collated:
        # The restaurant's generators also continue above ids that a row brought along.
        (checked.where(F.lit(generated) | F.col("accepted")).agg(F.max("id").alias("high_water_mark"))
         .where(F.col("high_water_mark").isNotNull())
         .write.mode("errorifexists").json(f"{store_dir}/_ids/{name}/run={run}"))
    return checked.select("id", "accepted", "rules")
