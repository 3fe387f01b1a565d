"""Declared constraints evaluated as Spark jobs.

Parquet enforces none of a table's declared rules, so each rule is a
DataFrame job over a whole batch.  Two shapes are produced:

* violation reports -- rows of (table, rule, row_key, column), one per
  violating distinct row and rule, exact repeats counted once;
* per-row verdicts -- each distinct row with the sorted names of the rules
  it breaks, used by the loaders to split accepted and rejected rows.

Row rules (not null, ranges, lengths, labels, predicates) are evaluated in
one projection per table.  Key rules shuffle: repeated keys are found with a
grouped count (partial aggregation first, so a value held by a third of all
rows still reaches the final step as one partial row per task) and joined
back; adaptive execution splits a skewed side of that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.functions.columns import enum_label, line_amount
from trestle.operators.dedup import deal_out, distinct_by_key
from trestle.sources.catalog import TableSpec

VIOLATION_COLUMNS = ["table", "rule", "row_key", "column"]

NOT_NULL = "check_not_null"
PRIMARY_KEY = "check_primary_key"
UNIQUE = "check_unique"
UNIQUE_COMPOSITE = "check_unique_composite"
FOREIGN_KEY = "check_foreign_key"
PREDICATE = "check_predicate"
ENUM = "check_enum"
MAX_LENGTH = "check_max_length"
UNSIGNED = "check_unsigned"
LINE_AMOUNT = "check_line_amount"


# ------------------------------------------------------------- row rules
def not_null_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    return [(NOT_NULL, c.name, F.col(c.name).isNull()) for c in spec.cols if c.required]


def unsigned_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    return [(UNSIGNED, c.name, ~F.col(c.name).between(0, c.unsigned_max))
            for c in spec.cols if c.unsigned_max is not None]


def max_length_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    return [(MAX_LENGTH, c.name, F.char_length(c.name) > c.max_chars)
            for c in spec.cols if c.max_chars is not None]


def enum_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    return [(ENUM, c.name, F.col(c.name).isNotNull() & enum_label(c.name, c.labels).isNull())
            for c in spec.cols if c.labels is not None]


def predicate_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    # a null result passes: only a definite false is a violation
    return [(PREDICATE, ",".join(p.columns), F.expr(f"NOT coalesce({p.sql}, true)"))
            for p in spec.predicates]


def line_amount_rule() -> list[tuple[str, str, Column]]:
    """A negative line amount cannot be stored by an unsigned subtotal."""
    return [(LINE_AMOUNT, "qty,unit_price_cents", line_amount() < 0)]


def row_rule_violations(df: DataFrame, spec: TableSpec,
                        rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Violations of row rules, found in one pass over the rows."""
    if not rules:
        return empty_violations(df)
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("rule"),
                                                          F.lit(column).alias("column")))
        for rule, column, cond in rules]))
    return (df.select(F.col(spec.primary_key).cast("long").alias("row_key"), hits.alias("h"))
            .where(F.size("h") > 0)
            .select(F.lit(spec.name).alias("table"), F.explode("h").alias("v"), "row_key")
            .select("table", "v.rule", "row_key", "v.column"))


def empty_violations(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([], "table string, rule string, row_key bigint, column string")


# ------------------------------------------------------------- key rules
def all_present(key: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def repeated_key_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct rows whose non-null key is shared with another distinct row."""
    key = list(key)
    present = rows.where(all_present(key))
    shared = present.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key)
    return present.join(shared, key, "left_semi")


def primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Ids held by two or more distinct rows (identical repeats are fine)."""
    pk = spec.primary_key
    # Hash-partitioning on the id once serves the row dedup and the per-id
    # count: both need rows of one id together, so no second shuffle runs.
    distinct = deal_out(df.where(F.col(pk).isNotNull()), pk).distinct()
    dup = distinct.groupBy(pk).agg(F.count("*").alias("n")).where("n > 1").select(pk)
    return dup.select(F.lit(spec.name).alias("table"), F.lit(PRIMARY_KEY).alias("rule"),
                      F.col(pk).cast("long").alias("row_key"), F.lit(pk).alias("column"))


def unique_violations(df: DataFrame, spec: TableSpec, key: Sequence[str], rule: str) -> DataFrame:
    """Every distinct row sharing its (non-null) key with another distinct row."""
    rows = repeated_key_rows(deal_out(df, spec.primary_key).distinct(), key)
    return rows.select(F.lit(spec.name).alias("table"), F.lit(rule).alias("rule"),
                       F.col(spec.primary_key).cast("long").alias("row_key"),
                       F.lit(",".join(key)).alias("column"))


def foreign_key_violations(df: DataFrame, spec: TableSpec, fk_column: str,
                           parent_keys: DataFrame) -> DataFrame:
    """Non-null references with no parent row (``parent_keys`` has one column ``key``)."""
    orphans = (df.where(F.col(fk_column).isNotNull())
               .join(parent_keys.select(F.col("key").alias(fk_column)), fk_column, "left_anti"))
    return orphans.select(F.lit(spec.name).alias("table"), F.lit(FOREIGN_KEY).alias("rule"),
                          F.col(spec.primary_key).cast("long").alias("row_key"),
                          F.lit(fk_column).alias("column"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------ verdicts
def rule_flags(df: DataFrame, rules: Sequence[tuple[str, str, Column]]) -> Column:
    return F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, _, cond in rules])


def with_verdicts(rows: DataFrame, spec: TableSpec, row_rules: Sequence[tuple[str, str, Column]],
                  keep_first_unique: Sequence[Sequence[str]] = (),
                  parents: dict[str, DataFrame] | None = None,
                  check_primary_key: bool = True) -> DataFrame:
    """Distinct ``rows`` with ``rules``: sorted names of the rules each row breaks.

    * ``row_rules``: evaluated per row in one projection.
    * primary key: every distinct row of an id held by several distinct rows;
      without ``check_primary_key``, rows of one id are copies and one is kept.
    * ``keep_first_unique``: for each key, rows other than the one with the
      smallest id among the distinct rows holding it (whatever that row's
      fate); a key with a null part never collides.
    * ``parents``: foreign-key column to a DataFrame of accepted parent keys
      (one column ``key``); a non-null reference without a parent fails.
    """
    pk = spec.primary_key
    # One shuffle on the id: the row dedup, the per-id count and the join of
    # that count back to the rows all reuse the same hash partitioning.
    distinct = deal_out(rows, pk).distinct() if check_primary_key else distinct_by_key(rows, pk)
    out = distinct.withColumn("__rules", rule_flags(rows, row_rules))
    if check_primary_key:
        dup_ids = (out.where(F.col(pk).isNotNull()).groupBy(pk).agg(F.count("*").alias("__n"))
                   .where("__n > 1").select(pk).withColumn("__pk_dup", F.lit(True)))
        out = (out.join(dup_ids, pk, "left")
               .withColumn("__rules", F.array_append("__rules", F.when(
                   F.col("__pk_dup"), F.lit(PRIMARY_KEY)))).drop("__pk_dup"))
    for i, key in enumerate(keep_first_unique):
        key = list(key)
        rule = UNIQUE if len(key) == 1 else UNIQUE_COMPOSITE
        # Only keys held more than once can be broken, and they are few.
        first = (out.where(all_present(key)).groupBy(*key).agg(F.min(pk).alias(f"__first{i}"), F.count("*").alias("__n"))
                 .where("__n > 1").drop("__n"))
        out = (deal_out(out, *key).join(first, key, "left")
               .withColumn("__rules", F.array_append("__rules", F.when(
                   F.col(pk) > F.col(f"__first{i}"), F.lit(rule)))).drop(f"__first{i}"))
    for j, (fk, parent) in enumerate((parents or {}).items()):
        # Dealing out the parents' keys, which hardly repeat, keeps the rows joined to them in one task few too.
        hit = distinct_by_key(parent.select(F.col("key").alias(fk)), fk).withColumn(f"__hit{j}", F.lit(True))
        out = (out.join(hit, fk, "left")
               .withColumn("__rules", F.array_append("__rules", F.when(
                   F.col(fk).isNotNull() & F.col(f"__hit{j}").isNull(), F.lit(FOREIGN_KEY))))
               .drop(f"__hit{j}"))
    rules = F.array_sort(F.array_distinct(F.array_compact(F.col("__rules"))))
    return (out.withColumn("rules", rules).drop("__rules")
            .withColumn("accepted", F.size("rules") == 0)
            .select(*rows.columns, "accepted", "rules"))
