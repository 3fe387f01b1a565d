"""Deletes that are refused and key changes that would repeat an id, on the stored tables."""

import os

from trestle.plans.foreign_keys import delete_by_foreign_keys, update_by_foreign_keys
from trestle.plans.loading import load_restaurant_tables
from trestle.sources.readers import read_table


def test_a_blocked_delete_changes_nothing(spark, sf, tmp_path):
    out = str(tmp_path / "out")
    found = delete_by_foreign_keys(spark, sf, {"terms": [1], "students": [1], "courses": [10**12]}, out).collect()
    sections = read_table(spark, sf, "sections").where("term_id = 1").select("id").distinct().collect()
    assert {(r.table, r.id, r.outcome) for r in found} == {("sections", r.id, "blocking") for r in sections}
    assert found and os.listdir(out) == ["affected"]


def test_rows_deleted_by_the_same_job_do_not_block(spark, sf, tmp_path):
    out = str(tmp_path / "out")
    sections = [r.id for r in read_table(spark, sf, "sections").where("term_id = 1").collect()]
    found = delete_by_foreign_keys(spark, sf, {"terms": [1], "sections": sections}, out)
    assert {r.outcome for r in found.collect()} == {"deleted"}
    assert spark.read.parquet(f"{out}/terms").where("id = 1").isEmpty()
    kept = spark.read.parquet(f"{out}/enrollments")
    assert kept.where(kept.section_id.isin(sections)).isEmpty() and not kept.isEmpty()


def test_key_changes_that_repeat_an_id_change_nothing(spark, sf, tmp_path):
    for number, changes in enumerate(({"customers": {1: 2}}, {"terms": {1: 99, 2: 99}})):
        out = str(tmp_path / str(number))
        assert update_by_foreign_keys(spark, sf, changes, out).isEmpty() and not os.path.exists(out)


def test_references_to_absent_rows_stay(spark, sf, tmp_path):
    missing = read_table(spark, sf, "order_items").join(
        read_table(spark, sf, "dine_orders").withColumnRenamed("id", "order_id"), "order_id", "left_anti").first()
    assert update_by_foreign_keys(spark, sf, {"dine_orders": {missing.order_id: 10**12}}, str(tmp_path / "o")).isEmpty()


def test_a_second_load_leaves_the_tables_as_they_are(spark, sf, odd, tmp_path):
    out = str(tmp_path / "store")
    load_restaurant_tables(spark, sf, out)
    first = spark.read.parquet(f"{out}/dine_orders")
    rows = sorted(map(repr, first.collect()))
    load_restaurant_tables(spark, odd, out)
    assert first.columns == read_table(spark, sf, "dine_orders").columns
    assert sorted(map(repr, spark.read.parquet(f"{out}/dine_orders").collect())) == rows
