"""Key changes, subtotal maintenance, ids, defaults and writers on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_rows
from trestle.operators.ids import assign_ids
from trestle.plans import changes as CH
from trestle.plans import maintenance as M
from trestle.sources.catalog import SCHEMAS

T = dt.datetime(2024, 1, 1, 12, 0)


def write(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture()
def shop(spark, tmp_tables):
    write(spark, tmp_tables, "customers", [(1, "Alice", "1", None, T), (2, "Bob", "2", None, T),
                                           (3, "Cy", "3", None, T)])
    write(spark, tmp_tables, "menu_items", [(1, "Salad", "APPETIZER", 800, True, T),
                                            (2, "Salmon", "main", 2200, True, T),
                                            (4, "Lemonade", "DRINK", 500, True, T)])
    write(spark, tmp_tables, "reservations", [(1, 1, T, 2, "BOOKED", T), (1, 1, T, 2, "BOOKED", T)])
    write(spark, tmp_tables, "dine_orders", [(1, 1, 5, "OPEN", 0, T), (2, 2, None, "PAID", 999, T),
                                             (3, 2, None, "OPEN", 7, T)])
    write(spark, tmp_tables, "order_items", [
        (1, 1, 2, 1, 2200), (2, 1, 4, 1, 500), (2, 1, 4, 1, 500),   # resent copy of line 2
        (3, 2, 1, 2, None), (4, 9, 1, 1, 100), (5, 1, 4, 3, 500),   # null price; unknown order; pair repeat
        (6, 3, 1, -1, 800)])                                          # negative amount
    return tmp_tables


def test_refresh_subtotals_touches_only_batch_orders(spark, shop, tmp_path):
    from trestle.sources.readers import read_table
    lines = read_table(spark, shop, "order_items")
    batch = lines.where("order_id = 1")
    got = {r.id: r.subtotal_cents for r in M.refresh_subtotals(
        spark, shop, new_lines=batch, out_dir=str(tmp_path / "a")).collect()}
    assert got == {1: 2200 + 500 + 1500, 2: 999, 3: 7}
    all_at_once = {r.id: r.subtotal_cents for r in M.refresh_subtotals(
        spark, shop, out_dir=str(tmp_path / "b")).collect()}
    assert all_at_once == {1: 4200, 2: 0, 3: -800}
    replay = M.refresh_subtotals(spark, shop, new_lines=lines.unionByName(lines),
                                 out_dir=str(tmp_path / "c"))
    assert {r.id: r.subtotal_cents for r in replay.collect()} == all_at_once


def test_incremental_subtotals_equal_full_recompute(spark, sf, tmp_path):
    from trestle.operators.subtotals import refresh_subtotals
    from trestle.sources.readers import read_table
    orders = read_table(spark, sf, "dine_orders")
    lines = read_table(spark, sf, "order_items")
    parts = lines.randomSplit([0.3, 0.3, 0.4], seed=3)
    stored, current = None, orders
    for part in parts:
        current = refresh_subtotals(current, stored, part)
        stored = part if stored is None else stored.unionByName(part)
    full = refresh_subtotals(orders, None, lines)
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, full.collect()))


def test_ingest_rejects_and_is_idempotent(spark, shop, tmp_path):
    out = str(tmp_path / "ingest")
    first = {r.id: r.subtotal_cents for r in M.ingest_order_lines(spark, shop, out).collect()}
    # line 5 repeats (order 1, item 4) under a larger id; line 4 has no order;
    # line 3 has no price; line 6 has a negative amount
    assert first == {1: 2700, 2: 999, 3: 7}
    second = {r.id: r.subtotal_cents for r in M.ingest_order_lines(spark, shop, out).collect()}
    assert second == first
    rules = {r.id: r.rules for r in spark.read.parquet(f"{out}/rejected/run=*").collect()}
    assert rules[5] == ["check_unique_composite"] and rules[4] == ["check_foreign_key"]
    assert rules[3] == ["check_not_null"] and rules[6] == ["check_line_amount"]
    assert spark.read.parquet(f"{out}/lines").count() == 2


def test_delete_restrict_blocks_and_allows(spark, shop, tmp_path):
    blocked = CH.delete_restrict_customers(spark, shop, [1, 3], out_dir=str(tmp_path / "a"))
    assert sorted(map(tuple, blocked.collect())) == [(1, "dine_orders", 1), (1, "reservations", 1)]
    assert not (tmp_path / "a" / "customers").exists()
    ok = CH.delete_restrict_customers(spark, shop, [3], out_dir=str(tmp_path / "b"))
    assert ok.count() == 0
    left = spark.read.parquet(str(tmp_path / "b" / "customers"))
    assert sorted(r.id for r in left.collect()) == [1, 2]


def test_delete_cascade_orders_leaves_no_orphans(spark, shop, tmp_path):
    out = str(tmp_path / "c")
    removed = sorted(map(tuple, CH.delete_cascade_orders(spark, shop, [1], out_dir=out).collect()))
    assert removed == [("dine_orders", 1), ("order_items", 1), ("order_items", 2), ("order_items", 5)]
    lines = spark.read.parquet(f"{out}/order_items")
    assert lines.where("order_id = 1").count() == 0 and lines.count() == 3


def test_update_cascade_swap_and_clash(spark, shop, tmp_path):
    swapped = CH.update_cascade_customer_keys(spark, shop, {1: 2, 2: 1}, out_dir=str(tmp_path / "s"))
    got = sorted(map(tuple, swapped.collect()))
    assert ("customers", 2, 2) in got and ("customers", 1, 1) in got
    assert ("reservations", 1, 2) in got and ("dine_orders", 1, 2) in got
    assert ("dine_orders", 2, 1) in got and ("dine_orders", 3, 1) in got
    clash = CH.update_cascade_customer_keys(spark, shop, {1: 3}, out_dir=str(tmp_path / "x"))
    assert clash.count() == 0 and not (tmp_path / "x" / "customers").exists()


def test_set_null_and_department_restrict(spark, tmp_tables, tmp_path):
    write(spark, tmp_tables, "sections", [(1, 1, 1, "A", 1, 40, None, None),
                                          (2, 3, 1, "A", 2, 35, None, None),
                                          (3, 3, 1, "B", None, 35, None, None)])
    write(spark, tmp_tables, "courses", [(1, 1, "CS101", "Intro", 3), (3, 2, "MATH101", "Calc", 4)])
    got = {r.id: r.instructor_id for r in CH.delete_set_null_instructors(
        spark, tmp_tables, [1], out_dir=str(tmp_path / "n")).collect()}
    assert got == {1: None, 2: 2, 3: None}
    blockers = CH.delete_departments(spark, tmp_tables, [1, 5], out_dir=str(tmp_path / "d"))
    assert [tuple(r) for r in blockers.collect()] == [(1, 1)]
    assert CH.delete_departments(spark, tmp_tables, [5], out_dir=str(tmp_path / "e")).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_assigned_ids_do_not_depend_on_partitioning(spark, sf, tmp_path, parts):
    from trestle.sources.readers import read_table
    batch = read_table(spark, sf, "customers").drop("id").repartition(parts)
    got = assign_ids(batch, ["created_at", "name", "phone"], 100, str(tmp_path / "ids"))
    rows = got.select("id", "name", "created_at", "phone", "email").collect()
    ids = sorted(r.id for r in rows)
    assert ids == list(range(100, 100 + len(rows)))
    want = duck_rows("SELECT name, created_at FROM customers ORDER BY created_at, name, phone, email",
                     sf)
    ordered = sorted(rows, key=lambda r: r.id)
    assert [(r.name, r.created_at) for r in ordered] == [(n, c.replace(tzinfo=None)) for n, c in want]


def test_defaults_fill_only_omitted_columns(spark):
    from trestle.operators.defaults import apply_defaults
    from trestle.sources.catalog import TABLES
    batch = spark.createDataFrame([(1, 5, None, 2)], "id long, customer_id long, status string, party_size int") \
        .withColumn("reserved_at", F.lit(T).cast("timestamp_ntz"))
    out = apply_defaults(batch, TABLES["reservations"], "2025-06-01T12:00:00Z").first()
    assert out.status is None
    assert out.created_at == dt.datetime(2025, 6, 1, 12, 0)
    sections = spark.createDataFrame([(1, 1, 1, "A")], "id long, course_id long, term_id int, section_code string")
    assert apply_defaults(sections, TABLES["sections"], "2025-06-01T12:00:00Z").first().capacity == 30


def test_typed_load_creates_only_when_absent(spark, sf, tmp_path):
    target = str(tmp_path / "res")
    first = M.typed_load(spark, sf, target)
    n = first.count()
    assert n == duck_rows("SELECT count(*) FROM reservations", sf)[0][0]
    again = M.typed_load(spark, sf, target)
    assert again.count() == n


def test_clustered_write_keeps_rows_and_skips_files(spark, sf, tmp_path):
    out = str(tmp_path / "clu")
    counts = {r.table: r.rows for r in M.clustered_write(spark, sf, out).collect()}
    assert counts["order_items"] == duck_rows("SELECT count(*) FROM order_items", sf)[0][0]
    stored = spark.read.parquet(f"{out}/order_items").where("menu_item_id = 7")
    from trestle.sources.readers import read_table
    raw = read_table(spark, sf, "order_items").where("menu_item_id = 7")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, raw.collect()))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(menu_item_id), EqualTo(menu_item_id,7)]" in plan
    for table, key in (("order_items", "menu_item_id"), ("dine_orders", "customer_id"), ("inquiries", "property_id"),
                       ("properties_by_price", "status"), ("enrollments_by_section", "section_id")):
        rows = spark.read.parquet(f"{out}/{table}").where(f"{key} IS NOT NULL")
        ranges = sorted(tuple(r) for r in rows.groupBy(F.input_file_name()).agg(F.min(key), F.max(key))
                        .drop("input_file_name()").collect())
        assert all(low[1] <= high[0] for low, high in zip(ranges, ranges[1:])), table


def test_distinct_order_lines_and_quarantine(spark, sf):
    from trestle.plans.loading import quarantine_order_lines
    assert_same_rows(M.distinct_order_lines(spark, sf), duck_rows(M.DISTINCT_ORDER_LINES_SQL, sf))
    q = quarantine_order_lines(spark, sf)
    distinct = duck_rows("SELECT count(DISTINCT id) FROM order_items", sf)[0][0]
    assert q.count() == distinct
    assert q.where("accepted AND size(rules) > 0").count() == 0


def test_customer_ids_save_high_water_mark(spark, sf, tmp_path):
    from trestle.sources.readers import read_table
    state = str(tmp_path / "state")
    batch = read_table(spark, sf, "customers").drop("id")
    n = M.assign_customer_ids(spark, batch, start=41, state_dir=state).count()
    assert M.read_high_water_mark(spark, state) == 40 + n


def test_key_change_of_like_rows_and_absent_ids(spark, tmp_tables, tmp_path):
    write(spark, tmp_tables, "customers", [(1, "Al", "1", None, T), (2, "Al", "1", None, T)])
    write(spark, tmp_tables, "reservations", [])
    write(spark, tmp_tables, "dine_orders", [])
    clash = CH.update_cascade_customer_keys(spark, tmp_tables, {1: 2}, out_dir=str(tmp_path / "a"))
    assert clash.count() == 0 and not (tmp_path / "a" / "customers").exists()
    absent = CH.update_cascade_customer_keys(spark, tmp_tables, {77: 3}, out_dir=str(tmp_path / "b"))
    assert absent.count() == 0


def test_line_repeating_a_pair_of_an_earlier_batch_is_rejected(spark, tmp_tables, tmp_path):
    write(spark, tmp_tables, "dine_orders", [(1, 1, 1, "OPEN", 0, T)])
    write(spark, tmp_tables, "menu_items", [(1, "Salad", "APPETIZER", 100, True, T)])
    first, again = [spark.createDataFrame([(k, 1, 1, k, 100)], SCHEMAS["order_items"]) for k in (1, 5)]
    for batch in (first, again, first):
        totals = M.ingest_order_lines(spark, tmp_tables, str(tmp_path / "store"), batch).collect()
        assert [tuple(r) for r in totals] == [(1, 100)]


def test_typed_load_leaves_an_existing_table_untouched(spark, tmp_path):
    for name, ids in (("one", range(3)), ("two", range(10, 15))):
        rows = spark.range(min(ids), max(ids) + 1).selectExpr("id", "id AS customer_id")
        rows.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS reserved_at", "1 AS party_size", "'BOOKED' AS status",
                        "now() AS created_at").write.parquet(str(tmp_path / name / "reservations.parquet"))
        loaded = M.typed_load(spark, str(tmp_path / name), str(tmp_path / "stored"))
        assert sorted(r.id for r in loaded.collect()) == [0, 1, 2]
