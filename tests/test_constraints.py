"""Constraint reports and loads on hand-built rows with passing and failing cases."""

import datetime as dt

import pytest

from trestle.plans import checks as K
from trestle.plans import loading as L
from trestle.sources.catalog import SCHEMAS

T = dt.datetime(2024, 1, 1)
D = dt.date(2025, 1, 1)


@pytest.fixture()
def tables(spark, tmp_tables):
    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_tables}/{name}.parquet")

    write("customers", [(1, "A", "1" * 20, None, T), (2, "B", "1" * 21, None, T),
                        (3, "C" * 201, "3", "x" * 256, T), (4, None, "4", None, T),
                        (4, None, "4", None, T)])
    write("menu_items", [(1, "m", "main", 100, True, T), (2, "b", "BRUNCH", 2**32, True, T),
                         (3, "c", "Dessért", -1, True, T), (4, "d", " MAIN", 0, True, T)])
    write("reservations", [(1, 1, dt.datetime(2024, 1, 1), 2, None, T),
                           (2, 99, dt.datetime(2024, 1, 1), 2, "seated", T)])
    write("dine_orders", [(1, 1, None, "OPEN", 4_294_967_295, T), (2, 2, 1, "paid", 0, T)])
    write("order_items", [(1, 1, 1, 1, 100), (2, 1, 1, 2, 100), (3, 2, 9, 1, 5), (4, 3, 1, 1, 5),
                          (5, 2, 1, -1, 5), (5, 2, 1, -1, 5), (6, 2, 4, 1, 2**32)])
    write("students", [(1, "S1", "X", None, D), (2, "S2", "Y", None, D), (3, "S1", "Z", "e@x", D),
                       (4, "S4", "W", "e@x", D)])
    write("terms", [(1, "T1", D, D), (2, "T2", D, dt.date(2025, 2, 1)), (3, "T1", D, None)])
    write("courses", [(1, 1, "C1", "t", 0), (2, 1, "C2", "t", 1), (3, 1, "C3", "t", 6),
                      (4, 1, "C4", "t", 7), (5, 1, "C1", "t", 3), (6, None, "C1", "t", 3)])
    write("sections", [(1, 1, 2, "A", None, 0, None, None), (2, 2, 2, "A", 7, 30, None, None),
                       (3, 9, 2, "A", None, 30, None, None)])
    write("enrollments", [(1, 1, 1, D, None), (1, 1, 1, D, None), (2, 1, 1, D, "A"),
                          (3, 50, 2, D, None)])
    return tmp_tables


def keys(df, table=None):
    return {(r.table, r.row_key, r.column) for r in df.collect() if table in (None, r.table)}


def test_lengths_count_characters(spark, tables):
    got = keys(K.check_max_length(spark, tables))
    assert got == {("customers", 2, "phone"), ("customers", 3, "name"), ("customers", 3, "email")}


def test_enum_ignores_case_and_accents_but_not_spaces(spark, tables):
    got = keys(K.check_enum(spark, tables))
    assert got == {("menu_items", 2, "category"), ("menu_items", 4, "category")}


def test_unsigned_ranges(spark, tables):
    got = keys(K.check_unsigned(spark, tables))
    assert got == {("menu_items", 2, "price_cents"), ("menu_items", 3, "price_cents"),
                   ("order_items", 6, "unit_price_cents")}


def test_predicates_pass_on_null(spark, tables):
    got = keys(K.check_predicate(spark, tables))
    assert got == {("terms", 1, "start_date,end_date"), ("courses", 1, "credit_hours"),
                   ("courses", 4, "credit_hours"), ("sections", 1, "capacity")}


def test_unique_nulls_never_collide(spark, tables):
    got = keys(K.check_unique(spark, tables))
    assert got == {("students", 1, "student_no"), ("students", 3, "student_no"),
                   ("students", 3, "email"), ("students", 4, "email"),
                   ("terms", 1, "name"), ("terms", 3, "name")}
    comp = keys(K.check_unique_composite(spark, tables))
    assert ("courses", 1, "department_id,code") in comp and ("courses", 5, "department_id,code") in comp
    assert ("courses", 6, "department_id,code") not in comp
    assert ("order_items", 1, "order_id,menu_item_id") in comp
    assert ("enrollments", 1, "student_id,section_id") in comp


def test_foreign_keys_and_not_null(spark, tables):
    fk = keys(K.check_foreign_key(spark, tables))
    assert {("reservations", 2, "customer_id"), ("order_items", 3, "menu_item_id"),
            ("order_items", 4, "order_id"), ("sections", 3, "course_id"),
            ("enrollments", 3, "student_id")} == fk
    nn = keys(K.check_not_null(spark, tables))
    assert ("customers", 4, "name") in nn and ("courses", 6, "department_id") in nn
    assert not any(t == "reservations" for t, _, _ in nn)
    assert not any(t == "dine_orders" for t, _, _ in nn)
    assert K.check_primary_key(spark, tables).count() == 0


def test_restaurant_load_counts(spark, tables, tmp_path):
    got = {r.table: (r.accepted, r.rejected)
           for r in L.load_restaurant_tables(spark, tables, str(tmp_path / "load")).collect()}
    assert got["customers"] == (1, 3)
    assert got["menu_items"] == (1, 3)
    assert got["reservations"] == (1, 1)
    assert got["dine_orders"] == (1, 1)
    # order 2 belongs to customer 2 (rejected), so all its lines go; line 2 repeats line 1's pair
    assert got["order_items"] == (1, 5)
    res = {r.id: r.status for r in spark.read.parquet(str(tmp_path / "load/reservations")).collect()}
    assert res == {1: "BOOKED"}
