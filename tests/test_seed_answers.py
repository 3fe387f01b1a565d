"""The example data of the three original database scripts and the answers their
example queries give, worked out by hand from the scripts."""

import datetime as dt
import math

import pytest

from trestle.plans import maintenance as M
from trestle.plans import real_estate as E
from trestle.plans import restaurant as R
from trestle.plans import student_portal as S
from trestle.sources.catalog import PROPERTIES_SCHEMA, SCHEMAS

NOW = dt.datetime(2025, 8, 22, 12, 0)


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("seed"))

    def write(name, rows, schema=None):
        spark.createDataFrame(rows, schema or SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")

    write("customers", [(1, "Alice Johnson", "555-1234", "alice@example.com", NOW),
                        (2, "Bob Smith", "555-5678", "bob@example.com", NOW)])
    write("menu_items", [(1, "Caesar Salad", "APPETIZER", 800, True, NOW),
                         (2, "Grilled Salmon", "MAIN", 2200, True, NOW),
                         (3, "Cheesecake", "DESSERT", 1200, True, NOW),
                         (4, "Lemonade", "DRINK", 500, True, NOW)])
    write("reservations", [(1, 1, dt.datetime(2025, 8, 22, 19, 0), 2, "BOOKED", NOW)])
    write("dine_orders", [(1, 1, 5, "OPEN", 0, NOW)])
    write("order_items", [(1, 1, 2, 1, 2200), (2, 1, 4, 1, 500)])
    write("students", [(1, "UENR2025001", "Kofi Mensah", "kofi.mensah@uni.edu", NOW.date()),
                       (2, "UENR2025002", "Akosua Dapaah", "akosua.dapaah@uni.edu", NOW.date())])
    write("terms", [(1, "2025 Fall", dt.date(2025, 9, 1), dt.date(2025, 12, 20))])
    write("courses", [(1, 1, "CS101", "Intro to Programming", 3), (2, 1, "CS201", "Data Structures", 3),
                      (3, 2, "MATH101", "Calculus I", 4)])
    write("sections", [(1, 1, 1, "A", 1, 40, "Mon/Wed 10:00-11:15", "ENG-101"),
                       (2, 3, 1, "A", 2, 35, "Tue/Thu 09:00-10:45", "SCI-202")])
    write("enrollments", [(1, 1, 1, NOW.date(), None), (2, 2, 1, NOW.date(), None),
                          (3, 1, 2, NOW.date(), None)])
    write("properties", [(
        "65c396d0000000000000013c", "3-Bedroom House in East Legon",
        "Spacious house with modern kitchen and garden.", "HOUSE", "FOR_SALE", 3, 2, 2200,
        250000.0, ["Garden", "Parking", "Air Conditioning"], [],
        ("12 Palm St", "Accra", "Greater Accra", "00233", "Ghana"), ("Point", [-0.1667, 5.6167]),
        "650000010000008000000001", NOW, None)], PROPERTIES_SCHEMA)
    return root


def test_revenue_by_category(spark, seed):
    assert [tuple(r) for r in R.revenue_by_category(spark, seed).collect()] == [("MAIN", 2200),
                                                                               ("DRINK", 500)]


def test_tonights_reservations(spark, seed):
    rows = [tuple(r) for r in R.todays_reservations(spark, seed, "2025-08-22").collect()]
    assert rows == [(1, "Alice Johnson", dt.datetime(2025, 8, 22, 19, 0), 2, "BOOKED")]
    assert R.todays_reservations(spark, seed, "2025-08-23").count() == 0


def test_trigger_subtotal(spark, seed, tmp_path):
    got = {r.id: r.subtotal_cents for r in M.refresh_subtotals(spark, seed, out_dir=str(tmp_path)).collect()}
    assert got == {1: 2700}


def test_student_schedule(spark, seed):
    rows = S.student_schedule(spark, seed, "UENR2025001", "2025 Fall").collect()
    assert [(r.code, r.room) for r in rows] == [("CS101", "ENG-101"), ("MATH101", "SCI-202")]


def test_course_roster(spark, seed):
    rows = S.course_roster(spark, seed, 1).collect()
    assert [(r.full_name, r.code, r.section_code) for r in rows] == [
        ("Akosua Dapaah", "CS101", "A"), ("Kofi Mensah", "CS101", "A")]


def test_term_credits(spark, seed):
    rows = S.term_credits(spark, seed, "2025 Fall").collect()
    assert [(r.student_no, r.credit_hours) for r in rows] == [("UENR2025001", 7), ("UENR2025002", 3)]


def test_nearby_properties(spark, seed):
    rows = E.nearby_properties(spark, seed, -0.186964, 5.603717, 5000).collect()
    assert len(rows) == 1 and round(rows[0].distance_m, 2) == 2669.94
    assert rows[0].city == "Accra"


def test_search_properties(spark, seed):
    rows = E.search_properties(spark, seed, "garden modern").collect()
    assert len(rows) == 1
    assert rows[0].score == pytest.approx(2 * math.log(4 / 3))
