import pytest

from tests.oracle import assert_same_rows, duck_rows
from trestle.plans import restaurant as R


@pytest.mark.parametrize("fn,sql,ordered", [
    (R.revenue_by_category, R.REVENUE_BY_CATEGORY_SQL, True),
    (R.menu_item_sales, R.MENU_ITEM_SALES_SQL, False),
    (R.order_totals, R.ORDER_TOTALS_SQL, False),
    (R.subtotal_audit, R.SUBTOTAL_AUDIT_SQL, False),
    (R.customer_history, R.CUSTOMER_HISTORY_SQL, True),
    (R.menu_item_lines, R.MENU_ITEM_LINES_SQL, False),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql_statement(spark, request, which, fn, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(fn(spark, tables), duck_rows(sql, tables), ordered=ordered)


def test_revenue_plan_broadcasts_menu_and_prunes_columns(spark, sf):
    plan = R.revenue_by_category(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ReadSchema: struct<id:bigint,menu_item_id:bigint,qty:int,unit_price_cents:bigint>" in plan


def test_collated_lookup_ignores_case_and_accents(spark, tmp_tables):
    import datetime as dt
    rows = [(1, "Renée Kalo", "1", None, dt.datetime(2024, 1, 1)),
            (2, "RENEE KALO", "2", "a@b.c", dt.datetime(2024, 1, 1)),
            (3, " Renee Kalo", "3", None, dt.datetime(2024, 1, 1)),
            (4, "Renee Kal", "4", None, dt.datetime(2024, 1, 1))]
    from trestle.sources.catalog import CUSTOMERS
    spark.createDataFrame(rows, CUSTOMERS.schema).write.parquet(f"{tmp_tables}/customers.parquet")
    got = sorted(r.id for r in R.collated_customer_lookup(spark, tmp_tables, "renee kalo").collect())
    assert got == [1, 2]
    got2 = sorted(r.id for r in R.collated_customer_lookup(spark, tmp_tables, "RENÉE KALO").collect())
    assert got2 == got


def test_wall_clock_jobs_ignore_session_time_zone(spark, sf):
    utc = sorted(map(tuple, R.todays_reservations(spark, sf).collect()))
    hist = [tuple(r) for r in R.customer_history(spark, sf).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(map(tuple, R.todays_reservations(spark, sf).collect())) == utc
        assert [tuple(r) for r in R.customer_history(spark, sf).collect()] == hist
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reservations_of_a_day_by_hand(spark, tmp_tables):
    """Made-up reservations around both ends of a day, one sent twice and one without a customer."""
    import datetime as dt
    from trestle.sources.catalog import CUSTOMERS, SCHEMAS
    day = dt.datetime(2024, 5, 2)
    spark.createDataFrame([(1, "Ann", "1", None, day), (2, "Ben", "2", None, day)], CUSTOMERS.schema).write.parquet(f"{tmp_tables}/customers.parquet")
    late = day + dt.timedelta(hours=23, minutes=59, seconds=59)
    rows = [(10, 1, day, 2, "BOOKED", day), (10, 1, day, 2, "BOOKED", day), (11, 2, late, 4, "CANCELLED", day), (12, 3, day, 2, "BOOKED", day),
            (13, 1, day + dt.timedelta(days=1), 2, "BOOKED", day), (14, 1, day - dt.timedelta(seconds=1), 2, "BOOKED", day)]
    spark.createDataFrame(rows, SCHEMAS["reservations"]).write.parquet(f"{tmp_tables}/reservations.parquet")
    found = sorted(tuple(r) for r in R.todays_reservations(spark, tmp_tables, "2024-05-02").collect())
    assert found == [(10, "Ann", day, 2, "BOOKED"), (11, "Ben", late, 4, "CANCELLED")]
