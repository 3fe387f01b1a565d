import datetime as dt

from trestle.operators import line_store as S
from trestle.plans.inserts import current_orders, insert_rows
from trestle.sources.catalog import SCHEMAS

LINES = "id long, order_id long, menu_item_id long, qty int, unit_price_cents long"


def test_batches_read_only_their_orders_buckets_and_shuffle_no_stored_line(spark, tmp_tables):
    first = spark.createDataFrame([(k, k % 200, k, 1, 10) for k in range(1000)], LINES)
    assert S.add_lines(spark, tmp_tables, first, 8).where("total_cents = 50").count() == 200
    batch = spark.createDataFrame([(2000, 7, 1, 2, 100), (2001, 900, 1, 1, None), (7, 7, 7, 1, 10)], LINES)
    for _ in range(2):  # a batch that comes again changes nothing
        assert {r.order_id: r.total_cents for r in S.add_lines(spark, tmp_tables, batch, 8).collect()} == {7: 250, 900: 0}
    table = S.open_lines(spark, tmp_tables, 8)
    assert spark.table(table).count() == 1002
    plan = S.lines_of(spark, table, batch.select("order_id").distinct()).groupBy("order_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 2 out of 8" in plan and "Exchange" not in plan


def test_inserted_lines_refresh_their_orders(spark, tmp_path):
    store, as_of = str(tmp_path), "2025-08-22T10:00:00Z"
    at = dt.datetime(2025, 1, 1)
    spark.createDataFrame([(1, "A", "1", None, at)], SCHEMAS["customers"]).write.parquet(f"{store}/customers")
    spark.createDataFrame([(1, "Soup", "MAIN", 500, True, at), (2, "Tea", "DRINK", 200, True, at)], SCHEMAS["menu_items"]).write.parquet(f"{store}/menu_items")
    spark.createDataFrame([(1, 1, 5, "OPEN", 0, at), (2, 1, 5, "OPEN", 77, at)], SCHEMAS["dine_orders"]).write.parquet(f"{store}/dine_orders")
    for lines in ([(1, 1, 2, 500)], [(1, 2, 1, 200), (1, 1, 9, 500), (3, 1, 1, 500)]):
        batch = spark.createDataFrame(lines, "order_id long, menu_item_id long, qty int, unit_price_cents long")
        insert_rows(spark, store, "order_items", batch, as_of=as_of)
    assert {r.id: r.subtotal_cents for r in current_orders(spark, store).collect()} == {1: 1200, 2: 77}
