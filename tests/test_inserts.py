"""Inserts under declared rules, on the restaurant's example rows."""

import datetime as dt

import pytest

from trestle.plans.inserts import RejectedBatch, insert_rows

AS_OF = "2025-08-22T10:00:00Z"


def test_seed_inserts_get_ids_defaults_and_subtotal_rules(spark, tmp_path):
    store = str(tmp_path / "store")
    customers = spark.createDataFrame(
        [("Alice Johnson", "555-1234", "alice@example.com"), ("Bob Smith", "555-5678", "bob@example.com")],
        "name string, phone string, email string")
    got = insert_rows(spark, store, "customers", customers, mode="strict", as_of=AS_OF,
                      order_by=["name"]).collect()
    assert sorted((r.id, r.accepted) for r in got) == [(1, True), (2, True)]
    stored = {r.id: r for r in spark.read.parquet(f"{store}/customers").collect()}
    assert stored[1].name == "Alice Johnson" and stored[1].created_at == dt.datetime(2025, 8, 22, 10, 0)

    orders = spark.createDataFrame([(1, 5, None)], "customer_id long, table_number int, status string")
    insert_rows(spark, store, "dine_orders", orders.drop("status"), mode="strict", as_of=AS_OF).collect()
    order = spark.read.parquet(f"{store}/dine_orders").first()
    assert (order.id, order.status, order.subtotal_cents) == (1, "OPEN", 0)

    menu = spark.createDataFrame([("Grilled Salmon", "MAIN", 2200), ("Lemonade", "drink", 500)],
                                 "name string, category string, price_cents long")
    insert_rows(spark, store, "menu_items", menu, mode="strict", as_of=AS_OF, order_by=["price_cents"]).collect()
    cats = {r.name: (r.id, r.category, r.available) for r in spark.read.parquet(f"{store}/menu_items").collect()}
    assert cats == {"Lemonade": (1, "DRINK", True), "Grilled Salmon": (2, "MAIN", True)}


def test_strict_rejects_whole_batch_and_quarantine_splits(spark, tmp_path):
    store = str(tmp_path / "store")
    customers = spark.createDataFrame([(1, "A", "1", None), (2, "B", "2", None)],
                                      "id long, name string, phone string, email string")
    insert_rows(spark, store, "customers", customers, as_of=AS_OF).collect()
    bad = spark.createDataFrame([(3, "C", "3", None), (1, "dup", "9", None), (4, "D", "x" * 21, None)],
                                "id long, name string, phone string, email string")
    with pytest.raises(RejectedBatch):
        insert_rows(spark, store, "customers", bad, mode="strict", as_of=AS_OF)
    assert spark.read.parquet(f"{store}/customers").count() == 2
    got = {r.id: r.rules for r in insert_rows(spark, store, "customers", bad, as_of=AS_OF).collect()}
    assert got == {3: [], 1: ["check_primary_key"], 4: ["check_max_length"]}
    assert sorted(r.id for r in spark.read.parquet(f"{store}/customers").collect()) == [1, 2, 3]


def test_ids_continue_above_saved_mark(spark, tmp_path):
    store = str(tmp_path / "store")
    first = spark.createDataFrame([("A", "1"), ("B", "2")], "name string, phone string")
    insert_rows(spark, store, "customers", first, as_of=AS_OF, order_by=["name"]).collect()
    second = spark.createDataFrame([("C", "3")], "name string, phone string")
    got = [r.id for r in insert_rows(spark, store, "customers", second, as_of=AS_OF).collect()]
    assert got == [3]
