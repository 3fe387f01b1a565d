import datetime as dt
import random

from tests.oracle import assert_same_rows, duck_rows
from trestle.operators.components import connected_components
from trestle.plans import customers as C
from trestle.sources.catalog import TABLES

DAY = dt.datetime(2024, 1, 1)


def write_restaurant(spark, folder, customers, references):
    """Made-up customers (id, email, phone) and one reservation and order for each reference."""
    spark.createDataFrame([(i, f"name {i}", phone, email, DAY) for i, email, phone in customers],
                          TABLES["customers"].schema).repartition(3).write.parquet(f"{folder}/customers.parquet")
    spark.createDataFrame([(k, c, DAY, 2, "BOOKED", DAY) for k, c in enumerate(references)],
                          TABLES["reservations"].schema).write.parquet(f"{folder}/reservations.parquet")
    spark.createDataFrame([(k, c, None, "OPEN", 0, DAY) for k, c in enumerate(references)],
                          TABLES["dine_orders"].schema).write.parquet(f"{folder}/dine_orders.parquet")


def test_components_equal_plain_search(spark):
    pick = random.Random(3)
    edges = [(pick.randrange(400), pick.randrange(400)) for _ in range(180)]
    edges += [(k, k + 1) for k in range(1000, 1100)] + [(5000, k) for k in range(4000, 4300)] + [(7, 7)]
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: root(n) for n in parent if any(n in e and e[0] != e[1] for e in edges)}


def test_chains_of_contacts_become_one_person(spark, tmp_tables):
    customers = [(9, "Zoë@x.y", "1"), (4, "zoe@X.Y", "2"), (7, None, "2"), (3, "", " "), (5, "", " "), (6, None, None),
                 (8, " zoe@x.y", None), (12, "2", None)]
    write_restaurant(spark, tmp_tables, customers, [9, 7, 7, 3, 404])
    found = C.merge_duplicate_customers(spark, tmp_tables, f"{tmp_tables}/merged")
    expected = {3: 3, 4: 4, 5: 5, 6: 6, 7: 4, 8: 8, 9: 4, 12: 12}
    assert {r.id: r.keep_id for r in found.collect()} == expected
    merged = f"{tmp_tables}/merged"
    assert sorted(r.id for r in spark.read.parquet(f"{merged}/customers.parquet").collect()) == [3, 4, 5, 6, 8, 12]
    for name in ("reservations", "dine_orders"):
        assert [r.customer_id for r in spark.read.parquet(f"{merged}/{name}.parquet").orderBy("id").collect()] == [4, 4, 4, 3, 404]
    again = C.merge_duplicate_customers(spark, merged, f"{tmp_tables}/again")
    assert again.where("id <> keep_id").count() == 0
    assert_same_rows(spark.read.parquet(f"{tmp_tables}/again/reservations.parquet"),
                     [tuple(r) for r in spark.read.parquet(f"{merged}/reservations.parquet").collect()])


def test_a_contact_that_many_share_makes_few_links(spark, tmp_tables):
    write_restaurant(spark, tmp_tables, [(k, "desk@x.y", str(k // 2)) for k in range(3000)], [5])
    assert C.merge_duplicate_customers(spark, tmp_tables).where("keep_id = 0").count() == 3000


def test_merged_customers_match_sql(spark, sf, odd):
    for tables in (sf, odd):
        assert_same_rows(C.merge_duplicate_customers(spark, tables), duck_rows(C.MERGE_DUPLICATE_CUSTOMERS_SQL, tables))


def test_briefing_counts_the_start_but_not_the_end_of_a_period(spark, tmp_tables):
    """Made-up visits of one customer: exactly 90 days before, one microsecond earlier, at the same time, and after."""
    at, day = dt.datetime(2024, 6, 1, 19), dt.timedelta(days=1)
    times = {1: at, 2: at - 90 * day, 3: at - 90 * day - dt.timedelta(microseconds=1), 4: at, 5: at + day}
    spark.createDataFrame([(k, 1, t, 2, "BOOKED", DAY) for k, t in times.items()], TABLES["reservations"].schema).write.parquet(f"{tmp_tables}/reservations.parquet")
    utc = at.replace(tzinfo=dt.timezone.utc)
    spark.createDataFrame([(1, 1, None, "PAID", 0, utc - day), (2, 1, None, "PAID", 0, utc), (3, 2, None, "PAID", 0, utc - day)],
                          TABLES["dine_orders"].schema).write.parquet(f"{tmp_tables}/dine_orders.parquet")
    spark.createDataFrame([(1, 1, 1, 3, 100), (1, 1, 1, 3, 100), (2, 1, 1, 1, None), (3, 2, 1, 1, 7)],
                          TABLES["order_items"].schema).write.parquet(f"{tmp_tables}/order_items.parquet")
    found = {r.id: tuple(r)[2:] for r in C.guest_briefing(spark, tmp_tables).collect()}
    assert found[1] == found[4] == (1, 1, 300, at - day)
    assert found[5] == (2, 2, 307, at) and found[3] == (0, 0, 0, None) and found[2] == (1, 0, 0, times[3])
