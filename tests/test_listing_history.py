import random

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from trestle.plans import listing_history as H
from trestle.plans.real_estate import latest_listings
from trestle.sources.readers import read_table


def test_batches_in_any_order_give_one_history(spark, odd, tmp_tables):
    versions = read_table(spark, odd, "properties")
    whole = H.add_to_history(None, versions, f"{tmp_tables}/whole")
    part, history = F.pmod(F.xxhash64("_id", "updated_at", "price"), F.lit(3)), None
    for number in (2, 0, 1):
        history = H.add_to_history(history, versions.where(part == number), f"{tmp_tables}/{number}")
    assert_same_rows(history.select(*whole.columns), [tuple(r) for r in whole.collect()])
    last = whole.where("valid_to IS NULL").select("_id", "status", "price")
    assert_same_rows(last, [tuple(r) for r in latest_listings(spark, odd).select("_id", "status", "price").collect()])


def test_middle_values_are_exact(spark):
    pick = random.Random(2)
    rows = [("a", pick.choice([-1.0, 0.0, 5.5, 100000.0, 100000.5, 1e9])) for _ in range(501)]
    rows += [("b", float(pick.randrange(10**6))) for _ in range(800)] + [("c", 7.0), ("d", 1.0), ("d", 2.0), ("e", None)]
    found = {r.key: r.middle for r in H.middle_values(spark.createDataFrame(rows, "key string, v double"), ["key"], "v").collect()}
    for key in "abcd":
        values = sorted(v for k, v in rows if k == key)
        n = len(values)
        assert found[key] == (values[(n - 1) // 2] + values[n // 2]) / 2
    assert len(found) == 4


def test_the_last_month_adds_up_to_the_listings_on_sale(spark, sf):
    on_sale = H.monthly_market_report(spark, sf).where("month = '2026-04-01'").agg(F.sum("on_sale")).first()[0]
    assert on_sale == latest_listings(spark, sf).where("status = 'FOR_SALE'").count()
