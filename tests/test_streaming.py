"""Streams over landed files equal the batch jobs, including across a restart."""

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_rows
from trestle.plans import documents as P
from trestle.plans import maintenance as M
from trestle.plans import restaurant as R
from trestle.sources.readers import read_table
from trestle.streaming.customer_totals import CUSTOMER_TOTALS_SQL, customer_totals, start_customer_stream
from trestle.streaming.documents import loaded_verdicts, start_document_stream
from trestle.streaming.revenue import current_revenue, start_revenue_stream
from trestle.streaming.subtotals import current_orders, start_subtotal_stream


def land(df, landing, key, lo, hi, order=None):
    part = df.where((F.col(key) >= lo) & (F.col(key) < hi))
    if order:
        part = part.orderBy(order)
    part.coalesce(1).write.mode("append").parquet(landing)


def verdict_rows(df):
    return sorted((r.doc_seq, r.collection, r._id, r.accepted,
                   tuple(r.rules) if r.rules is not None else None) for r in df.collect())


def test_subtotal_stream_survives_restart_and_resent_lines(spark, sf, tmp_path):
    lines = read_table(spark, sf, "order_items")
    orders = read_table(spark, sf, "dine_orders")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    hi = lines.agg(F.max("id")).first()[0] + 1
    land(lines, landing, "id", 0, hi // 2)
    start_subtotal_stream(spark, landing, orders, out, ckpt).awaitTermination()
    land(lines, landing, "id", hi // 2, hi)
    land(lines, landing, "id", 0, hi // 4)  # a resent chunk arrives again later
    start_subtotal_stream(spark, landing, orders, out, ckpt).awaitTermination()
    got = sorted(map(tuple, current_orders(spark, orders, out).collect()))
    want = sorted(map(tuple, M.refresh_subtotals(spark, sf, out_dir=str(tmp_path / "b")).collect()))
    assert got == want


def test_revenue_stream_equals_batch(spark, sf, tmp_path):
    lines = read_table(spark, sf, "order_items")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    hi = lines.agg(F.max("id")).first()[0] + 1
    for i in range(3):
        land(lines, landing, "id", i * hi // 3, (i + 1) * hi // 3)
    land(lines, landing, "id", 0, hi // 3)
    start_revenue_stream(spark, landing, read_table(spark, sf, "menu_items"), out, ckpt).awaitTermination()
    assert [tuple(r) for r in current_revenue(spark, out).collect()] == \
        [tuple(r) for r in R.revenue_by_category(spark, sf).collect()]


def test_document_stream_restart_equals_batch_load(spark, sf, tmp_path):
    docs = read_table(spark, sf, "estate_docs")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    hi = docs.agg(F.max("doc_seq")).first()[0] + 1
    land(docs, landing, "doc_seq", 0, hi // 3, "doc_seq")
    start_document_stream(spark, landing, out, ckpt).awaitTermination()
    land(docs, landing, "doc_seq", hi // 3, hi, "doc_seq")
    start_document_stream(spark, landing, out, ckpt).awaitTermination()
    got = verdict_rows(loaded_verdicts(spark, out))
    want = verdict_rows(P.load_estate_documents(spark, sf, str(tmp_path / "batch")))
    assert got == want


def test_customer_totals_do_not_depend_on_what_arrives_first(spark, sf, tmp_path):
    orders, lines = read_table(spark, sf, "dine_orders"), read_table(spark, sf, "order_items")
    expected = duck_rows(CUSTOMER_TOTALS_SQL, sf)
    last = orders.agg(F.max("id")).first()[0] + 1
    for first in ("lines", "orders"):
        folder = tmp_path / first
        at = [str(folder / name) for name in ("orders", "lines", "out", "progress")]
        land(orders, at[0], "id", 0, 0 if first == "lines" else last)
        land(lines, at[1], "order_id", 0, last // 2 if first == "lines" else 0)
        start_customer_stream(spark, *at).awaitTermination()
        land(orders, at[0], "id", 0, last)  # arrives a second time where orders came first
        land(lines, at[1], "order_id", 0, 10 * last)
        start_customer_stream(spark, *at).awaitTermination()
        assert_same_rows(customer_totals(spark, at[2]), expected)
