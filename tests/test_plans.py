"""Physical plans: filters reach the scan, no cartesian products, no global windows."""

import pytest

from trestle.operators import constraints as C
from trestle.operators.dedup import distinct_by_key
from trestle.operators.subtotals import refresh_subtotals
from trestle.sources.catalog import TABLES
from trestle.sources.readers import read_table
from trestle.plans import checks as K
from trestle.plans import customers as G
from trestle.plans import documents as P
from trestle.plans import inserts as N
from trestle.plans import loading as L
from trestle.plans import maintenance as M
from trestle.plans import real_estate as E
from trestle.plans import restaurant as R
from trestle.plans import student_portal as S
from trestle.sources import readers

READ_ONLY_JOBS = [
    R.revenue_by_category, R.todays_reservations, R.menu_item_sales, R.order_totals,
    R.subtotal_audit, R.customer_history, R.collated_customer_lookup, R.menu_item_lines,
    S.student_schedule, S.course_roster, S.term_credits, S.credits_all_terms,
    S.sections_by_term_course, S.enrollments_by_student, S.section_fill,
    E.nearby_properties, E.geo_distance, E.listing_filter, E.city_filter,
    readers.collection_scan, K.check_not_null, K.check_primary_key, K.check_unique,
    K.check_unique_composite, K.check_foreign_key, K.check_predicate, K.check_enum,
    K.check_max_length, K.check_unsigned, P.validate_types, P.check_user_email,
    P.property_inquiry_timeline, P.agent_schedule, P.viewing_offsets,
]


def plan_of(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda f: f.__name__)
def test_no_cartesian_or_global_window(spark, sf, job):
    plan = plan_of(job(spark, sf))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not ("Window" in plan and "SinglePartition" in plan)


def test_day_filter_reaches_scan(spark, sf):
    plan = plan_of(R.todays_reservations(spark, sf, "2025-03-14"))
    assert "PushedFilters: [IsNotNull(reserved_at), GreaterThanOrEqual(reserved_at,2025-03-14T00:00)" in plan


def test_lookup_filters_reach_scan(spark, sf):
    assert "In(menu_item_id, [1,2,3])" in plan_of(R.menu_item_lines(spark, sf, [1, 2, 3]))
    assert "EqualTo(section_id,1)" in plan_of(S.course_roster(spark, sf, 1))
    plan = plan_of(R.customer_history(spark, sf, 5))
    assert "EqualTo(customer_id,5)" in plan and "GreaterThanOrEqual(created_at" in plan


def test_projection_is_pruned(spark, sf):
    plan = plan_of(E.geo_distance(spark, sf, 0.0, 0.0))
    assert "description" not in plan and "amenities" not in plan


def _skewed_lines(spark, root):
    """Order lines where one menu item carries a third of all lines (made up for the test)."""
    from pyspark.sql import functions as F
    from trestle.sources.catalog import SCHEMAS
    lines = spark.range(0, 30000).select(
        F.col("id"), (F.col("id") % 5000).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2).alias("menu_item_id"),
        F.lit(1).cast("int").alias("qty"), F.lit(100).cast("long").alias("unit_price_cents"))
    lines.write.parquet(f"{root}/order_items.parquet")
    menu = [(i, f"item {i}", "MAIN", 100, True, None) for i in range(1, 100)]
    spark.createDataFrame(menu, SCHEMAS["menu_items"]).write.parquet(f"{root}/menu_items.parquet")


def test_hot_menu_item_is_pre_aggregated(spark, tmp_tables):
    _skewed_lines(spark, tmp_tables)
    df = R.menu_item_sales(spark, tmp_tables)
    plan = plan_of(df)
    # the per-item sums are computed partially inside each task before the shuffle
    assert "partial_sum" in plan and "partial_count" in plan
    rows = {r.menu_item_id: r.lines for r in df.collect()}
    assert rows[1] == 10000 and sum(rows.values()) == 30000


def test_repeated_emails_use_grouping_not_windows(spark, sf):
    plan = plan_of(P.check_user_email(spark, sf))
    assert "Window" not in plan and "HashAggregate" in plan
    plan = plan_of(K.check_unique(spark, sf))
    assert "Window" not in plan


def test_documents_are_parsed_once(spark, sf):
    plan = plan_of(P.validate_pattern(spark, sf))
    assert plan.count("parseJson(body") == plan.count("FileScan parquet") == 2  # users and inquiries, each read for itself


def rows_joined(df):
    """The most rows that any join made while ``df`` was computed."""
    def walk(plan):
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk(plan.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(plan.plan())
        elif "Join" in name:
            yield plan.metrics().apply("numOutputRows").value()
        for n in range(plan.children().size()):
            yield from walk(plan.children().apply(n))

    df.collect()
    return max(walk(df._jdf.queryExecution().executedPlan()))


def test_listings_on_sale_meet_only_near_sold_ones(spark, tmp_tables):
    (spark.range(1800).selectExpr(
        "CAST(id AS string) AS _id", "'a' AS title", "'HOUSE' AS type", "if(id % 2 = 0, 'SOLD', 'FOR_SALE') AS status",
        "1.0D AS price", "TIMESTAMP '2025-01-01 00:00:00' AS created_at",
        "named_struct('type', 'Point', 'coordinates', array(0.001D * (id div 2 % 30) + 0.0003D * (id % 2), "
        "0.001D * (id div 60))) AS location")
     .write.parquet(f"{tmp_tables}/properties.parquet"))
    assert rows_joined(E.comparable_sales(spark, tmp_tables)) <= 20 * 900


def lines_of(spark, sf):
    return read_table(spark, sf, "order_items")


@pytest.mark.parametrize("job", [
    lambda spark, sf: distinct_by_key(lines_of(spark, sf)),
    lambda spark, sf: G.guest_briefing(spark, sf),
    lambda spark, sf: refresh_subtotals(read_table(spark, sf, "dine_orders"), None, lines_of(spark, sf)),
    lambda spark, sf: K.check_primary_key(spark, sf),
    lambda spark, sf: L.line_verdicts(lines_of(spark, sf), *[
        read_table(spark, sf, name).selectExpr("id AS key") for name in ("dine_orders", "menu_items")]),
    lambda spark, sf: M.ingest_verdicts(lines_of(spark, sf), *[
        read_table(spark, sf, name) for name in ("dine_orders", "menu_items")]),
    lambda spark, sf: C.with_verdicts(lines_of(spark, sf), TABLES["order_items"], []),
], ids=["distinct", "briefing", "refresh", "primary_key", "quarantine", "ingest", "insert"])
def test_lines_are_dealt_out_before_they_are_compared(spark, sf, job):
    plan = plan_of(job(spark, sf)).splitlines()
    scans = [n for n, line in enumerate(plan) if "Scan" in line and "order_items.parquet" in line]
    assert scans
    for scan in scans:
        exchange = next(n for n in range(scan, -1, -1) if "Exchange" in plan[n])
        assert "REPARTITION_BY_NUM" in plan[exchange]
        assert not any("Aggregate" in line for line in plan[exchange:scan])


@pytest.mark.parametrize("job", [
    lambda spark, store, lines, ids: N.insert_verdicts(spark, store, "order_items", lines),
    lambda spark, store, lines, ids: C.with_verdicts(lines, TABLES["order_items"], [], parents={"order_id": ids}),
], ids=["insert", "parents"])
def test_keys_meet_in_all_shuffle_partitions(spark, tmp_tables, job):
    ids = spark.range(400).selectExpr("id AS key")
    lines = spark.range(400).selectExpr("id", "id AS order_id", "id AS menu_item_id", "1 AS qty", "5L AS unit_price_cents")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = job(spark, tmp_tables, lines, ids)
        assert len(judged.collect()) == 400
        assert "coalesced" not in plan_of(judged)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
