"""Constraint reports, key changes and ids against the SQL that states their results."""

import pytest

from tests.oracle import assert_same_rows, duck_rows
from trestle.plans import changes as CH
from trestle.plans import checks as K
from trestle.plans import customers as CU
from trestle.plans import documents as P
from trestle.plans import foreign_keys as FK
from trestle.plans import listing_history as H
from trestle.plans import loading as L
from trestle.plans import maintenance as M
from trestle.plans import real_estate as E
from trestle.plans import restaurant as R
from trestle.plans import student_portal as S
from trestle.plans import student_records as SR


@pytest.mark.parametrize("fn,sql", [
    (K.check_unsigned, K.CHECK_UNSIGNED_SQL),
    (K.check_enum, K.CHECK_ENUM_SQL),
    (K.check_primary_key, K.CHECK_PRIMARY_KEY_SQL),
    (K.check_unique, K.CHECK_UNIQUE_SQL),
    (K.check_unique_composite, K.CHECK_UNIQUE_COMPOSITE_SQL),
    (K.check_foreign_key, K.CHECK_FOREIGN_KEY_SQL),
    (K.check_predicate, K.CHECK_PREDICATE_SQL),
    (K.check_max_length, K.CHECK_MAX_LENGTH_SQL),
    (CH.delete_restrict_customers, CH.DELETE_RESTRICT_CUSTOMERS_SQL),
    (CH.delete_cascade_orders, CH.DELETE_CASCADE_ORDERS_SQL),
    (CH.delete_cascade_students, CH.DELETE_CASCADE_STUDENTS_SQL),
    (CH.delete_set_null_instructors, CH.DELETE_SET_NULL_INSTRUCTORS_SQL),
    (CH.delete_departments, CH.DELETE_DEPARTMENTS_SQL),
    (CH.update_cascade_customer_keys, CH.UPDATE_CASCADE_CUSTOMER_KEYS_SQL),
    (P.assign_document_ids, P.ASSIGN_DOCUMENT_IDS_SQL),
    (P.validate_pattern, P.VALIDATE_PATTERN_SQL),
    (P.validate_min_length, P.VALIDATE_MIN_LENGTH_SQL),
    (P.validate_enum, P.VALIDATE_ENUM_SQL),
    (P.validate_minimum, P.VALIDATE_MINIMUM_SQL),
    (P.validate_required, P.VALIDATE_REQUIRED_SQL),
    (P.validate_types, P.VALIDATE_TYPES_SQL),
    (P.validate_array, P.VALIDATE_ARRAY_SQL),
    (P.load_estate_documents, P.LOAD_ESTATE_DOCUMENTS_SQL),
    (P.validate_nested, P.VALIDATE_NESTED_SQL),
    (P.validate_geo_point, P.VALIDATE_GEO_POINT_SQL),
    (P.check_user_email, P.CHECK_USER_EMAIL_SQL),
    (P.parse_document_times, P.PARSE_DOCUMENT_TIMES_SQL),
    (P.viewing_offsets, P.VIEWING_OFFSETS_SQL),
    (M.refresh_subtotals, M.REFRESH_SUBTOTALS_SQL),
    (L.quarantine_order_lines, L.QUARANTINE_ORDER_LINES_SQL),
    (L.load_restaurant_tables, L.LOAD_RESTAURANT_TABLES_SQL),
    (L.load_student_portal_tables, L.LOAD_STUDENT_PORTAL_TABLES_SQL),
    (K.check_not_null, K.CHECK_NOT_NULL_SQL),
    (M.ingest_order_lines, M.INGEST_ORDER_LINES_SQL),
    (E.text_postings, E.TEXT_POSTINGS_SQL),
    (E.search_properties, E.SEARCH_PROPERTIES_SQL),
    (M.typed_load, M.TYPED_LOAD_SQL),
    (M.clustered_write, M.CLUSTERED_WRITE_SQL),
    (R.collated_customer_lookup, R.COLLATED_CUSTOMER_LOOKUP_SQL),
    (M.distinct_order_lines, M.DISTINCT_ORDER_LINES_SQL),
    (FK.delete_by_foreign_keys, FK.DELETE_BY_FOREIGN_KEYS_SQL),
    (FK.update_by_foreign_keys, FK.UPDATE_BY_FOREIGN_KEYS_SQL),
    (R.items_ordered_together, R.ITEMS_ORDERED_TOGETHER_SQL),
    (R.restaurant_daily_summary, R.RESTAURANT_DAILY_SUMMARY_SQL),
    (S.schedule_clashes, S.SCHEDULE_CLASHES_SQL),
    (E.merge_listing_batch, E.MERGE_LISTING_BATCH_SQL),
    (E.comparable_sales, E.COMPARABLE_SALES_SQL),
    (P.listing_leads, P.LISTING_LEADS_SQL),
    (H.listing_history, H.LISTING_HISTORY_SQL),
    (H.monthly_market_report, H.MONTHLY_MARKET_REPORT_SQL),
    (CU.guest_briefing, CU.GUEST_BRIEFING_SQL),
    (SR.student_transcripts, SR.STUDENT_TRANSCRIPTS_SQL),
    (SR.admit_students, SR.ADMIT_STUDENTS_SQL),
    (SR.section_waitlists, SR.SECTION_WAITLISTS_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql_statement(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(fn(spark, tables), duck_rows(sql, tables))


@pytest.mark.parametrize("fn,sql", [
    (P.property_inquiry_timeline, P.PROPERTY_INQUIRY_TIMELINE_SQL),
    (P.agent_schedule, P.AGENT_SCHEDULE_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_ordered_timelines_match_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(fn(spark, tables), duck_rows(sql, tables), ordered=True)
