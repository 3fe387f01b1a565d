import datetime as dt

import pytest

from tests.oracle import assert_same_rows, duck_rows
from trestle.plans import student_portal as S
from trestle.sources.catalog import SCHEMAS


@pytest.mark.parametrize("fn,sql,ordered", [
    (S.sections_by_term_course, S.SECTIONS_BY_TERM_COURSE_SQL, False),
    (S.enrollments_by_student, S.ENROLLMENTS_BY_STUDENT_SQL, False),
    (S.section_fill, S.SECTION_FILL_SQL, False),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql_statement(spark, request, which, fn, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(fn(spark, tables), duck_rows(sql, tables), ordered=ordered)


@pytest.fixture()
def portal(spark, tmp_tables):
    """Three made-up students, three courses, four sections in two terms; enrollment 1 was sent twice."""
    day, later = dt.date(2025, 1, 10), dt.date(2025, 8, 10)
    tables = {
        "students": [(1, "U1", "Ann", None, day), (2, "U2", "Ben", None, day), (3, "U3", "Amy", None, day)],
        "terms": [(1, "2025 Spring", day, later), (2, "2025 Fall", later, later)],
        "courses": [(1, 1, "MTH200", "Algebra", 4), (2, 1, "ART100", "Drawing", 2), (3, 1, "BIO114", "Cells", 3)],
        "sections": [(1, 1, 1, "A", None, 30, "Mon", "R1"), (2, 2, 1, "B", None, 30, None, None),
                     (3, 3, 1, "A", None, 30, None, "R3"), (4, 1, 2, "A", None, 30, None, None)],
        "enrollments": [(1, 1, 1, day, None), (1, 1, 1, day, None), (2, 1, 2, day, "A"), (3, 2, 1, day, None),
                        (4, 3, 1, day, None), (5, 2, 3, day, None), (6, 1, 4, later, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_tables}/{name}.parquet")
    return tmp_tables


def test_reports_equal_answers_worked_out_by_hand(spark, portal):
    schedule = S.student_schedule(spark, portal).collect()
    assert [(r.enrollment_id, r.full_name, r.code, r.schedule) for r in schedule] == [
        (2, "Ann", "ART100", None), (1, "Ann", "MTH200", "Mon")]
    roster = S.course_roster(spark, portal).collect()
    assert [(r.enrollment_id, r.full_name) for r in roster] == [(4, "Amy"), (1, "Ann"), (3, "Ben")]
    credits = S.term_credits(spark, portal).collect()
    assert [(r.student_id, r.credit_hours) for r in credits] == [(2, 7), (1, 6), (3, 4)]
    every = {(r.student_id, r.term): r.credit_hours for r in S.credits_all_terms(spark, portal).collect()}
    assert every == {(1, "2025 Spring"): 6, (2, "2025 Spring"): 7, (3, "2025 Spring"): 4, (1, "2025 Fall"): 4}
