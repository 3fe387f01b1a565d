"""Student-portal reports and lookups.

Enrollments may arrive twice (identical rows under one id) and count once.
The course, section and term tables stay small as enrollments grow, so joins
to them are planned by their measured size (broadcast when small) while the
enrollment and student tables are joined by shuffling on student id.  A few
sections hold most enrollments; nothing here partitions or windows by
section, so those hot sections do not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.operators.dedup import distinct_by_key
from trestle.sources.readers import read_table


def _students_by_number(spark: SparkSession, tables_dir: str, student_no: str | None) -> DataFrame:
    students = read_table(spark, tables_dir, "students")
    if student_no is not None:
        return students.where(F.col("student_no") == student_no)
    # Default: the student number held by the student with the smallest id.
    first = students.agg(F.min_by("student_no", "id").alias("student_no"))
    return students.join(first, "student_no", "left_semi")


def _term_sections(spark: SparkSession, tables_dir: str, term: str | None = None) -> DataFrame:
    """Sections with their term name and course fields (small tables)."""
    terms = read_table(spark, tables_dir, "terms")
    if term is not None:
        terms = terms.where(F.col("name") == term)
    terms = terms.select(F.col("id").alias("term_id"), F.col("name").alias("term"))
    courses = read_table(spark, tables_dir, "courses").select(
        F.col("id").alias("course_id"), "code", "title", "credit_hours")
    sections = read_table(spark, tables_dir, "sections").select(
        F.col("id").alias("section_id"), "course_id", "term_id", "section_code", "schedule", "room")
    return sections.join(terms, "term_id").join(courses, "course_id")


def student_schedule(spark: SparkSession, tables_dir: str, student_no: str | None = None,
                     term: str = "2025 Spring") -> DataFrame:
    """One student's sections in one term, by course code.

    ``student_no`` defaults to the number of the student with the smallest id;
    several students sharing a number are all included.
    """
    students = _students_by_number(spark, tables_dir, student_no).select(
        F.col("id").alias("student_id"), "full_name")
    enrollments = read_table(spark, tables_dir, "enrollments").select(
        F.col("id").alias("enrollment_id"), "student_id", "section_id")
    mine = distinct_by_key(enrollments.join(students, "student_id"), "enrollment_id")
    return (
        mine.join(_term_sections(spark, tables_dir, term), "section_id")
        .select("enrollment_id", "full_name", "term", "code", "title", "section_code",
                "schedule", "room")
        .orderBy("code", "section_code", "enrollment_id")
    )


def course_roster(spark: SparkSession, tables_dir: str, section_id: int = 1) -> DataFrame:
    """Students enrolled in one section, by name as stored (code-point order)."""
    enrollments = read_table(spark, tables_dir, "enrollments").where(
        F.col("section_id") == section_id).select(
        F.col("id").alias("enrollment_id"), "student_id", "section_id")
    enrollments = distinct_by_key(enrollments, "enrollment_id")
    sections = read_table(spark, tables_dir, "sections").where(F.col("id") == section_id).select(
        F.col("id").alias("section_id"), "course_id", "section_code")
    courses = read_table(spark, tables_dir, "courses").select(
        F.col("id").alias("course_id"), "code", "title")
    students = read_table(spark, tables_dir, "students").select(
        F.col("id").alias("student_id"), "student_no", "full_name")
    return (
        enrollments.join(sections, "section_id").join(courses, "course_id")
        .join(students, "student_id")
        .select("enrollment_id", "code", "title", "section_code", "student_no", "full_name")
        .orderBy("full_name", "enrollment_id")
    )


def _credited_enrollments(spark: SparkSession, tables_dir: str, term: str | None) -> DataFrame:
    """(enrollment id, student id, term, credit hours), each enrollment once."""
    credits = _term_sections(spark, tables_dir, term).select("section_id", "term", "credit_hours")
    enrollments = read_table(spark, tables_dir, "enrollments").select(
        F.col("id").alias("enrollment_id"), "student_id", "section_id")
    return distinct_by_key(
        enrollments.join(credits, "section_id").select(
            "enrollment_id", "student_id", "term", "credit_hours"),
        "enrollment_id")


def term_credits(spark: SparkSession, tables_dir: str, term: str = "2025 Spring") -> DataFrame:
    """Credit hours per student in one term, largest first.

    Credits are summed per student id before the student table is joined,
    so the join sees one row per student instead of one per enrollment.
    """
    per_student = _credited_enrollments(spark, tables_dir, term).groupBy("student_id").agg(
        F.sum(F.col("credit_hours").cast("long")).alias("credit_hours"))
    students = read_table(spark, tables_dir, "students").select(
        F.col("id").alias("student_id"), "student_no", "full_name")
    return (per_student.join(students, "student_id")
            .select("student_id", "student_no", "full_name", "credit_hours")
            .orderBy(F.desc("credit_hours"), "student_id"))


def credits_all_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit hours per student and term, every term at once (students need not exist)."""
    return (_credited_enrollments(spark, tables_dir, None)
            .groupBy("student_id", "term")
            .agg(F.sum(F.col("credit_hours").cast("long")).alias("credit_hours")))


def sections_by_term_course(spark: SparkSession, tables_dir: str,
                            pairs: Sequence[tuple[int, int]] = ((4, 1), (4, 2))) -> DataFrame:
    """Sections for the listed (term_id, course_id) pairs; a pushed OR-of-AND filter."""
    cond = F.lit(False)
    for term_id, course_id in pairs:
        cond = cond | ((F.col("term_id") == int(term_id)) & (F.col("course_id") == int(course_id)))
    return read_table(spark, tables_dir, "sections").where(cond)


def enrollments_by_student(spark: SparkSession, tables_dir: str,
                           student_ids: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """All enrollments of the listed students, one row per enrollment id."""
    ids = [int(i) for i in student_ids]
    rows = read_table(spark, tables_dir, "enrollments").where(F.col("student_id").isin(ids))
    return distinct_by_key(rows, "id")


def section_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct enrolled students per section beside its capacity.

    Distinct (section, student) pairs are formed first -- a shuffle on the
    pair, even under hot sections -- then counted with a partial aggregate.
    """
    pairs = read_table(spark, tables_dir, "enrollments").select("section_id", "student_id").distinct()
    counts = pairs.groupBy("section_id").agg(F.count("student_id").alias("enrolled"))
    sections = read_table(spark, tables_dir, "sections").select(
        F.col("id").alias("section_id"), "capacity")
    return sections.join(counts, "section_id", "left").select(
        "section_id", "capacity", F.coalesce("enrolled", F.lit(0).cast("long")).alias("enrolled"))


#: Weekdays joined by slashes, one space, start and end.
DAY = "(?:mon|tue|wed|thu|fri|sat|sun)"
SCHEDULE = rf"(?i)^{DAY}(?:/{DAY})* (?:[01]\d|2[0-3]):[0-5]\d-(?:[01]\d|2[0-3]):[0-5]\d\z"


def schedule_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one student's sections that share a term and a weekday and overlap in time.

    Schedules in another form than ``Mon/Wed 10:00-11:15`` never clash.  A
    student's distinct sections are at most the fixed table of sections, and
    only those of the same term meet in the join.
    """
    text = F.trim("schedule")
    meetings = (read_table(spark, tables_dir, "sections").where(text.rlike(SCHEDULE))
                .select(F.col("id").alias("section_id"), "term_id",
                        F.split(F.lower(F.substring_index(text, " ", 1)), "/").alias("days"),
                        F.substring(F.substring_index(text, " ", -1), 1, 5).alias("start"),
                        F.substring(F.substring_index(text, " ", -1), 7, 5).alias("end"))
                .where("start < end").distinct())
    taken = (read_table(spark, tables_dir, "enrollments").select("student_id", "section_id").distinct()
             .join(meetings, "section_id"))
    a, b = taken.alias("a"), taken.alias("b")
    return (a.join(b, (F.col("a.student_id") == F.col("b.student_id")) & (F.col("a.term_id") == F.col("b.term_id"))
                   & (F.col("a.section_id") < F.col("b.section_id")) & F.arrays_overlap("a.days", "b.days")
                   & (F.col("a.start") < F.col("b.end")) & (F.col("b.start") < F.col("a.end")))
            .select("a.student_id", F.col("a.section_id").alias("section_a"),
                    F.col("b.section_id").alias("section_b"), "a.term_id"))


# SQL (DuckDB dialect) stating the same results over the raw tables.
SECTIONS_BY_TERM_COURSE_SQL = """
SELECT * FROM sections WHERE (term_id = 4 AND course_id = 1) OR (term_id = 4 AND course_id = 2)
"""

ENROLLMENTS_BY_STUDENT_SQL = """
SELECT DISTINCT ON (id) * FROM enrollments WHERE student_id IN (1, 2, 3)
"""

SECTION_FILL_SQL = """
SELECT se.id AS section_id, se.capacity, CAST(count(DISTINCT e.student_id) AS BIGINT) AS enrolled
FROM sections se LEFT JOIN enrollments e ON e.section_id = se.id
GROUP BY se.id, se.capacity
"""

SCHEDULE_CLASHES_SQL = r"""
WITH s AS (SELECT id, term_id, upper(trim(schedule, ' ')) AS t FROM sections),
m AS (SELECT DISTINCT id, term_id, string_split(split_part(t, ' ', 1), '/') AS days,
             t[-11:-7] AS starts, t[-5:] AS ends
      FROM s WHERE regexp_full_match(t, '(MON|TUE|WED|THU|FRI|SAT|SUN)(/(MON|TUE|WED|THU|FRI|SAT|SUN))* '
                                        '([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]')),
e AS (SELECT DISTINCT student_id, section_id FROM enrollments)
SELECT x.student_id, a.id AS section_a, b.id AS section_b, a.term_id
FROM e x JOIN m a ON a.id = x.section_id JOIN e y ON y.student_id = x.student_id JOIN m b ON b.id = y.section_id
WHERE a.id < b.id AND a.term_id = b.term_id AND a.starts < a.ends AND b.starts < b.ends
  AND list_has_any(a.days, b.days) AND a.starts < b.ends AND b.starts < a.ends
"""
