"""Transcripts, admissions and waiting lists of the student portal."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.operators.ids import assign_ids
from trestle.plans.loading import LOAD_STUDENT_PORTAL_TABLES_SQL, load_student_portal_tables
from trestle.session import new_work_dir
from trestle.sources.readers import read_table

#: Points of a grade; any other grade counts as none.
GRADE_POINTS = {"A": 4.0, "A-": 3.7, "B+": 3.3, "B": 3.0, "B-": 2.7, "C+": 2.3, "C": 2.0, "C-": 1.7, "D+": 1.3,
                "D": 1.0, "F": 0.0}

#: The values that a student's number and email must not share with others, in the order they are reported.
TAKEN = ("email", "student_no")

#: Values of an intake that are looked up in the stored table's files by themselves; more are joined.
LOOKED_UP = 1000


def student_transcripts(spark: SparkSession, tables_dir: str, points: Mapping[str, float] = GRADE_POINTS,
                        out_dir: str | None = None) -> DataFrame:
    """Credits and grade averages of every student and term, and the average up to that term.

    Loads the raw tables into a clean store below ``out_dir``, rejected rows beside
    it, and reads the accepted ones.  Averages weigh by credit hours.
    """
    path = out_dir or new_work_dir(spark, "student_transcripts")
    load_student_portal_tables(spark, tables_dir, path)
    terms, courses, sections, enrollments = (spark.read.parquet(f"{path}/{name}")
                                             for name in ("terms", "courses", "sections", "enrollments"))
    taught = (sections.join(courses.select(F.col("id").alias("course_id"), "credit_hours"), "course_id")
              .join(terms.select(F.col("id").alias("term_id"), "start_date"), "term_id")
              .select(F.col("id").alias("section_id"), "term_id", "start_date",
                      F.col("credit_hours").cast("bigint").alias("hours")))
    grades = spark.createDataFrame(list(points.items()), "label string, points double")
    rows = (enrollments.join(taught, "section_id")
            .join(F.broadcast(grades), F.upper(F.trim("grade")) == F.col("label"), "left"))
    per_term = rows.groupBy("student_id", "term_id", "start_date").agg(
        F.sum("hours").alias("credit_hours"),
        F.sum(F.when(F.col("points") > 0, F.col("hours")).otherwise(0)).alias("earned_hours"),
        F.sum(F.when(F.col("points").isNotNull(), F.col("hours"))).alias("graded"),
        F.sum(F.col("points") * F.col("hours")).alias("weighed"))
    so_far = Window.partitionBy("student_id").orderBy("start_date", "term_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_term.select(
        "student_id", "term_id", "credit_hours", "earned_hours", F.try_divide("weighed", "graded").alias("gpa"),
        F.try_divide(F.sum("weighed").over(so_far), F.sum("graded").over(so_far)).alias("cumulative_gpa"))


def write_students(students: DataFrame, path: str) -> None:
    """Write students ordered by number, with Bloom filters that tell which files can't hold a number or email."""
    writer = students.repartitionByRange("student_no", "id").sortWithinPartitions("student_no",
                                                                                  "id").write.mode("errorifexists")
    for column in TAKEN:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)


def holders(stored: DataFrame, intake: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` in ``intake`` that ``stored`` holds, once each.

    The values of a small intake become a filter on the stored files, which skips
    all that cannot hold one of them.
    """
    values = intake.where(F.col(column).isNotNull()).select(column).distinct()
    few = [row[0] for row in values.limit(LOOKED_UP + 1).collect()]
    found = stored.where(F.col(column).isin(few)) if len(few) <= LOOKED_UP else stored.join(values, column, "left_semi")
    return found.select(column).distinct()


def judge_intake(stored: DataFrame, intake: DataFrame) -> DataFrame:
    """``intake`` with ``taken``: the columns whose value a stored student or a new one with a smaller id holds."""
    for column in TAKEN:
        first = intake.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.min("id").alias("first"))
        held = holders(stored, intake, column).select(F.col(column).alias("held"))
        first = first.join(held, F.col("value") == F.col("held"), "left").select(
            "value", F.when(F.col("held").isNull(), F.col("first")).alias("free_for"))
        intake = (intake.join(first, F.col(column) == F.col("value"), "left")
                  .withColumn(f"taken_{column}",
                              F.when(F.col("value").isNotNull() & ~F.col("id").eqNullSafe(F.col("free_for")),
                                     F.lit(column)))
                  .drop("value", "free_for"))
    flags = [f"taken_{column}" for column in TAKEN]
    return intake.withColumn("taken", F.array_compact(F.array(*flags))).drop(*flags)


def admit_students(spark: SparkSession, tables_dir: str, since: str = "2024-01-01",
                   out_dir: str | None = None) -> DataFrame:
    """Add the students enrolled from ``since`` on to the earlier ones, unless their number or email is taken.

    ``{out_dir}/students`` holds the earlier students and those admitted, batch by
    batch, and ``{out_dir}/refused`` the others with the columns in which they
    collide.  Returns the verdict on every new student.
    """
    path = out_dir or new_work_dir(spark, "admit_students")
    students = read_table(spark, tables_dir, "students").distinct()
    late = F.col("enrolled_at") >= F.lit(since).cast("date")
    write_students(students.where(~late), f"{path}/students/batch=0")
    judge_intake(spark.read.parquet(f"{path}/students/batch=0"),
                 students.where(late)).write.mode("errorifexists").parquet(f"{path}/judged")
    judged = spark.read.parquet(f"{path}/judged")
    accepted = F.size("taken") == 0
    write_students(judged.where(accepted).drop("taken"), f"{path}/students/batch=1")
    judged.where(~accepted).write.mode("errorifexists").parquet(f"{path}/refused")
    return judged.select("id", accepted.alias("accepted"), "taken")


def section_waitlists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The place of every enrollment in its section's queue, and whether it gets a seat.

    A student queues once for a section, with the earliest enrollment.  All queues
    are numbered as one long line and each starts anew at its section's first
    place, so a crowded section is spread over many tasks.
    """
    path = out_dir or new_work_dir(spark, "section_waitlists")
    sections = read_table(spark, tables_dir, "sections").select(F.col("id").alias("section_id"), "capacity").distinct()
    first = (read_table(spark, tables_dir, "enrollments").groupBy("section_id", "student_id")
             .agg(F.min(F.struct("enrolled_on", "id")).alias("first")).select("section_id", "first.*", "student_id"))
    queued = first.join(sections.select("section_id"), "section_id", "left_semi")
    line = assign_ids(queued, ["section_id", "enrolled_on", "id"], 1, path, id_col="position")
    starts = line.groupBy("section_id").agg(F.min("position").alias("start")).join(sections, "section_id")
    place = (F.col("position") - F.col("start") + 1).cast("int")
    return line.join(starts, "section_id").select("id", "section_id", "student_id", place.alias("place"),
                                                  (place <= F.col("capacity")).alias("seated"))


# SQL (DuckDB dialect) stating the same results over the raw tables.
STUDENT_TRANSCRIPTS_SQL = LOAD_STUDENT_PORTAL_TABLES_SQL.split("SELECT 'terms'")[0].rstrip() + f""",
points(label, p) AS (VALUES {", ".join(f"('{label}', CAST({points} AS DOUBLE))" for label, points in GRADE_POINTS.items())}),
graded AS (
  SELECT e.student_id, se.term_id, t.start_date, c.credit_hours AS hours, p
  FROM e_ok e JOIN se_ok se ON se.id = e.section_id JOIN c_ok c ON c.id = se.course_id JOIN t_ok t ON t.id = se.term_id
  LEFT JOIN points ON label = upper(trim(grade))),
sums AS (
  SELECT student_id, term_id, start_date, CAST(sum(hours) AS BIGINT) AS credit_hours,
         CAST(coalesce(sum(hours) FILTER (p > 0), 0) AS BIGINT) AS earned_hours, sum(hours) FILTER (p IS NOT NULL) AS h, sum(hours * p) AS w
  FROM graded GROUP BY student_id, term_id, start_date)
SELECT student_id, term_id, credit_hours, earned_hours, w / h AS gpa,
       sum(w) OVER so_far / sum(h) OVER so_far AS cumulative_gpa
FROM sums WINDOW so_far AS (PARTITION BY student_id ORDER BY start_date, term_id)
"""

ADMIT_STUDENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM students),
judged AS (
  SELECT id, list_filter([
    CASE WHEN EXISTS (SELECT 1 FROM s o WHERE o.email = n.email AND (o.enrolled_at < DATE '2024-01-01' OR o.id < n.id)) THEN 'email' END,
    CASE WHEN EXISTS (SELECT 1 FROM s o WHERE o.student_no = n.student_no AND (o.enrolled_at < DATE '2024-01-01' OR o.id < n.id))
         THEN 'student_no' END], lambda x: x IS NOT NULL) AS taken
  FROM s n WHERE enrolled_at >= DATE '2024-01-01')
SELECT id, len(taken) = 0 AS accepted, taken FROM judged
"""

SECTION_WAITLISTS_SQL = """
WITH e AS (
  SELECT id, section_id, student_id, enrolled_on FROM enrollments WHERE section_id IN (SELECT id FROM sections)
  QUALIFY row_number() OVER (PARTITION BY section_id, student_id ORDER BY enrolled_on, id) = 1),
q AS (SELECT *, CAST(row_number() OVER (PARTITION BY section_id ORDER BY enrolled_on, id) AS INTEGER) AS place FROM e)
SELECT q.id, section_id, student_id, place, place <= capacity AS seated FROM q JOIN (SELECT DISTINCT id, capacity FROM sections) s ON s.id = section_id
"""
