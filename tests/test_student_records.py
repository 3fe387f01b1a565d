import datetime as dt

from trestle.plans import student_records as R
from trestle.plans.student_portal import section_fill
from trestle.sources.catalog import SCHEMAS


def test_admitted_students_share_nothing(spark, sf, tmp_tables):
    judged = R.admit_students(spark, sf, out_dir=tmp_tables)
    students = spark.read.parquet(f"{tmp_tables}/students")
    new = students.where("batch = 1")
    assert new.count() == judged.where("accepted").count() and judged.where("NOT accepted").count() > 0
    for column in R.TAKEN:
        held = new.where(f"{column} IS NOT NULL")
        assert held.select(column).distinct().count() == held.count()
        assert held.join(students.where("batch = 0"), column, "left_semi").count() == 0
    assert spark.read.parquet(f"{tmp_tables}/refused").where("size(taken) = 0").count() == 0


def test_large_intakes_are_joined(spark, sf, monkeypatch):
    looked_up = sorted(map(repr, R.admit_students(spark, sf).collect()))
    monkeypatch.setattr(R, "LOOKED_UP", 0)
    assert sorted(map(repr, R.admit_students(spark, sf).collect())) == looked_up


def test_looking_up_few_values_skips_files_that_cannot_hold_them(spark, tmp_tables):
    """Bloom filters in the stored files, not only least and greatest values, rule out emails that none holds."""
    day = dt.date(2023, 1, 1)
    rows = [(k, f"U{k:06d}", "n", f"{k * 7919 % 10007}@x.y", day) for k in range(4000)]
    R.write_students(spark.createDataFrame(rows, SCHEMAS["students"]), f"{tmp_tables}/s")
    stored = spark.read.parquet(f"{tmp_tables}/s")
    intake = spark.createDataFrame([(9000, "U9", "n", "5000.5@x.y", day), (9001, "V", "n", rows[5][3], day)], SCHEMAS["students"])
    assert [r.email for r in R.holders(stored, intake, "email").collect()] == [rows[5][3]]
    found = R.holders(stored, intake.where("id = 9000"), "email")
    assert found.count() == 0
    plan = found._jdf.queryExecution().executedPlan()
    found.collect()
    assert "PushedFilters: [" in plan.toString() and "email" in plan.toString().split("PushedFilters: [")[1].split("]")[0]


def test_waiting_lists_agree_with_section_fill(spark, sf):
    places = {r.section_id: r.n for r in R.section_waitlists(spark, sf).groupBy("section_id").agg({"place": "max"}).toDF("section_id", "n").collect()}
    assert places == {r.section_id: r.enrolled for r in section_fill(spark, sf).where("enrolled > 0").collect()}
