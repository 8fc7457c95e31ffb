"""Plan checks: record-log jobs stay in the JVM, and scans read only the columns they need."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from gradebook.plans import jobs

RECORD_JOBS = [
    "validate_records", "dim_student", "dim_course", "dim_term", "fact_enrollment", "fact_course_pass",
    "fact_student_term", "fact_course_term", "course_average_grade", "students_by_gpa_desc",
    "grade_variety", "term_credit_load", "students_above_average",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RECORD_JOBS)
def test_no_python_in_record_jobs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["extract_courses", "validate_documents", "assemble_document"])
def test_text_jobs_parse_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "MapInArrow" not in plan


def test_course_report_prunes_columns(spark):
    # Course reports read header fields only to validate documents: phase summaries are pruned.
    plan = _plan(jobs.course_popularity(spark, data_dir("sf0.001")))
    assert "prep_gpa" not in plan and "degree_credits" not in plan


def test_create_warehouse_is_empty_and_idempotent(spark):
    import uuid

    from gradebook.plans.incremental import create_warehouse
    from gradebook.session import shared_work_root

    root = f"{shared_work_root(spark)}/tests/create-{uuid.uuid4().hex[:8]}"
    store = create_warehouse(spark, root)
    assert store.latest_version() == 0
    assert create_warehouse(spark, root).latest_version() == 0
    tables = store.read().tables()
    assert tables["dim_grade"].count() == 7
    assert all(df.count() == 0 for name, df in tables.items() if name != "dim_grade")


def test_copies_collapse_before_the_shuffle(spark):
    from gradebook.operators.warehouse import prepare_load
    from gradebook.sources.records import read_record_log

    headers, courses = read_record_log(spark, data_dir("sf0.001"))
    plan = _plan(prepare_load(headers, courses).rows)
    # Rows of rejected documents go where they are read.  The others are dealt by student, once, and
    # copies collapse there, before anything else is shuffled.
    assert "partial_first" in plan and "LeftAnti" in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(student_no" in plan


@pytest.mark.parametrize("name", ["grade_cube", "current_transcripts", "course_average_grade", "course_pass_rates", "retake_outcomes",
                                  "grade_variety", "students_per_phase"])
def test_course_rows_are_shuffled_once(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not re.search(r"Exchange hashpartitioning\([^)]*line_no", plan)
    assert plan.count("REPARTITION_BY_COL") <= 1


def test_many_course_rows_are_dealt_over_more_tasks(spark, monkeypatch):
    from gradebook.operators import warehouse
    from gradebook.sources.records import read_record_log

    headers, courses = read_record_log(spark, data_dir("sf0.001"))
    monkeypatch.setattr(warehouse, "ROWS_PER_TASK", courses.count() // 50)
    plan = _plan(warehouse.prepare_load(headers, courses).rows)
    assert re.search(r"Exchange hashpartitioning\(student_no#\d+, 5\d\), REPARTITION_BY_NUM", plan)
    monkeypatch.setattr(warehouse, "ROWS_PER_TASK", 1)
    assert f", {warehouse.MOST_TASKS}), REPARTITION_BY_NUM" in _plan(warehouse.prepare_load(headers, courses).rows)


def test_first_rows_are_found_without_sorting_a_whole_batch(spark):
    from pyspark.sql import functions as F

    from gradebook.operators.warehouse import early_rows, first_rows

    # 20,000 documents of one batch, stored from last to first, with three courses each; one course is in a single document.
    documents = spark.range(20_000, numPartitions=4).select(
        F.lit(1).cast("long").alias("batch_id"), F.format_string("made-up/%05d.pdf", F.lit(19_999) - F.col("id")).alias("doc_id"), "id")
    rows = documents.select("batch_id", "doc_id", F.posexplode(F.array(*[F.lit(c) for c in ("XA1", "XA2", None)])).alias("line_no", "course_code"))
    rows = rows.union(documents.filter("id = 7").select("batch_id", "doc_id", F.lit(3), F.lit("XA3")))
    assert 0 < early_rows(rows, ["course_code"]).count() < 6_000
    found = {(r.course_code, r.doc_id, r.line_no) for r in first_rows(rows, ["course_code"]).collect()}
    first = "made-up/00000.pdf"
    assert found == {("XA1", first, 0), ("XA2", first, 1), (None, first, 2), ("XA3", "made-up/19992.pdf", 3)}
