"""Every job with reference SQL matches DuckDB on the sample data and on the odd data."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, same_bag, spark_rows
from conftest import data_dir
from gradebook.plans import jobs
from gradebook.plans.oracle_sql import ORACLE_SQL

# Jobs whose row order is part of the result.
ORDERED = {
    "students_by_gpa_desc", "students_by_gpa_asc", "students_by_degree_gpa", "students_by_prep_gpa",
    "students_by_credits_desc", "students_by_credits_asc", "phase_gpa_change", "course_average_grade",
    "course_popularity", "grade_spread_db_systems", "grade_spread_db_admin", "student_gpa_trend",
    "smallest_gpa_gains", "course_term_average", "term_average_header_gpa", "largest_courses",
    "lowest_degree_gpa", "terms_by_average_gpa", "term_credit_load", "cohort_sizes", "grade_variety",
    "course_pass_rates", "pass_trend_db_admin", "pass_trend_db_systems", "grade_history_db_admin",
    "grade_history_db_systems", "most_failures",
}

# Jobs that write state; they run in their own slower test.
STATEFUL = {"incremental_load", "records_stream_load", "audit_constraints"}

FAST = sorted(set(ORACLE_SQL) - STATEFUL - {"student_history"})  # test_history.py has that one


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", FAST)
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    got = spark_rows(getattr(jobs, name)(spark, path))
    want = duckdb_rows(path, ORACLE_SQL[name])
    assert len(got) == len(want)
    if name in ORDERED:
        assert got == want
    else:
        assert same_bag(got, want)


@pytest.mark.parametrize("name", sorted(STATEFUL))
def test_stateful_job_matches_reference_sql(spark, name):
    path = data_dir("sf0.001")
    got = spark_rows(getattr(jobs, name)(spark, path))
    want = duckdb_rows(path, ORACLE_SQL[name])
    assert same_bag(got, want)
