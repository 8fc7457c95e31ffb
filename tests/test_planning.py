"""Forecasts of term GPAs: which rows come out, and how far they are off."""

from __future__ import annotations

from conftest import data_dir
from gradebook.plans import jobs
from gradebook.plans.oracle_sql import FACT_STUDENT_TERM_SQL
from compare import duckdb_rows


def _term(year, semester):
    return year, ["Gasal", "Genap"].index(semester)


def test_forecasts_beat_the_overall_mean(spark):
    folder = data_dir("sf0.01")
    rows = jobs.gpa_forecast(spark, folder).collect()
    results = [(r[0], _term(r[1], r[2]), float(r[3])) for r in duckdb_rows(folder, FACT_STUDENT_TERM_SQL)]
    latest = max(t for _, t, _ in results)
    before = [gpa for _, t, gpa in results if t < latest]
    known = {s for s, t, _ in results if t < latest}
    checked = [r for r in rows if r.actual_gpa is not None]
    assert {r.student_no for r in checked} == {s for s, t, _ in results if t == latest and s in known}
    assert all(_term(r.year, r.semester) == latest for r in checked)
    assert all(0 <= r.forecast_gpa <= 4 for r in rows)
    assert all(_term(r.year, r.semester) > latest for r in rows if r.actual_gpa is None)
    mean = sum(before) / len(before)
    plain = sum(abs(float(r.actual_gpa) - mean) for r in checked)
    assert sum(abs(float(r.actual_gpa) - r.forecast_gpa) for r in checked) <= 0.8 * plain
