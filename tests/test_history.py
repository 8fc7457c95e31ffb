"""Students over time, transcripts put together, loads from new to old, and second readings of rejected files."""

from __future__ import annotations

import uuid
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows, same_bag, spark_rows
from conftest import data_dir
from gradebook.operators.warehouse import prepare_load
from gradebook.plans import history, incremental
from gradebook.plans.incremental import WarehouseStore
from gradebook.plans.oracle_sql import STUDENT_HISTORY_SQL
from gradebook.session import shared_work_root
from gradebook.sources.files import read_transcript_files
from gradebook.sources.records import read_record_log


def _fresh(spark, name):
    return f"{shared_work_root(spark)}/tests/{name}-{uuid.uuid4().hex[:10]}"


def _contents(store):
    return {name: sorted(spark_rows(df), key=str) for name, df in store.read().tables().items()}


@pytest.fixture(scope="module")
def records(spark):
    return read_record_log(spark, data_dir("sf0.001"))


def test_history_in_steps_and_at_once_matches_reference_sql(spark, records):
    want = duckdb_rows(data_dir("sf0.001"), STUDENT_HISTORY_SQL)
    once = history.StudentHistory(spark, _fresh(spark, "at-once"))
    once.add(*records)
    assert same_bag(spark_rows(once.read()), want)
    steps = history.StudentHistory(spark, _fresh(spark, "steps"))
    for last in (4, 5, 12, 12):  # the repeated load changes nothing
        steps.add(*(df.filter(F.col("batch_id") <= last) for df in records))
    assert same_bag(spark_rows(steps.read()), want)


def test_transcripts_hold_the_last_printed_lines_of_every_term(spark, records):
    load = prepare_load(*records)
    terms = defaultdict(lambda: defaultdict(list))
    for r in load.rows.collect():
        terms[r.student_no, r.year, r.semester][r.batch_id, r.doc_id].append(
            (r.line_no, r.course_code, r.course_name, r.credits, r.grade))
    want = defaultdict(list)
    for (student, year, semester), documents in sorted(terms.items()):
        want[student].append((year, semester, [line[1:] for line in sorted(documents[max(documents)])]))
    got = {r.student_no: [(t.year, t.semester, [tuple(c) for c in t.courses]) for t in r.terms]
           for r in history.current_transcripts(load).collect()}
    assert got == want


def test_batches_from_new_to_old_equal_one_load(spark, records):
    some = [df.filter(F.col("batch_id").isin(2, 5, 9)) for df in records]
    once = WarehouseStore(spark, _fresh(spark, "once"))
    once.apply(*some)
    root = _fresh(spark, "backfill")
    report = incremental.backfill_history(spark, *some, root).collect()
    assert _contents(WarehouseStore(spark, root)) == _contents(once)
    assert len(report) == 3 * 8
    sizes = {r.table_name: r.n_rows for r in once.table_sizes().collect()}
    for table, size in sizes.items():
        rows = [r for r in report if r.table_name == table]
        assert sum(r.n_added for r in rows) == size == next(r.n_after for r in rows if r.batch_id == 2)
        assert next(r.n_changed for r in rows if r.batch_id == 9) == 0
    assert any(r.n_changed for r in report if r.table_name == "dim_course")


def test_a_load_tells_what_it_changed_for_students(spark, records):
    store = WarehouseStore(spark, _fresh(spark, "told"))
    states = {}
    for batch in (7, 3, 12):
        store.apply(*(df.filter(F.col("batch_id") == batch) for df in records))
        states[store.latest_version()] = store.read().tables()
    store.withdraw(3)
    states[store.latest_version()] = store.read().tables()
    for earlier, later in pairwise(sorted(states)):
        report = store.changes_between(earlier, later)
        # The tables by student are not compared row by row.
        assert report._jdf.queryExecution().optimizedPlan().toString().count("Join FullOuter") == 5
        told = {r.table_name: r for r in report.collect()}
        for name in ("dim_student", "fact_enrollment", "fact_student_term"):
            keys = incremental.TABLE_KEYS[name]
            old, new = ({tuple(r[k] for k in keys): r for r in states[v][name].collect()} for v in (earlier, later))
            want = (len(old), len(new.keys() - old.keys()), len(old.keys() - new.keys()), sum(old[k] != new[k] for k in old.keys() & new.keys()), len(new))
            assert tuple(told[name])[1:] == want
