"""Incremental loads: batch by batch equals all at once, replays change nothing, streams restart."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import same_bag, spark_rows
from conftest import data_dir
from gradebook.operators.warehouse import warehouse_from_records
from gradebook.plans import incremental
from gradebook.plans.incremental import WarehouseStore, batch_ids
from gradebook.session import shared_work_root
from gradebook.sources.files import read_transcript_files
from gradebook.sources.records import read_record_log
from gradebook.streaming.files import incremental_stream
from gradebook.streaming.records import records_stream_load

NATURAL = {
    "dim_student": "student_key", "dim_course": "course_key", "dim_term": "term_key",
}


def _fresh(spark, name):
    return f"{shared_work_root(spark)}/tests/{name}-{uuid.uuid4().hex[:10]}"


def _contents(wh):
    return {name: sorted(spark_rows(df), key=str) for name, df in wh.tables().items()}


@pytest.fixture(scope="module")
def records(spark):
    return read_record_log(spark, data_dir("sf0.001"))


def test_batches_one_by_one_equal_one_load_and_replay_changes_nothing(spark, records):
    headers, courses = records
    once = WarehouseStore(spark, _fresh(spark, "once"))
    once.apply(headers, courses)
    stepwise = WarehouseStore(spark, _fresh(spark, "steps"))
    ids = batch_ids(headers, courses)
    half = ids[len(ids) // 2]
    stepwise.apply(headers.filter(F.col("batch_id") <= half), courses.filter(F.col("batch_id") <= half))
    for b in ids:
        if b > half:
            stepwise.apply(headers.filter(F.col("batch_id") == b), courses.filter(F.col("batch_id") == b))
    # Loading an already loaded batch again is a no-op.
    version = stepwise.latest_version()
    assert stepwise.apply(headers.filter(F.col("batch_id") == ids[0]),
                          courses.filter(F.col("batch_id") == ids[0])) == version
    assert _contents(once.read()) == _contents(stepwise.read())


def _deliver(spark, source, target, batches):
    """Write the given batches of a table as one Parquet folder each, as load runs deliver them."""
    df = spark.read.parquet(source)
    for b in batches:
        df.filter(F.col("batch_id") == b).coalesce(1).write.parquet(f"{target}/batch={b:04d}")


def test_record_stream_equals_batch_by_batch_load(spark, records):
    folder = data_dir("sf0.001")
    work = _fresh(spark, "records-stream")
    got = spark_rows(records_stream_load(spark, f"{folder}/student_records.parquet",
                                         f"{folder}/course_records.parquet", work))
    headers, courses = records
    once = WarehouseStore(spark, _fresh(spark, "records-once"))
    once.apply(headers, courses)
    assert same_bag(got, spark_rows(once.table_sizes()))
    # A restart with nothing new changes nothing.
    again = spark_rows(records_stream_load(spark, f"{folder}/student_records.parquet",
                                           f"{folder}/course_records.parquet", work))
    assert same_bag(again, got)
    assert _contents(WarehouseStore(spark, f"{work}/warehouse").read()) == _contents(once.read())


def test_late_batch_after_a_failed_load_equals_one_load(spark, records, monkeypatch):
    headers, courses = (df.filter("batch_id <= 4") for df in records)
    once = WarehouseStore(spark, _fresh(spark, "once"))
    once.apply(headers, courses)
    root = _fresh(spark, "late")
    late = F.col("batch_id") == 2
    WarehouseStore(spark, root).apply(headers.filter("batch_id = 1"), courses.filter("batch_id = 1"))

    def stop(*_):
        raise RuntimeError("stopped before the commit")
    broken = WarehouseStore(spark, root)
    monkeypatch.setattr(broken, "_write", stop)
    with pytest.raises(RuntimeError):
        broken.apply(headers.filter("batch_id = 3"), courses.filter("batch_id = 3"))
    WarehouseStore(spark, root).apply(headers.filter(~late), courses.filter(~late))
    WarehouseStore(spark, root).apply(headers.filter(late), courses.filter(late))
    assert _contents(WarehouseStore(spark, root).read()) == _contents(once.read())


def _loaded_at_once(spark, headers, courses):
    return _contents(warehouse_from_records(spark, headers, courses))


def test_any_order_and_documents_in_parts_equal_one_load(spark, records):
    headers, courses = (df.filter("batch_id in (3, 7, 12)") for df in records)
    want = _loaded_at_once(spark, headers, courses)
    store = WarehouseStore(spark, _fresh(spark, "backwards"))
    for b in (12, 7, 3):  # newest first, and headers before their rows
        store.apply(headers.filter(F.col("batch_id") == b), courses.limit(0))
        store.apply(headers.limit(0), courses.filter(F.col("batch_id") == b))
    assert _contents(store.read()) == want
    parts = WarehouseStore(spark, _fresh(spark, "parts"))
    parts.apply(headers.limit(0), courses.filter("line_no % 2 = 0"))
    assert parts.read().dim_student.isEmpty()
    parts.apply(headers, courses.limit(0))
    parts.apply(headers, courses)
    assert _contents(parts.read()) == want


def test_changes_written_together_stay_the_same(spark, records, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_AFTER", 2)
    store = WarehouseStore(spark, _fresh(spark, "compact"))
    headers, courses = (df.filter("batch_id <= 4") for df in records)
    for b in batch_ids(headers, courses):
        store.apply(headers.filter(F.col("batch_id") == b), courses.filter(F.col("batch_id") == b))
    assert store.commits()[-1].since > 1
    assert _contents(store.read()) == _loaded_at_once(spark, headers, courses)


def test_withdrawn_batch_leaves_no_trace_and_can_come_back(spark, records):
    headers, courses = records
    store = WarehouseStore(spark, _fresh(spark, "withdraw"))
    first = store.apply(headers, courses)
    other = F.col("batch_id") != 2
    later = store.withdraw(2)
    want = _loaded_at_once(spark, headers.filter(other), courses.filter(other))
    assert _contents(store.read()) == want
    for row in store.changes_between(first, later).collect():
        assert row.n_added == 0 and row.n_before == row.n_removed + row.n_after
        assert row.n_after == len(want[row.table_name])
    assert store.withdraw(99) == store.withdraw(2) == later
    store.apply(headers.filter(~other), courses.filter(~other))
    assert _contents(store.read()) == _contents(store.read(first))
