"""The last two stages together: shards keep the mixed order."""

from __future__ import annotations

import corpus_pipeline
from gradebook.llm.frames import written
from gradebook.llm.mixing import in_mixed_order
from gradebook.llm.sharding import assign_shards, write_shards
from gradebook.session import fresh_run_dir

SCHEMA = "doc_id long, text string, source string"


def test_shards_are_in_mixed_order(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "ab"[i >= 400]) for i in range(800)], SCHEMA)
    work = fresh_run_dir(spark, "pipeline-test")
    mixed = written(spark, in_mixed_order(docs), f"{work}/mixed")
    shards = corpus_pipeline.shard(spark, mixed, "").collect()
    assert sorted(r.position for r in shards) == list(range(800))
    assert [r.position for r in shards] == sorted(r.position for r in shards)
    sources = [r.source for r in shards]
    assert all(sources[i:i + 16].count("a") == 8 for i in range(0, 800, 16))


def test_written_shards_are_sorted(spark):
    rows = spark.range(3000).selectExpr("id * 7919 % 3000 as position", "repeat('x', 50) as text").repartition(6)
    path = f"{fresh_run_dir(spark, 'pipeline-test')}/shards"
    write_shards(assign_shards(rows, 20_000), path, "position")
    stored = spark.read.parquet(path).selectExpr("shard", "position", "_metadata.row_index as row").orderBy("shard", "row").collect()
    assert len(stored) == 3000 and len({r.shard for r in stored}) > 1
    assert [(r.shard, r.position) for r in stored] == sorted((r.shard, r.position) for r in stored)
