"""Shards: whole, within the limit, and split no further than needed."""

from __future__ import annotations

from collections import defaultdict

from gradebook.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, shard string, place long"


def test_shards_fit_and_only_large_buckets_split(spark):
    data = [(i, "x" * (i % 50), None, i) for i in range(3000)] + [(None, None, None, None), (7, "y" * 9000, None, 1), (8, "", None, 2)]
    copies = [(1, "same row", None, 0)] * 2000
    limit = 2000
    out = assign_shards(spark.createDataFrame(data + copies, SCHEMA), limit).collect()
    assert len(out) == len(data) + len(copies)
    assert sorted((r.doc_id or 0, r.text or "") for r in out) == sorted((d[0] or 0, d[1] or "") for d in data + copies)
    size, count = defaultdict(int), defaultdict(int)
    for r in out:
        size[r.shard] += len(r.text or "")
        count[r.shard] += 1
    assert all(size[r.shard] == r.shard_bytes for r in out)
    assert all(size[s] <= limit or count[s] == 1 for s in size)


def test_only_oversized_buckets_split(spark):
    data = [(i, "x" * (i % 50), None, i) for i in range(3000)]
    size = {r.shard: r.shard_bytes for r in assign_shards(spark.createDataFrame(data, SCHEMA), 2000).collect()}
    assert len(size) > 30
    assert all(sum(n for other, n in size.items() if other.startswith(s[:-1])) > 2000 for s in size)


def test_one_shard_and_no_rows(spark):
    few = spark.createDataFrame([(1, "a", None, 1), (2, "b", None, 1)], SCHEMA)
    assert {(r.shard, r.shard_bytes) for r in assign_shards(few, 10).collect()} == {("root", 2)}
    assert assign_shards(few.limit(0), 10).count() == 0
