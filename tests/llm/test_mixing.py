"""Mixed order: whole, and never a block away from the exact shares."""

from __future__ import annotations

from collections import Counter

from gradebook.llm.mixing import in_mixed_order, mix_sources

SCHEMA = "doc_id long, text string, source string, slot string"


def rows(sizes: dict) -> list[tuple]:
    return [(i, f"t{i}", s, None) for s, n in sizes.items() for i in range(n)]


def test_shares_stay_within_one_block(spark):
    sizes, weights, block = {"a": 900, "b": 310, "c": 77, None: 13, "": 5}, {"a": 3, "b": 5, "c": 2}, 4
    out = mix_sources(spark.createDataFrame(rows(sizes), SCHEMA), weights, block).orderBy("position").collect()
    assert Counter(r.source for r in out) == sizes
    assert len({r.position for r in out}) == len(out)
    slots = {r.slot: (r.source, r.on_target) for r in out}
    assert sorted(slots) == list(range(len(slots)))
    target = [slots[i][0] for i in range(len(slots)) if slots[i][1]]
    assert len(target) == 10 * (-(-77 // block) // 2)
    done = Counter()
    for t, source in enumerate(target, 1):
        done[source] += 1
        assert all(abs(10 * done[s] - t * w) < 10 for s, w in weights.items())


def test_equal_rows_and_many_sources(spark):
    same = [(1, "copy", "a", None)] * 3000 + rows({f"s{i}": i for i in range(1, 40)})
    out = mix_sources(spark.createDataFrame(same, SCHEMA).repartition(5), block=1)
    assert out.count() == len(same) == out.select("position").distinct().count()
    ordered = in_mixed_order(spark.createDataFrame(same, SCHEMA))
    assert ordered.columns == ["doc_id", "text", "source", "slot"] and ordered.count() == len(same)


def slots_of(out) -> list[tuple]:
    """(source, on_target) by slot; every slot is used by one source."""
    slots = {(r.slot, r.source, r.on_target) for r in out.select("slot", "source", "on_target").distinct().collect()}
    assert sorted(s[0] for s in slots) == list(range(len(slots)))
    return [s[1:] for s in sorted(slots, key=lambda s: s[0])]


def test_every_block_is_used(spark):
    sizes = {"a": 5000, "b": 3, "c": 1, "d": 0, "e": 70}
    slots = slots_of(mix_sources(spark.createDataFrame(rows(sizes), SCHEMA), {"a": 1, "b": 1, "e": 2}, block=1))
    assert Counter(s for s, _ in slots) == {s: n for s, n in sizes.items() if n}
    assert slots[-1][0] == "c"


def test_the_others_keep_their_weights_when_a_source_runs_out(spark):
    sizes, weights = {"hot": 3000, "b": 300, "c": 200, "tiny": 4}, {"hot": 1, "b": 3, "c": 2, "tiny": 2}
    order = [s for s, _ in slots_of(mix_sources(spark.createDataFrame(rows(sizes), SCHEMA), weights, block=1))]
    assert order[:16].count("tiny") == 4
    done, rest = Counter(), order[16:16 + 98 * 6]
    for t, source in enumerate(rest, 1):
        done[source] += 1
        assert all(abs(6 * done[s] - t * weights[s]) < 6 for s in ("hot", "b", "c"))


def test_long_rounds(spark):
    weights = {"a": 1201, "b": 800, "c": 503}
    order = [s for s, _ in slots_of(mix_sources(spark.createDataFrame(rows(weights), SCHEMA), weights, block=1))]
    done = Counter()
    for t, source in enumerate(order, 1):
        done[source] += 1
        assert all(abs(2504 * done[s] - t * w) < 2504 for s, w in weights.items())


def test_more_sources_than_fit_a_list(spark):
    docs = spark.range(24_100).selectExpr("id as doc_id", "concat('site', id % 12050) as source")
    out = mix_sources(docs, {"site0": 1, "site1": 2}, block=1)
    got = out.selectExpr("count(*)", "count(distinct position)", "max(position)", "count(distinct source)").first()
    assert tuple(got) == (24_100, 24_100, 24_099, 12_050)
    late = out.filter("position >= 4").groupBy("source").agg({"position": "min"}).toDF("source", "first")
    assert late.filter("first >= 4 + 12048").count() == 0


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
