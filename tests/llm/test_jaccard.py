"""The similarity join against comparing every pair of a small table."""

from __future__ import annotations

import random
import re

from gradebook.llm import jaccard
from gradebook.llm.jaccard import one_of_each_group, similar_documents

SCHEMA = "doc_id long, text string, node string"


def made_up_texts() -> list[tuple]:
    """Invented word lists with exact copies, near copies, short and empty texts; made up for this test."""
    rng = random.Random(5)
    texts = [None, "", " \t ", "one", "one", "one two", "One\ttwo", "one two three", "one two three"]
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{rng.randrange(40)}" for _ in range(rng.randrange(3, 90))) for _ in range(60)]
    return [(i, t, "extra") for i, t in enumerate(texts)]


def brute_force(rows: list[tuple], n: int, percent: int) -> dict[int, tuple[int, int]]:
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    sets = {i: grams(t) for i, t, _ in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_equals_comparing_all_pairs(spark):
    rows = made_up_texts()
    for n, percent in ((3, 90), (5, 80)):
        got = similar_documents(spark.createDataFrame(rows, SCHEMA), n, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, n, percent)


def test_one_row_of_each_group_stays(spark):
    rows = made_up_texts()
    expected = {i for i, (size, group) in brute_force(rows, 5, 80).items() if group == i}
    odd = [(None, "no id here", None), (None, "no id here", None), (3, "one", "again")]
    kept = one_of_each_group(spark.createDataFrame(rows + odd, SCHEMA))
    assert kept.columns == ["doc_id", "text", "node"]
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(expected) and ids.count(None) == 1


def test_large_texts_that_are_unlike_are_not_compared_in_full(spark, tmp_path, monkeypatch):
    # Made up for the test: two texts share a passage of rare words, and all their other words are common.
    own = [[f"{side}{i}" for i in range(1600)] for side in "ab"]
    passage = [f"p{i}" for i in range(40)]
    texts = [" ".join(passage + words) for words in own]
    texts += [" ".join(words[i:i + 102]) for words in own for i in range(0, 1600, 100) for _ in range(3)]
    near = own[0] + ["other", "end"]
    texts += [" ".join(near), " ".join(near[:-2] + ["new"])]
    monkeypatch.setattr(jaccard, "fresh_run_dir", lambda *_: str(tmp_path / "work"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert got[1] == 1 and got[0] == got[len(texts) - 2] == got[len(texts) - 1] == 0
    tried, likely = (spark.read.parquet(str(tmp_path / "work" / f"hub-{name}")).count() for name in ("pairs", "likely"))
    assert likely < tried


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_documents(empty).count() == 0
    assert one_of_each_group(empty).count() == 0
