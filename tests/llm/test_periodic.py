"""Periodic runs against comparing all words at every distance."""

from __future__ import annotations

import hashlib
import random

from gradebook.llm.periodic import find_runs, runs_report, without_runs


def runs_by_comparing(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(6, 4 * period) and not any((s, n) == (i, length) for s, n, _ in found):
                found.append((i, length, period))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[tuple]:
    """Random words from small vocabularies, with loops inside loops; made up for this test."""
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "A a " * 4, "x y " * 30 + "x", "é ü " * 4, "a b a b a b a b c " * 9]
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(1, 120):
            loop = [rng.choice("abcdefg"[:rng.randrange(1, 8)]) for _ in range(rng.randrange(1, 12))]
            words += (loop * rng.randrange(1, 7))[:rng.randrange(1, 60)]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
    return list(enumerate(texts))


def test_equals_comparing_all_words(spark):
    rows = made_up_texts()
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (r.text or "").split()
        expected = runs_by_comparing(words)
        assert [tuple(x) for x in r.runs] == expected, r.text
        gone = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_names_the_run_repeated_most(spark):
    text = "p q r " * 5 + "x " + "a b " * 8 + "y " + "c d " * 8
    row = runs_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 16, 16, 2, 8000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,15,3\n16,16,2\n33,16,2\n").hexdigest()
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
    assert row[1].runs_sha256 == row[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_very_long_texts_and_odd_tables(spark):
    rng = random.Random(8)
    noise = [rng.choice("ab") for _ in range(300_000)]
    loop = [f"w{i}" for i in range(20_000)] * 5
    rows = [(1, "z " * 400_000), (1, " ".join(noise)), (None, " ".join(loop))]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, runs string")
    found = find_runs(docs.drop("runs")).orderBy("doc_id").collect()
    assert [tuple(r) for r in found[0].runs] == [(0, 100_000, 20_000)]
    assert [(0, 400_000, 1)] in [[tuple(x) for x in r.runs] for r in found[1:]]
    short = without_runs(docs).filter("doc_id is null").first()
    assert short.text == " ".join(loop[:20_000]) and short.runs == "kept"
    assert without_runs(docs.limit(0)).columns == docs.columns and find_runs(docs.limit(0)).count() == 0
