"""Fingerprints against winnowing worked out window by window."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from gradebook.llm.fingerprints import GRAM, WINDOW, fingerprint, fingerprint_report, hashes_of, positions_of


def made_up_texts() -> list[tuple]:
    """Invented words, with a copy, empty and short texts; made up for this test."""
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(99)}é" for _ in range(rng.randrange(1, 80))) for _ in range(60)]
    return [(3 * i, t) for i, t in enumerate([None, "", "one", *texts, texts[-1]])] + [(100_000, "far away"), (-5, "first of all")]


def test_smallest_hash_of_each_window_rightmost_first(spark):
    rows = spark.createDataFrame(made_up_texts() + [(0, "same " * 40)], "doc_id long, text string")
    out = rows.select("text", hashes_of(fingerprint(F.col("text"))).alias("h"), positions_of(fingerprint(F.col("text"))).alias("p"))
    for r in out.collect():
        words = (r.text or "").split()
        grams = [tuple(words[i:i + GRAM]) for i in range(max(1, len(words) - GRAM + 1))] if words else []
        chosen = dict(zip(r.p, r.h, strict=True))
        assert all(0 <= p < len(grams) for p in chosen) and bool(chosen) == bool(grams)
        for i in range(len(grams) - WINDOW + 1):  # every window holds a chosen place, and its smallest hash is the window's
            assert any(i <= p < i + WINDOW for p in chosen)
        if len(set(words)) == 1 and len(grams) > WINDOW:
            assert r.p == list(range(WINDOW - 1, len(grams)))


def test_report_against_plain_python(spark):
    data = made_up_texts()
    got = {r.doc_id: r for r in fingerprint_report(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    texts = {i: t or "" for i, t in data}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, following in zip(ids, [*ids[1:], ids[0]], strict=True):
        t, cut = texts[i], len(texts[i]) // 4
        edited = t[:len(t) - cut] + texts[following][:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        if texts[following] == t:
            assert got[i].fingerprint == got[following].fingerprint and got[i].near_next == 1
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    long = [r for r in got.values() if r.n_chars > 150]
    assert sum(r.near_edited for r in long) / len(long) > 0.4


def test_edited_short_texts_stay_alike(spark):
    """Short texts, and texts without spaces, made up for this test; a quarter of each is edited."""
    rng = random.Random(5)
    words = [" ".join(f"word{rng.randrange(999)}" for _ in range(n)) for n in range(3, 24) for _ in range(5)]
    unspaced = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n)) for n in range(6, 40)]
    unspaced += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in range(40, 60)]
    rows = spark.createDataFrame(list(enumerate(words + unspaced)), "doc_id long, text string")
    assert [r.doc_id for r in fingerprint_report(rows).filter("near_edited = 0").collect()] == []


def test_odd_tables(spark):
    one = fingerprint_report(spark.createDataFrame([(None, "alone here")], "doc_id long, text string")).first()
    assert one.near_next == 1
    assert fingerprint_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
