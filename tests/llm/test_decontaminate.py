"""Benchmark windows against a plain search in every document."""

from __future__ import annotations

import hashlib
import random
import re

from gradebook.llm import decontaminate
from gradebook.llm.decontaminate import contamination_report, without_contaminated, without_passages

SCHEMA = "doc_id long, text string, hits string"


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def made_up_tables() -> tuple[list, list]:
    """Random words with planted benchmark passages; made up for this test."""
    rng = random.Random(3)
    some = lambda n: [rng.choice(["an", "Ox", "über", "7", "run", "it", "go"]) + str(rng.randrange(30)) for _ in range(n)]
    items = [(i, " ".join(some(rng.randrange(11, 30)))) for i in range(20)]
    items += [(100, "short item"), (101, None), (102, " .,- "), (None, "nameless thing"), (3, "another text under a known id of ten words or more")]
    docs = [(0, None, "x"), (1, "", None), (2, "Short, ITEM!", None), (3, "a nameless-thing", None), (4, "short itemised", None)]
    for i in range(5, 80):
        text = some(rng.randrange(60))
        if i % 2:
            part = words(rng.choice(items[:20])[1])
            text[5:5] = part[rng.randrange(5):rng.randrange(8, 30)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text).upper(), None))
    return docs, items


def expected(docs, items, n=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - n + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    out = {}
    for doc, text, _ in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if (key := tuple(w[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= {str(x) for x in windows[key] if x is not None}
        out[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def test_equals_plain_search_in_one_or_many_blocks(spark, monkeypatch):
    docs, items = made_up_tables()
    frame, benchmark = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    for size in (decontaminate.BLOCK_BYTES, 20_000):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        got = {r.doc_id: tuple(r)[1:] for r in contamination_report(frame, benchmark).collect()}
        assert got == expected(docs, items)


def test_removal_of_documents_and_of_passages(spark):
    docs, items = made_up_tables()
    frame, benchmark = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    clean = without_contaminated(frame, benchmark)
    want = expected(docs, items)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, x in want.items() if not x[4]}
    cut = {r.doc_id: r.text for r in without_passages(frame, benchmark).collect()}
    assert all(len(words(cut[i])) == x[0] - x[1] for i, x in want.items())
    assert all(cut[i] == t for i, t, _ in docs if not want[i][4])


def test_empty_tables(spark):
    none, no_items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(none, no_items).count() == 0
    assert contamination_report(spark.createDataFrame([(1, "a b", "")], SCHEMA), no_items).first().n_words == 2
