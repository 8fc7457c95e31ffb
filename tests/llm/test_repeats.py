"""Repeated passages against looking up every stretch of 100 bytes."""

from __future__ import annotations

import hashlib
import random


from gradebook.llm.repeats import SPAN, repeats_report


def made_up_texts() -> list[tuple]:
    """Random words with shared passages, near copies and monotonous runs; made up for this test."""
    rng = random.Random(9)
    words = lambda n: " ".join(rng.choice("an ox über run it goes ßa onward").replace(" ", "") + rng.choice(["the", "of", "dé", "in"]) for _ in range(n))
    shared = [words(rng.randrange(20, 90)) for _ in range(12)]
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 350, "b" + "a" * 120, "ab" * 200, "x" * 99 + "y", shared[0], shared[0]]
    for _ in range(120):
        part = rng.choice(shared)
        cut = sorted(rng.sample(range(len(part)), 2))
        text = words(rng.randrange(40)) + part[cut[0]:cut[1]] + words(rng.randrange(40)) + rng.choice(shared)[:rng.randrange(300)]
        texts.append(text)
        if rng.random() < 0.3:
            place = rng.randrange(len(text) + 1)
            texts.append(text[:place] + "#" + text[place:])
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts, strict=True))


def expected(rows: list[tuple]) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - SPAN + 1):
            if data[i:i + SPAN] in seen:
                gone[i:i + SPAN] = b"\1" * SPAN
            seen.add(data[i:i + SPAN])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out[doc] = len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()
    return out


def test_equals_looking_up_every_stretch(spark):
    rows = made_up_texts()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.doc_id: tuple(r)[1:] for r in repeats_report(frame).collect()} == expected(rows)


def test_very_long_text_and_odd_rows(spark):
    rng = random.Random(4)
    long = "".join(rng.choice("abcdefgh ") for _ in range(2_300_000))
    rows = [(1, long), (2, long[1_000_000:1_200_000]), (3, "new " + long[2_097_000:2_097_300])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in repeats_report(frame).collect()}
    assert got == {1: (0, 0), 2: (200_000, 1), 3: (300, 1)}
    same = spark.createDataFrame([(None, "z" * 5), (7, long[:300]), (7, long[:300]), (8, long[:300])], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeats_report(same).collect()) == [0, 0, 0, 300]
    assert repeats_report(frame.limit(0)).count() == 0


def test_different_texts_around_one_string_stay_whole(spark):
    # Invented letters; 32 bits of the hashes of these two texts are equal, and so are their triggers.
    shared = "srdwakntfcggonmewetqeyhgjvtfuqwxhlbhhooypakv"
    texts = ["gnrtriksqgeocotdeoqeahyuqrfocyunmfiezxwthncjle emq" + shared + "igbzyrvynhl vtjpftugtrwlmqqhmjrloxyncfvctsdijsvquu",
             "fqekdwbeq yzcqtytvobtlyxtr shx wemxjubbzvkgikpcfnr" + shared + "nkazppordpgtrolstu lroeiwckeuffdrsaemqlsafpnrvbuta"]
    rows = [*enumerate(texts), (2, texts[0])]
    got = repeats_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {0: 0, 1: 0, 2: 144}
