"""Held-out accuracy of the text classifiers, and odd tables."""

from __future__ import annotations

import random
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from gradebook.llm import toxicity
from gradebook.llm.quality import quality_report
from gradebook.llm.toxicity import toxicity_report, without_toxic

TEXTS = "doc_id long, text string, score string"


def made_up_documents(count: int, special: str) -> tuple[list, list]:
    """Random syllables; a tenth of the texts hold an invented marker word.  Made up for this test."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice(["ta", "re", "on", "mi", "lu", "sch"]) for _ in range(rng.randrange(1, 5)))
    docs, labels = [], []
    for i in range(count):
        marked = rng.random() < 0.3
        words = [word() for _ in range(rng.randrange(20, 200))]
        for _ in range(3 * marked):
            words[rng.randrange(len(words))] = special + word()
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(not marked), int(marked)))
    docs += [(count, None, None), (count + 1, "", None), (None, "some text", None), (0, docs[0][1], "again")]
    return docs, labels


def accuracy(rows, labels, column: int) -> float:
    truth = {x[0]: x[column] for x in labels}
    judged = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    return sum(judged) / len(judged)


def test_toxicity_on_held_out_documents(spark):
    docs, labels = made_up_documents(900, "zgru")
    frame, marks = spark.createDataFrame(docs, TEXTS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = toxicity_report(frame, marks).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows if r.doc_id is not None)
    assert accuracy(rows, labels, 2) > 0.97
    kept = without_toxic(frame, marks)
    assert kept.columns == frame.columns and kept.count() == sum(r.score < 0.7 for r in rows)


def test_scoring_needs_little_memory_for_many_texts():
    grams = toxicity._grams(np.frombuffer(b" rude words ", dtype=np.uint8))
    grams.sort()
    contexts = np.unique(grams >> 8)
    model = SimpleNamespace(value=(grams, np.ones(len(grams)), contexts, np.zeros(len(contexts))))
    # Made up for the test.
    texts = ["plain text " * 100] * 4000 + ["plain " * 200_000 + "rude words" + " plain" * 200_000, "rude words"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    score = toxicity._peaks(model, "text", T.StructType().add("text", "string").add("score", "double"))
    tracemalloc.start()
    scores = np.concatenate([b.column("score").to_numpy() for b in score(iter([batch]))])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores[-1] == scores[-2] == 1 and (scores[:-2] < 1).all()
    assert peak < 150e6


def test_quality_on_held_out_documents(spark):
    docs, labels = made_up_documents(900, "%% zgru ")
    frame, marks = spark.createDataFrame(docs, TEXTS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = quality_report(frame, marks).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows, labels, 1) > 0.97


def test_without_labels_or_rows(spark):
    frame = spark.createDataFrame([(1, "a text", None)], TEXTS)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for report in (toxicity_report, quality_report):
        assert report(frame, none).first().predicted == 0
        assert report(frame.limit(0), none).count() == 0
