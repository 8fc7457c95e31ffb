"""Quality classifier: a linear support vector machine on naive Bayes features.

Features are the distinct words, symbol runs and pairs of either in a text,
hashed to FEATURES columns.  Each is scaled by its naive Bayes log-count ratio
between the two classes, and a hinge-loss model is fitted by dual coordinate
descent.  A sigmoid turns its margins into probabilities.

The fit uses a bounded sample, ``per_class`` labelled documents of each class;
scores cover every document and whole texts.  A null or empty text has no
features and gets the probability of the model's offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.llm.labelled import calibrate, id_remainder, labelled_sample
from gradebook.llm.tokens import ALPHANUMERIC, SYMBOLS, run_hashes, slices, text_bytes, word_hashes

BITS = 18
FEATURES = 1 << BITS


def feature_ids(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature ids of each row, with their row numbers; sorted by row."""
    found = []
    for kind, weights in enumerate((ALPHANUMERIC, SYMBOLS)):
        words, word_at = word_hashes(data, at, weights)
        row = np.repeat(np.arange(len(at) - 1), np.diff(word_at))
        for n in (1, 2):
            grams = run_hashes(words ^ np.uint64(kind), n)
            same = row[:len(grams)] == row[n - 1:n - 1 + len(grams)]
            found.append((row[:len(grams)][same] << BITS) | (grams[same] >> np.uint64(64 - BITS)).astype(np.int64))
    keys = np.unique(np.concatenate(found))
    return keys >> BITS, keys & (FEATURES - 1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            rows, ids = feature_ids(*text_bytes(part.column("text")))
            at = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("y"), part.column("tuning"), lists], names=["y", "tuning", "features"])


def fit_svm(features: list[np.ndarray], y: np.ndarray, cost: float = 1.0, passes: int = 10) -> np.ndarray:
    """Weights per feature id, and the offset in the last place."""
    counts = np.ones((2, FEATURES))
    for ids, label in zip(features, y, strict=True):
        counts[int(label), ids] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(y == 1, 1.0, -1.0)
    scaled = [ratio[ids] / max(1.0, np.sqrt(np.square(ratio[ids]).sum())) for ids in features]
    limits = cost * len(y) / (2 * np.where(y == 1, max(1, (y == 1).sum()), max(1, (y == 0).sum())))
    norms = np.array([np.square(x).sum() + 1 for x in scaled])
    w, offset, alpha, rng = np.zeros(FEATURES), 0.0, np.zeros(len(y)), np.random.default_rng(7)
    for _ in range(passes):
        for i in rng.permutation(len(y)):
            slope = signs[i] * (w[features[i]] @ scaled[i] + offset) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), limits[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                w[features[i]] += step * scaled[i]
                offset += step
                alpha[i] = new
    return np.concatenate([w * ratio, ratio, [offset]])


def margins(model: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Distances from the separating plane, for texts scaled to unit length."""
    sums = np.bincount(rows, model[ids], minlength=count)
    norms = np.sqrt(np.bincount(rows, np.square(model[FEATURES + ids]), minlength=count))
    return sums / np.maximum(norms, 1.0) + model[-1]


def quality_report(docs: DataFrame, labels: DataFrame, per_class: int = 3_000, threshold: float = 0.3) -> DataFrame:
    """Scores of all documents; labels of the held-out fifth are never used."""
    spark = docs.sparkSession
    held_out = id_remainder(5) == 0
    learnt = labels.filter(~held_out)
    # At most 2 * per_class ids are broadcast.
    sample = (docs.select("doc_id", "text").join(F.broadcast(labelled_sample(learnt, "quality", per_class)), "doc_id")
              .select("y", "tuning", "text").mapInArrow(_features, "y int, tuning boolean, features array<int>").toArrow())
    y, tuning = sample["y"].to_numpy(), sample["tuning"].to_numpy()
    features = [np.asarray(f.values) for f in sample["features"]]
    fitting = [i for i in range(len(y)) if not tuning[i]]
    model = fit_svm([features[i] for i in fitting], y[fitting])
    tuned = [i for i in range(len(y)) if tuning[i]]
    rows = np.repeat(np.arange(len(tuned)), [len(features[i]) for i in tuned]).astype(np.int64)
    ids = np.concatenate([features[i] for i in tuned] or [np.zeros(0, np.int32)]).astype(np.int64)
    share = learnt.filter(F.col("quality").isin(0, 1)).agg(F.avg("quality")).first()[0] or 0.0
    slope, offset = calibrate(margins(model, rows, ids, len(tuned)), y[tuned], share)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, ids = feature_ids(*text_bytes(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(margins(shared.value, rows, ids, part.num_rows))], names=["doc_id", "margin"])

    ids_only = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    score = 1 / (1 + F.exp(-(F.col("margin") * max(slope, 0.0) + offset)))
    return (ids_only.mapInArrow(run, "doc_id long, margin double").withColumn("score", score)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
