"""Toxicity by two class-conditional Kneser-Ney language models over bytes.

One model is trained on toxic documents, one on ordinary ones.  Both back off
to the same lower-order distribution, which counts in how many different
contexts each expression occurs in the whole corpus, labelled or not; rare
expressions are smoothed by those shared counts instead of by chance.  A text
is scored by its most toxic passage: the largest log-likelihood ratio of the
two models over PASSAGE consecutive bytes, divided by that length.  One insult
in a long text thus weighs as much as in a short one.

The class counts come from a bounded sample (``per_class`` documents a class);
the shared counts and the scores cover every document.  The broadcast model
holds only n-grams of the sample, at most MAX_GRAMS.  Null and empty texts
have ratio 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.frames import free_name, written
from gradebook.llm.labelled import calibrate, id_remainder, labelled_sample
from gradebook.llm.tokens import slices, text_bytes
from gradebook.session import fresh_run_dir

ORDER = 4
PASSAGE = 8
DISCOUNT = 0.75
MAX_GRAMS = 8_000_000
PIECE = 4 << 20
#: Bytes of text that are scored at once; about 80 times as much memory is needed meanwhile.
SCORED = 1 << 19

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def _padded(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a space before and after each, and the start of each space before."""
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
    out = np.full(len(data) + len(at), 32, dtype=np.uint8)
    out[np.arange(len(data)) + rows + 1] = data
    return out, at + np.arange(len(at))


def _grams(data: np.ndarray) -> np.ndarray:
    """Every ORDER consecutive bytes as one number."""
    low = _LOWER[data]
    out = np.zeros(max(0, len(low) - ORDER + 1), dtype=np.uint64)
    for k in range(ORDER):
        out = (out << np.uint64(8)) | low[k:k + len(out)]
    return out.view(np.int64)


def _pieces(batch: pa.RecordBatch, column: str, overlap: int, limit: int = PIECE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Padded texts of some rows at a time; a very long text comes in overlapping pieces."""
    row = 0
    for part in slices(batch, column, limit):
        data, at = _padded(*text_bytes(part.column(column)))
        if part.num_rows == 1 and len(data) > 2 * limit:
            for begin in range(0, len(data) - overlap, limit):
                piece = data[begin:begin + limit + overlap]
                yield row, 1, piece, np.array([0, len(piece) - 1])
        else:
            yield row, part.num_rows, data, at
        row += part.num_rows


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, rows, data, at in _pieces(batch, "text", ORDER - 1):
            y = np.repeat(np.array(batch.column("y"))[row:row + rows], np.diff(at))
            grams = _grams(data)
            for label in (0, 1):
                found, counts = np.unique(grams[y[:len(grams)] == label], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts * label), pa.array(counts * (1 - label))],
                                                 names=["gram", "toxic", "ordinary"])


def _distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for _, _, data, _ in _pieces(batch, "text", ORDER - 1):
            seen = np.union1d(seen, _grams(data))
            if len(seen) > MAX_GRAMS:
                yield pa.RecordBatch.from_arrays([pa.array(seen)], names=["gram"])
                seen = seen[:0]
    yield pa.RecordBatch.from_arrays([pa.array(seen)], names=["gram"])


def log_ratios(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log-likelihood ratios: of the counted n-grams, and of other bytes after each counted context."""
    contexts, of = np.unique(grams >> 8, return_inverse=True)
    logs, backoffs = [], []
    for counts in (toxic, ordinary):
        total, kinds = np.bincount(of, counts), np.bincount(of, counts > 0)
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        logs.append(np.log(np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[of] + backoff[of] * shared))
        backoffs.append(np.log(backoff))
    return logs[0] - logs[1], contexts, backoffs[0] - backoffs[1]


def _peaks(shared_model, name: str, schema: T.StructType):
    """Replace the last column by the largest mean ratio of any passage."""
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, ratios, contexts, backoffs = shared_model.value
        known, after = pd.Index(grams), pd.Index(contexts)
        for batch in batches:
            peaks = np.full(batch.num_rows, -np.inf)
            for row, rows, data, at in _pieces(batch, name, ORDER + PASSAGE, SCORED):
                found = _grams(data)
                place = known.get_indexer(found)
                value = np.append(ratios, 0.0)[place]
                new = np.flatnonzero(place < 0)
                value[new] = np.append(backoffs, 0.0)[after.get_indexer(found[new] >> 8)]
                sums = np.concatenate([[0], np.cumsum(value), np.zeros(ORDER)])
                ends = np.maximum(at[1:] + 2 - ORDER, at[:-1])  # n-grams of a row end before this place
                width = np.minimum(PASSAGE, ends - at[:-1])
                short = width < PASSAGE
                best = np.where(short, sums[ends] - sums[at[:-1]], -np.inf)
                if not short.all():
                    windows = np.full(len(data) + 1, -np.inf)
                    count = len(value) - PASSAGE + 1
                    windows[:count] = sums[PASSAGE:PASSAGE + count] - sums[:count]
                    inside = np.zeros(len(data) + 2, dtype=np.int64)
                    np.add.at(inside, at[:-1][~short], 1)
                    np.add.at(inside, ends[~short] - PASSAGE + 1, -1)
                    windows[np.cumsum(inside)[:len(windows)] <= 0] = -np.inf
                    best = np.where(short, best, np.maximum.reduceat(windows, at[:-1]))
                peaks[row:row + rows] = np.maximum(peaks[row:row + rows], best / PASSAGE)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.where(np.isfinite(peaks), peaks, 0.0))], names=names)
    return run


def with_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4_000, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of being toxic, learnt from ``labels`` (doc_id, toxic) of the same documents."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col(text).alias("text"))
    tail = F.col("gram").bitwiseAND(F.lit((1 << 8 * (ORDER - 1)) - 1))
    # Written because it is read twice: one pass over all texts, and one row per ORDER - 1 bytes at most.
    corpus = written(spark, texts.select("text").mapInArrow(_distinct_grams, "gram long").distinct()
                     .groupBy(tail.alias("tail")).agg(F.count(F.lit(1)).alias("n")), f"{fresh_run_dir(spark, 'toxicity')}/contexts")
    totals = corpus.groupBy(F.shiftright("tail", 8).alias("before")).agg(F.sum("n").alias("total"))
    while True:
        sample = labelled_sample(labels, "toxic", per_class)
        # At most 2 * per_class ids are broadcast.
        chosen = texts.join(F.broadcast(sample), "doc_id")
        counts = (chosen.filter(~F.col("tuning")).select("y", "text")
                  .mapInArrow(_class_counts, "gram long, toxic long, ordinary long")
                  .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
        model = (counts.withColumn("tail", tail).join(corpus, "tail").withColumn("before", F.shiftright("tail", 8)).join(totals, "before")
                 .select("gram", "toxic", "ordinary", (F.col("n") / F.col("total")).alias("shared")).limit(MAX_GRAMS + 1).toArrow())
        if model.num_rows <= MAX_GRAMS:
            break
        per_class //= 2  # a smaller sample keeps the broadcast bounded
    grams, toxic, ordinary, shared = (c.to_numpy() for c in model.columns)
    ratios, contexts, backoffs = log_ratios(grams, toxic, ordinary, shared) if len(grams) else (shared, grams, shared)
    shared_model = spark.sparkContext.broadcast((grams, ratios, contexts, backoffs))

    def peaks(df: DataFrame, name: str) -> DataFrame:
        schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in df.schema), T.StructField(score, T.DoubleType())])
        return df.mapInArrow(_peaks(shared_model, name, schema), schema)

    tuned = peaks(chosen.filter("tuning").select("y", "text"), "text").select("y", score).toArrow()
    share = labels.filter(F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0] or 0.0
    slope, offset = calibrate(tuned.column(1).to_numpy(), tuned.column(0).to_numpy(), share)
    probability = 1 / (1 + F.exp(-(F.col(score) * max(slope, 0.0) + offset)))
    return peaks(docs.drop(score), text).withColumn(score, probability)


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Scores of all documents; labels of the held-out third are never used."""
    held_out = id_remainder(3) == 1
    return (with_toxicity(docs.select("doc_id", "text"), labels.filter(~held_out))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents scored below the threshold, with their own columns only."""
    score = free_name(docs, "score")
    return with_toxicity(docs, labels.filter(id_remainder(3) != 1), score=score).filter(F.col(score) < threshold).select(docs.columns)
