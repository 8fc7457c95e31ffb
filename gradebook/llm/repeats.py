"""Removal of passages that already occurred earlier in the corpus.

A byte goes if some string of SPAN bytes around it also starts earlier: in a
document with a smaller id, or further up in the same one.  The method is that
of prefix-free parsing.  Rolling hashes set triggers: in every stretch of SPAN
bytes, the GRAM bytes with the smallest hash.  All stretches with one trigger
form a phrase, so equal stretches lie at equal places of phrases with equal
triggers, and a corpus with many repeats has a small dictionary of phrases.

1. Triggers that occur more than once are found by an aggregate of hashes.
2. Their phrases are listed; a phrase that occurred before goes as a whole.
3. Different phrases with one trigger may overlap in part.  Only for the first
   copy of each, its suffixes of SPAN bytes are brought into corpus order (by
   hash of the suffix, then position), which shows the earliest of equal ones.

Suffixes of unrepeated text are never sorted, and no document, phrase or
suffix group is gathered in one task.  Phrases are equal if their hash and that
of their trigger are, 64 bits each; suffixes are compared by 64 bits.
Null texts are empty.  Rows that share an id count as equally early.  Texts
shorter than SPAN bytes stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.llm.frames import written
from gradebook.llm.marks import are_marked, marked
from gradebook.llm.tokens import DOWN, UP, mix, slices, text_bytes
from gradebook.session import fresh_run_dir

SPAN = 100
GRAM = 44
#: Bytes of text that are parsed at once; about 60 times as much memory is needed meanwhile.
PARSED_BYTES = 1 << 18

_BYTES = mix(np.arange(1000, 1256, dtype=np.uint64))
_HIGH = np.uint64((1 << 64) - (1 << 24))


class Phrases(NamedTuple):
    """Runs of stretches with one trigger: row, first start in the row, number of starts, hashes; and what hashes stretches."""
    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    trigger: np.ndarray
    phrase: np.ndarray
    place: np.ndarray
    sums: np.ndarray


def _hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[begin]) * DOWN[begin])


def parse(data: np.ndarray, at: np.ndarray) -> Phrases:
    """The phrases of concatenated texts."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * UP[:len(data)], out=sums[1:])
    starts = len(data) - SPAN + 1
    none = np.zeros(0, dtype=np.int64)
    if starts <= 0:
        return Phrases(none, none, none, none, none, none, sums)
    places = np.arange(len(data) - GRAM + 1)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * DOWN[:len(places)])
    least = (grams & _HIGH) | (np.uint64((1 << 24) - 1) - places.astype(np.uint64))  # of equal hashes, the rightmost
    width, size = SPAN - GRAM + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:starts], least[width - size:width - size + starts])
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    long = np.diff(at) >= SPAN
    np.add.at(inside, at[:-1][long], 1)
    np.add.at(inside, at[1:][long] - SPAN + 1, -1)
    valid = np.cumsum(inside)[:starts] > 0
    new = valid.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new)
    last = valid.copy()
    last[:-1] &= new[1:] | ~valid[1:]
    last = np.flatnonzero(last)
    anchor = (1 << 24) - 1 - (least[first] & ~_HIGH).astype(np.int64)
    row = np.searchsorted(at, first, side="right") - 1
    return Phrases(row, first - at[row], last - first + 1, grams[anchor].view(np.int64),
                   _hash(sums, first, last + SPAN).view(np.int64), first, sums)


def _parsed(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, int, Phrases]]:
    """Parse some rows at a time; a very long text in pieces that overlap by a stretch."""
    for part in slices(batch, "text", PARSED_BYTES):
        data, at = text_bytes(part.column("text"))
        if len(data) <= PARSED_BYTES:
            yield part, 0, parse(data, at)
        else:
            row = int(np.flatnonzero(np.diff(at))[-1])
            for begin in range(0, len(data), PARSED_BYTES):
                piece = data[begin:begin + PARSED_BYTES + SPAN - 1]
                yield part.slice(row, 1), begin, parse(piece, np.array([0, len(piece)]))


def _triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, found in _parsed(batch):
            yield pa.RecordBatch.from_arrays([pa.array(found.trigger)], names=["trigger"])


def _phrase_rows(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, begin, found in _parsed(batch):
                keep = np.flatnonzero(are_marked(shared.value, found.trigger))
                rows = pa.array(found.row[keep])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(rows), part.column("digest").take(rows), pa.array(found.trigger[keep]), pa.array(found.phrase[keep]),
                     pa.array(found.start[keep] + begin), pa.array(found.count[keep])],
                    names=["id", "digest", "trigger", "phrase", "start", "count"])
    return run


def _suffix_rows(mixed, first_copies):
    """Hashes of all stretches of phrases that share a trigger with others, from the first copy of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, begin, found in _parsed(batch):
                ids = part.column("id").to_numpy()[found.row]
                keep = np.flatnonzero(are_marked(mixed.value, found.trigger))
                keep = keep[are_marked(first_copies.value, (found.phrase ^ ids ^ (found.start + begin))[keep])]
                counts = found.count[keep]
                step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                place = np.repeat(found.place[keep], counts) + step
                rows = pa.array(np.repeat(found.row[keep], counts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(rows), part.column("digest").take(rows),
                     pa.array(_hash(found.sums, place, place + SPAN).view(np.int64)),
                     pa.array(np.repeat(found.start[keep], counts) + step + begin)], names=["id", "digest", "suffix", "start"])
    return run


def repeated_spans(texts: DataFrame, work: str) -> DataFrame:
    """Columns id, digest and ``spans`` (start, count of stretches) for every text with repeated stretches."""
    spark = texts.sparkSession
    seen = texts.select("text").mapInArrow(_triggers, "trigger long").groupBy("trigger").count().filter("count > 1")
    table = spark.sparkContext.broadcast(marked(seen, "trigger"))
    phrases = written(spark, texts.mapInArrow(
        _phrase_rows(table), "id long, digest long, trigger long, phrase long, start long, count long"), f"{work}/phrases")
    firsts = written(spark, phrases.groupBy("trigger", "phrase").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("copies")),
                     f"{work}/dictionary")
    # Written, so that its shuffles are gone before suffixes are dealt out.
    again = written(spark, phrases.join(firsts.filter("copies > 1").select("trigger", "phrase", "first"), ["trigger", "phrase"])
                    .filter(F.struct("id", "start") > F.col("first")).select("id", "digest", "start", "count"), f"{work}/again")

    mixed = firsts.groupBy("trigger").agg(F.min("phrase").alias("low"), F.max("phrase").alias("high")).filter("low < high").select("trigger")
    key = F.col("phrase").bitwiseXOR(F.col("first.id")).bitwiseXOR(F.col("first.start"))
    first_copies = firsts.join(mixed, "trigger", "left_semi").select(key.alias("key"))
    tables = [spark.sparkContext.broadcast(t) for t in (marked(mixed, "trigger"), marked(first_copies, "key"))]
    # Dealt out once by suffix; the aggregate and the join both read that one shuffle.
    suffixes = texts.mapInArrow(_suffix_rows(*tables), "id long, digest long, suffix long, start long").repartition("suffix")
    earliest = (suffixes.groupBy("suffix").agg(F.min(F.struct("id", "start", "digest")).alias("first"), F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1").select("suffix", F.struct("first.id", "first.start").alias("first")))
    partial = (suffixes.join(earliest, "suffix").filter(F.struct("id", "start") > F.col("first"))
               .select("id", "digest", "start", F.lit(1).cast("long").alias("count")))
    return again.union(partial).groupBy("id", "digest").agg(F.collect_set(F.struct("start", "count")).alias("spans"))


def without_spans(data: np.ndarray, at: np.ndarray, spans: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Concatenated texts without their repeated stretches, and the number of runs removed from each.

    Some texts have a span for nearly every byte, so spans stay in arrays.
    """
    row = np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
    flat = spans.flatten()
    start = at[row] + flat.field("start").to_numpy()
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + flat.field("count").to_numpy() - 1 + SPAN, -1)
    gone = np.cumsum(edge, dtype=np.int32)[:-1] > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = at[:-1][np.diff(at) > 0]
    begins[heads] = gone[heads]  # a run ends with its text
    runs = np.searchsorted(np.flatnonzero(begins), at)
    places = at - np.searchsorted(np.flatnonzero(gone), at)
    kept = pa.Array.from_buffers(pa.binary(), len(spans), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data[~gone])])
    return kept, np.diff(runs)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("digest"),
                        text.alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    work = fresh_run_dir(spark, "repeats")
    spans = written(spark, repeated_spans(texts.drop("doc_id"), work), f"{work}/spans")
    touched = spark.sparkContext.broadcast(marked(spans, "digest"))

    def with_mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = are_marked(touched.value, batch.column("digest").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(mark)], names=[*batch.schema.names, "touched"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PARSED_BYTES):  # the spans of much text take much memory
                data, at = text_bytes(part.column("text"))
                kept, runs = without_spans(data, at, part.column("spans"))
                sizes = np.diff(at)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), kept, pa.array(sizes), pa.array(sizes - pc.binary_length(kept).to_numpy()), pa.array(runs)],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])
    # Only texts that may have repeats meet their spans in a shuffle.
    split = texts.mapInArrow(with_mark, "id long, digest long, text string, doc_id long, touched boolean")
    columns = ["doc_id", "text", "spans"]
    untouched = split.filter("not touched").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return (split.filter("touched").join(spans, ["id", "digest"], "left").select(columns).union(untouched.select(columns))
            .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def repeats_report(docs: DataFrame) -> DataFrame:
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
