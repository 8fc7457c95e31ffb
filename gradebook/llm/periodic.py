"""Periodic runs: stretches of text that repeat the same few words over and over.

A run of period ``q`` is a stretch in which words ``q`` apart are equal, with
no smaller period, at least ``max(SHORTEST, TIMES * q)`` words long and as long
as possible.  Every word of such a run therefore occurs ``TIMES`` times or more
in any segment that holds the run.  That gives two steps:

1. Recursive splitting.  Words that occur fewer times in their segment cut it;
   the parts are counted again, until no segment changes.  All texts of a batch
   are split together, and ordinary prose leaves nothing.
2. Lag scan.  Surviving segments are cut into blocks of ``q`` words for every
   possible ``q``; three equal blocks in a row show where words may repeat at
   that lag, and only there are words compared.  The blocks' hashes merely
   point to places: whether words are equal is decided by the words.

Nothing is shuffled, and each text is judged alone.  Words are what ASCII white
space separates; upper and lower case differ.  A null or empty text has no
runs and stays as it is.  Rows may repeat and ids may be missing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.frames import free_name
from gradebook.llm.tokens import RATIO, mix, powers, slices, text_bytes

SHORTEST = 6
TIMES = 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def frequent_segments(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the segments in which every word is frequent.

    ``words`` are numbered words of several texts, and ``text`` is the number
    of the text that each belongs to.
    """
    place, segment = np.arange(len(words)), text
    width = int(words.max(initial=0)) + 1
    while len(place):
        _, kind, times = np.unique(segment * width + words[place], return_inverse=True, return_counts=True)
        rare = times[kind] < TIMES
        cut = np.zeros(segment.max() + 1, dtype=bool)
        cut[segment[rare]] = True
        stable = ~cut[segment]
        first = np.flatnonzero(stable & np.append(True, segment[1:] != segment[:-1]))
        last = np.flatnonzero(stable & np.append(segment[1:] != segment[:-1], True))
        yield from zip(place[first].tolist(), (place[last] + 1).tolist(), strict=True)
        rest = ~stable & ~rare
        place, segment = place[rest], segment[rest]
        if len(place):
            new = np.append(True, (np.diff(place) != 1) | (np.diff(segment) != 0))
            segment = np.cumsum(new) - 1
            long = (np.bincount(segment) >= SHORTEST)[segment]
            place, segment = place[long], segment[long]


def runs_of_segment(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run among the words of one segment."""
    found = []
    size = len(words)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * powers(RATIO, size), out=sums[1:])
    reach = np.zeros(size + 1, dtype=np.int64)  # per word, the furthest end of a known run around it
    for period in range(1, size // TIMES + 1):
        blocks = np.diff(sums[::period])
        same = blocks[:-1] * np.uint64(pow(RATIO, period, 1 << 64)) == blocks[1:]
        same = np.flatnonzero(same[:-1] & same[1:])
        if not len(same):
            continue
        breaks = np.flatnonzero(np.diff(same) != 1) + 1
        firsts, lasts = same[np.append(0, breaks)], same[np.append(breaks, len(same)) - 1]
        for begin, end in zip((firsts * period).tolist(), ((lasts + 3) * period).tolist(), strict=True):
            if reach[begin] >= end:  # part of a run with a smaller period
                continue
            low, high = max(0, begin - period), min(size, end + period)
            equal = np.concatenate([[False], words[low:high - period] == words[low + period:high], [False]])
            edges = np.flatnonzero(equal[1:] != equal[:-1]) + low
            for start, stop in zip(edges[::2].tolist(), (edges[1::2] + period).tolist(), strict=True):
                if stop - start >= max(SHORTEST, TIMES * period) and reach[start] < stop:
                    found.append((start, stop - start, period))
                    reach[start:stop] = np.maximum(reach[start:stop], stop)
    return found


def runs_of_texts(texts: list[list[bytes]]) -> dict[int, list[tuple[int, int, int]]]:
    """The runs, by start and period, of each text that has any; texts are lists of words."""
    number = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    words = np.fromiter((number[w] for t in texts for w in t), dtype=np.int64, count=int(sizes.sum()))
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)
    found = defaultdict(list)
    for start, end in frequent_segments(words, text):
        own = int(text[start])
        offset = start - int(begins[own])
        found[own] += [(s + offset, length, period) for s, length, period in runs_of_segment(words[start:end])]
    return {own: sorted(runs, key=lambda r: (r[0], r[2])) for own, runs in found.items() if runs}


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    gone = np.zeros(len(words), dtype=bool)
    for start, length, period in runs:
        gone[start + period:start + length] = True
    return [words[i] for i in np.flatnonzero(~gone)]


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, by start and period, and ``collapsed``.

    Starts, lengths and periods are counted in words.  ``collapsed`` is the text
    with only the first period of each run, its words joined by single spaces.
    Existing columns of these names are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    names, at = [*docs.columns, "runs", "collapsed"], docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, names[at]):
                data, ends = text_bytes(part.column(at))
                data = data.tobytes()
                texts = [data[i:j].split() for i, j in zip(ends[:-1], ends[1:], strict=True)]
                found = runs_of_texts(texts)
                runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found.get(i, ())] for i in range(len(texts))]
                rest = [b" ".join(_collapsed(words, found[i]) if i in found else words) for i, words in enumerate(texts)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(runs, pa.list_(RUN)), pa.array(rest, pa.binary()).cast(pa.string())], names=names)
    return docs.mapInArrow(run, T.StructType([*docs.schema, *T.StructType.fromDDL(f"runs {RUNS}, collapsed string")]))


def without_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every run cut down to its first period; other texts keep their white space."""
    kept = {c: free_name(docs, c) for c in docs.columns if c in ("runs", "collapsed")}
    found = find_runs(docs.withColumnsRenamed(kept), text)
    back = {new: old for old, new in kept.items()}
    return found.withColumn(text, F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col(text))).drop(
        "runs", "collapsed").withColumnsRenamed(back)


def runs_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the one repeated most often, and digests of all runs and of the collapsed text."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period")))), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    # Exact comparison of length / period by cross multiplication; runs come by start and period.
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    top = F.reduce("runs", none, lambda best, r: F.when(
        best.isNull() | (r.length * best.period > best.length * r.period), r).otherwise(best))
    return (find_runs(docs.select("doc_id", "text")).withColumn("top", top)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
