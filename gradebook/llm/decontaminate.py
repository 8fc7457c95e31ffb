"""Benchmark decontamination: find test-set passages inside training texts.

Every run of ``n`` consecutive words of a benchmark item is a window; a
shorter item is one window as a whole.  The windows' hashes are broadcast in
blocks of bounded size, so a large benchmark takes several passes inside one
narrow stage and nothing is shuffled.  Each task slides over the word hashes
of whole documents, and a hash hit counts only if the words themselves agree.

Words are runs of a-z, 0-9 and characters beyond ASCII after lower-casing
A-Z.  Null and empty texts have no words and are never hit; items without
words have no windows; items without an id mark words but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.frames import free_name
from gradebook.llm.tokens import ALPHANUMERIC, run_hashes, slices, text_bytes, word_hashes

BLOCK_BYTES = 32 << 20

_PLAIN = bytes((b + 32 if 65 <= b < 91 else b) if ALPHANUMERIC[b] else 32 for b in range(256))


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def benchmark_windows(benchmark: DataFrame, n: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows: ``length`` in words, ``words`` joined by spaces, and the ``items`` they come from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, lengths, found = [], [], []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = normalised_words((value or "").encode())
                size = min(n, len(words))
                for i in range(len(words) - size + 1 if size else 0):
                    items.append(name)
                    lengths.append(size)
                    found.append(b" ".join(words[i:i + size]))
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(lengths, pa.int32()),
                                              pa.array(found, pa.binary())], names=["item", "length", "words"])
    windows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    return (windows.mapInArrow(run, "item string, length int, words binary")
            .groupBy("length", "words").agg(F.collect_set("item").alias("items")))


def _blocks(windows: DataFrame) -> Iterator[list]:
    """The windows in lists of at most BLOCK_BYTES, fetched one partition at a time."""
    block, size = [], 0
    for row in windows.toLocalIterator():
        cost = 120 + len(row.words) + 20 * len(row.items)
        if block and size + cost > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.length, bytes(row.words), row.items))
        size += cost
    yield block


def _index(block: list) -> dict[int, tuple]:
    """Per window length: a bit table over hash ends for a quick test, and the windows by hash."""
    index = {}
    for length in {w[0] for w in block}:
        own = [w for w in block if w[0] == length]
        joined = np.frombuffer(b"".join(w[1] + b" " for w in own), dtype=np.uint8)
        hashes = run_hashes(word_hashes(joined, np.array([0, len(joined)]), ALPHANUMERIC)[0], length)[::length]
        quick = np.zeros(1 << 22, dtype=bool)
        quick[hashes >> np.uint64(42)] = True
        by_hash: dict[int, list] = {}
        for h, window in zip(hashes.tolist(), own, strict=True):
            by_hash.setdefault(h, []).append(window)
        index[length] = quick, np.sort(hashes), by_hash
    return index


def _scan(shared, text: int, names: list[str]):
    """Add one block's hits to the last two columns: hit word runs, and item ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(shared.value)
        for batch in batches:
            for part in slices(batch, names[text]):
                data, at = text_bytes(part.column(text))
                hashes, word_at = word_hashes(data, at, ALPHANUMERIC)
                spans, items = part.column(len(names) - 2).to_pylist(), part.column(len(names) - 1).to_pylist()
                for length, (quick, known, by_hash) in index.items():
                    windows = run_hashes(hashes, length)
                    hits = np.flatnonzero(quick[windows >> np.uint64(42)])
                    hits = hits[known[np.minimum(np.searchsorted(known, windows[hits]), len(known) - 1)] == windows[hits]]
                    rows = np.searchsorted(word_at, hits, side="right") - 1
                    inside = hits + length <= word_at[rows + 1]
                    last, words = -1, []
                    for hit, row in zip(hits[inside].tolist(), rows[inside].tolist(), strict=True):
                        if row != last:
                            last, words = row, normalised_words(data[at[row]:at[row + 1]].tobytes())
                        start = hit - int(word_at[row])
                        passage = b" ".join(words[start:start + length])
                        for _, window, ids in by_hash[int(windows[hit])]:
                            if window == passage:
                                spans[row].append({"start": start, "end": start + length})
                                items[row] = sorted({*items[row], *ids})
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-3], pa.array(np.diff(word_at)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(items, pa.list_(pa.string()))], names=names)
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (word ranges that may overlap) and ``items`` (sorted benchmark ids)."""
    spark = docs.sparkSession
    names = [*docs.columns, "n_words", "hits", "items"]
    span = "array<struct<start: bigint, end: bigint>>"
    out = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() as {span})").alias("hits"),
                      F.expr("cast(array() as array<string>)").alias("items"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])
    for block in _blocks(benchmark_windows(benchmark, n)):
        out = out.mapInArrow(_scan(spark.sparkContext.broadcast(block), docs.columns.index(text), names), schema)
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark windows, and a digest of the items found."""
    hit = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda s: F.sequence(s.start, s.end - 1))))).cast("long")
    return (find_contamination(docs.select("doc_id", "text"), benchmark, n)
            .select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.size("hits") > 0).alias("contaminated")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns only."""
    plain = docs.withColumnsRenamed({c: free_name(docs, c) for c in docs.columns if c in ("n_words", "hits", "items")})
    return find_contamination(plain, benchmark, n).filter(F.size("hits") == 0).select(plain.columns).toDF(*docs.columns)


def without_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """All documents, with the words inside benchmark windows (and what stands between those words) cut from their texts."""
    plain = docs.withColumnsRenamed({c: free_name(docs, c) for c in docs.columns if c in ("n_words", "hits", "items")})
    found = find_contamination(plain, benchmark, n)
    names, at = plain.columns, plain.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for row, spans in enumerate(batch.column(batch.num_columns - 2).to_pylist()):
                if spans:
                    texts[row] = _cut(texts[row].encode(), spans).decode()
            columns = list(batch.columns[:-3])
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return found.mapInArrow(cut, plain.schema).toDF(*docs.columns)


def _cut(text: bytes, spans: list[dict]) -> bytes:
    word = ALPHANUMERIC[np.frombuffer(text, dtype=np.uint8)] != 0
    edge = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]])))
    starts, ends = edge[::2], edge[1::2]
    gone = np.zeros(len(text), dtype=bool)
    for span in spans:
        gone[starts[span["start"]]:ends[span["end"] - 1]] = True
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
