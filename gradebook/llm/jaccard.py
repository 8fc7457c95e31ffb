"""Exact Jaccard similarity join on word n-grams, by prefix filtering.

Two texts that share enough n-grams must share one among the first few of
each, when both are sorted by the same order.  With rare n-grams first those
prefixes hardly meet by chance.  The steps:

1. One pass hashes the n-grams of each text.  Texts with equal sets become one
   node, so exact copies are never compared.  The same pass counts n-grams in
   a table of fixed size; it only fixes the order, so its rounding costs time
   at most, never a link.
2. A second pass lists each node's prefix.  N-grams in the prefixes of two
   nodes or more are kept.
3. Pairs with a prefix n-gram in common pass three filters: lengths, the
   position of the common n-gram, and a suffix filter (parities of 256 hash
   classes, whose differing bits never exceed the real difference).
4. First every node is compared with one hub per n-gram; what is linked then
   counts as one component, and only pairs of different components follow.
   Large groups of near copies therefore cost about one comparison a member.
5. Pairs of large sets pass the suffix filter by chance, so they meet a wider
   one first.  Each surviving pair is verified once, on the full sets.

Null and empty texts have no n-grams and link with nothing.  A text of fewer
than ``n`` words has one n-gram, the whole text.  Rows without an id take part
and come last in the choice of a representative.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.components import connected_components
from gradebook.llm.frames import free_name, written
from gradebook.llm.marks import are_marked, marked, where_marked
from gradebook.llm.tokens import SPACED, mix, ngram_hashes, slices, text_bytes, word_hashes
from gradebook.session import fresh_run_dir

SLOTS_LOG2 = 20
BLOCKS = 16
SKETCH = ["s0", "s1", "s2", "s3"]
#: Sets of LARGE n-grams or more also have a sketch of WIDE bits.
LARGE = 512
WIDE = 8192
NO_ID = 1 << 62


def _sets(batch: pa.RecordBatch, text: str, n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of rows with the sorted distinct n-gram hashes of each row."""
    for part in slices(batch, text):
        grams, at = ngram_hashes(*word_hashes(*text_bytes(part.column(text)), SPACED), n)
        yield part, [np.unique(grams[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)]


def _set_id(grams: np.ndarray) -> int:
    """A 64-bit key of a set: equal sets have equal keys."""
    if not len(grams):
        return 0
    total = mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(np.array([total]))[0].view(np.int64))


def _sketch(grams: np.ndarray, bits: int = 256) -> np.ndarray:
    parity = np.bincount((mix(grams) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def _summaries(text: str, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOTS_LOG2, dtype=np.int64)
        for batch in batches:
            for part, sets in _sets(batch, text, n):
                full = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                counts += np.bincount((full >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64), minlength=len(counts))
                sketches = np.array([_sketch(s) for s in sets]).reshape(-1, 4)
                rows = len(sets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_id(s) for s in sets], pa.int64()), *(pa.array(sketches[:, i]) for i in range(4)),
                     pa.array([_sketch(s, WIDE) if len(s) >= LARGE else None for s in sets], pa.list_(pa.int64())),
                     pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())],
                    names=["doc_id", "n", "node", *SKETCH, "wide", "block", "counts"])
        blocks = np.split(counts.astype(np.uint32), BLOCKS)
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(BLOCKS, pa.int64())] * 7, pa.nulls(BLOCKS, pa.list_(pa.int64())),
             pa.array(range(BLOCKS), pa.int32()), pa.array([b.tobytes() for b in blocks])],
            names=["doc_id", "n", "node", *SKETCH, "wide", "block", "counts"])
    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
            part = np.frombuffer(counts.as_buffer(), dtype=np.uint32).astype(np.uint64)
            total[block] = total[block] + part if block in total else part
    ranks = [np.floor(4 * np.log2(1 + t.astype(np.float64))).astype(np.uint8).tobytes() for t in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(ranks, pa.binary())], names=["block", "ranks"])


def _prefixes(text: str, n: int, percent: int, ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.frombuffer(ranks.value, dtype=np.uint8)
        for batch in batches:
            for _, sets in _sets(batch, text, n):
                grams, nodes, sizes, places = [], [], [], []
                for s in sets:
                    if not len(s):
                        continue
                    length = len(s) - -(-percent * len(s) // 100) + 1
                    order = np.argsort(rank[(s >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)], kind="stable")[:length]
                    grams.append(s[order])
                    nodes.append(np.full(length, _set_id(s), dtype=np.int64))
                    sizes.append(np.full(length, len(s), dtype=np.int64))
                    places.append(np.arange(length, dtype=np.int32))
                if grams:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(grams).view(np.int64)), *(pa.array(np.concatenate(x)) for x in (nodes, sizes, places))],
                        names=["gram", "node", "n", "place"])
    return run


def _full_sets(text: str, n: int, left, right):
    """The sets of nodes marked as left or right side of a pair, from the first row of each; a few others may pass too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for part, sets in _sets(batch, text, n):
                nodes = np.array([_set_id(s) for s in sets], dtype=np.int64)
                rows = part.column("doc_id")
                ids = np.where(rows.is_null(), NO_ID + (nodes & (NO_ID // 2 - 1)), rows.fill_null(0).to_numpy())
                is_left, is_right = (are_marked(side.value, nodes ^ ids) for side in (left, right))
                found = []
                for i in np.flatnonzero(is_left | is_right):
                    entry = nodes[i], is_left[i], is_right[i]
                    if entry not in seen:
                        seen.add(entry)
                        found.append(i)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[found]), pa.array(is_left[found]), pa.array(is_right[found]),
                     pa.array([sets[i].view(np.int64) for i in found], pa.list_(pa.int64()))], names=["node", "left", "right", "grams"])
    return run


def _with_set_id(text: str, n: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in _sets(batch, text, n):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([_set_id(s) for s in sets], pa.int64())],
                                                 names=names)
    return run


def _needed(n1: Column, n2: Column, percent: int) -> Column:
    """The n-grams that two linked sets of these sizes have in common at least."""
    return F.ceil(percent * (n1 + n2) / (100 + percent) - 1e-9)


def _may_link(a: str, b: str, percent: int) -> Column:
    """The length, position and suffix filters for entries ``a`` and ``b`` of one n-gram."""
    n1, n2 = F.col(f"{a}.n"), F.col(f"{b}.n")
    needed = _needed(n1, n2, percent)
    differing = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH), F.lit(0))
    return ((F.least(n1, n2) * 100 >= F.greatest(n1, n2) * percent)
            & (F.least(n1 - F.col(f"{a}.place"), n2 - F.col(f"{b}.place")) >= needed)
            & (differing <= n1 + n2 - 2 * needed))


def _likely(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs without those of large sets whose wide sketches differ in more bits than linked sets can."""
    large = rows.filter("wide is not null").select("node", "n", "wide")
    large = where_marked(large, "node", pairs.select(F.explode(F.array("a", "b")).alias("node"))).dropDuplicates(["node"])
    bits = F.zip_with("x.wide", "y.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    n1, n2 = F.col("x.n"), F.col("y.n")
    unlike = F.aggregate(bits, F.lit(0), lambda total, k: total + k) > n1 + n2 - 2 * _needed(n1, n2, percent)
    return (pairs.join(large.alias("x"), F.col("a") == F.col("x.node"), "left").join(large.alias("y"), F.col("b") == F.col("y.node"), "left")
            .filter(~F.coalesce(unlike, F.lit(False))).select("a", "b"))


def _verified(pairs: DataFrame, source: DataFrame, n: int, percent: int, rows: DataFrame, nodes: DataFrame, work: str) -> DataFrame:
    """The pairs whose full sets are similar enough; only sets that occur in a likely pair are shuffled."""
    spark = pairs.sparkSession
    pairs = written(spark, _likely(pairs, rows, percent), f"{work}-likely")
    key = F.col("node").bitwiseXOR(F.col("first_id")).alias("key")
    sides = [spark.sparkContext.broadcast(marked(nodes.join(pairs.select(F.col(s).alias("node")), "node", "left_semi").select(key), "key"))
             for s in ("a", "b")]
    sets = written(spark, source.mapInArrow(
        _full_sets(source.columns[1], n, *sides), "node long, left boolean, right boolean, grams array<long>"), f"{work}-sets")
    left = sets.filter("left").select(F.col("node").alias("a"), F.col("grams").alias("x"))
    right = sets.filter("right").select(F.col("node").alias("b"), F.col("grams").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    similar = (pairs.join(right, "b").join(left, "a")
               .filter(both * 100 >= (F.size("x") + F.size("y") - both) * percent).select("a", "b").distinct())
    return written(spark, similar, f"{work}-links")


@dataclass
class Groups:
    """``documents``: doc_id, n, node of every row; ``groups``: node, component_id, keeper of every set."""
    documents: DataFrame
    groups: DataFrame


def _row_id(node: str = "node") -> Column:
    """The document id; rows without one get a large number from their text."""
    return F.coalesce("doc_id", F.lit(NO_ID) + F.col(node).bitwiseAND(F.lit(NO_ID // 2 - 1)))


def near_duplicate_groups(docs: DataFrame, n: int, percent: int, text: str = "text") -> Groups:
    """Link texts whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more."""
    spark = docs.sparkSession
    work = fresh_run_dir(spark, "jaccard")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    longs = ", ".join(f"{s} long" for s in SKETCH)
    rows = written(spark, source.mapInArrow(
        _summaries(text, n), f"doc_id long, n long, node long, {longs}, wide array<long>, block int, counts binary"), f"{work}/sets")
    ranks = (rows.filter("block is not null").select("block", "counts").repartition(BLOCKS, "block")
             .mapInArrow(_add_up, "block int, ranks binary").collect())
    shared_ranks = spark.sparkContext.broadcast(b"".join(bytes(r.ranks) for r in sorted(ranks)))
    documents = rows.filter("block is null").select("doc_id", "n", "node", *SKETCH)
    nodes = written(spark, documents.filter("n > 0").groupBy("node").agg(
        F.min(_row_id()).alias("first_id"), *(F.min(s).alias(s) for s in SKETCH)), f"{work}/nodes")

    prefixes = written(spark, source.select(text).mapInArrow(
        _prefixes(text, n, percent, shared_ranks), "gram long, node long, n long, place int"), f"{work}/prefixes")
    shared = written(spark, prefixes.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                     .filter("low < high").select("gram"), f"{work}/shared")
    entries = written(spark, where_marked(prefixes, "gram", shared).join(shared, "gram").distinct()
                      .join(nodes.select("node", *SKETCH), "node"), f"{work}/entries")
    other = entries.alias("y")
    linked = (F.col("x.gram") == F.col("y.gram")) & _may_link("x", "y", percent)
    active = written(spark, entries.alias("x").join(other, linked & (F.col("x.node") != F.col("y.node")), "left_semi"),
                     f"{work}/active")
    hubs = active.groupBy("gram").agg(F.min(F.struct("node", "n", "place", *SKETCH)).alias("hub")).select("gram", "hub.*")
    pairs = (active.alias("x").join(hubs.alias("y"), linked & (F.col("x.node") > F.col("y.node")))
             .select(F.col("y.node").alias("a"), F.col("x.node").alias("b")).distinct())
    tried = written(spark, pairs, f"{work}/hub-pairs")
    links = _verified(tried, source, n, percent, rows, nodes, f"{work}/hub")
    joined = connected_components(spark, links, f"{work}/hub-components")

    placed = (active.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    placed = placed.join(mixed.select("gram"), "gram", "left_semi")
    rest = (placed.alias("x").join(placed.alias("y"), linked & (F.col("x.node") < F.col("y.node"))
                                   & (F.col("x.component") != F.col("y.component")))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct().join(tried, ["a", "b"], "left_anti"))
    rest = written(spark, rest, f"{work}/other-pairs")
    links = links.union(_verified(rest, source, n, percent, rows, nodes, f"{work}/other"))
    joined = connected_components(spark, links, f"{work}/components")

    members = nodes.select("node", "first_id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min(F.struct("first_id", "node")).alias("least"))
    groups = members.join(least, "component").select(
        "node", F.col("least.first_id").alias("component_id"), F.col("least.node").alias("keeper"))
    return Groups(documents, groups)


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: its set size and the smallest document id reachable by links."""
    found = near_duplicate_groups(docs, n, percent)
    return (found.documents.join(found.groups, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when((F.col("n") > 0) & (F.col("component_id") < F.lit(NO_ID)), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: each group keeps the row of its smallest id; empty texts stay."""
    groups = near_duplicate_groups(docs, n, percent).groups
    node, first = free_name(docs, "node"), free_name(docs, "first_id")
    keepers = groups.filter("node = keeper").select(F.col("node").alias(node), F.col("component_id").alias(first))
    worded = F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    keyed = (docs.filter(worded)
             .mapInArrow(_with_set_id("text", n, [*docs.columns, node]), T.StructType([*docs.schema, T.StructField(node, T.LongType())]))
             .withColumn(first, _row_id(node)))
    # Keyed by set and id, a large group of copies spreads over all tasks.
    kept = keyed.join(keepers, [node, first]).dropDuplicates([node, first])
    return kept.select(docs.columns).unionByName(docs.filter(~worded))
