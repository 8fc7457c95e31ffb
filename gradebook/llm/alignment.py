"""Which tokens of two tokenizers stand for the same text, and how often.

Both tokenizers cut the same bytes, so a token of one and a token of the other
are linked where their bytes overlap.  How many links of the whole corpus join
a pair of ids says how well the two ids correspond.

1. Texts are aligned in blocks.  No token of either tokenizer reaches across
   a single space, so each distinct word of a block is encoded and aligned once.
   A block leaves one sorted run of its pairs, by the second tokenizer's id,
   then the first's, with their numbers of links.
2. The runs, written with zstd, are dealt out by pair and merged into corpus-wide
   counts.  In that order the highest count of each id follows directly.
3. The counts return to the blocks that hold the pair, where each document
   adds up its own links.

A pair that occurs everywhere is one row per block, so no task receives more
than its share, and no group is larger than a block or the longest text.

Null and empty texts have no tokens, nor has a text that either tokenizer does
not give back byte for byte.  Rows may repeat and ids may be missing.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.llm.frames import shuffles_freed
from gradebook.llm.tokens import slices
from gradebook.session import fresh_run_dir

BLOCK_BYTES = 6 << 20
ENCODED_AT_ONCE = 20_000

#: What ends a word for both tokenizers: the characters with the Unicode property White_Space.
_WHITE = "\t-\r " + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_WHITE_THEN_SPACE = re.compile(f"[{_WHITE}] ")
_WORD = re.compile(rf" [^ ]*(?:(?:(?<=[{_WHITE}]) | \Z)[^ ]*)*")

ALIGNED = """block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, words array<int>,
             pairs array<long>, times array<long>, links array<int>, word_links array<int>"""
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def words_of(text: str) -> list[str]:
    """Parts of a text that no token joins; put back together, each after a space, they are a space and the text."""
    spaced = " " + text
    if text.endswith(" ") or _WHITE_THEN_SPACE.search(spaced):
        return [w[1:] for w in _WORD.findall(spaced)]
    return text.split(" ")


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of the given sizes, some of which may be empty."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class Side:
    """One tokenizer: the ids of words that follow a space, and the bytes of every id."""

    def __init__(self, encode, spelled: list[bytes]):
        self.encode, self.spelled = encode, spelled
        self.sizes = np.array([len(s) for s in spelled], dtype=np.int64)

    def ids(self, words: list[str], expected: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in order, their number per word, and which words they spell exactly."""
        counts, ids = [], array("i")
        for i in range(0, len(words), ENCODED_AT_ONCE):
            for found in self.encode(words[i:i + ENCODED_AT_ONCE]):
                counts.append(len(found))
                ids.extend(found)
        counts, ids = np.array(counts, dtype=np.int64), np.frombuffer(ids, dtype=np.int32) if ids else np.zeros(0, np.int32)
        right = sums(self.sizes[ids], counts) == np.fromiter(map(len, expected), dtype=np.int64, count=len(expected))
        if not right.all() or b"".join(map(self.spelled.__getitem__, ids.tolist())) != b"".join(expected):
            each = np.split(ids, np.cumsum(counts)[:-1])
            right = np.array([b"".join(map(self.spelled.__getitem__, own.tolist())) == e for own, e in zip(each, expected, strict=True)])
        return ids.astype(np.int64), counts, right


@lru_cache(maxsize=2)
def byte_level(path: str) -> Side:
    """A byte-level tokenizer file; the names of its special tokens are ordinary text."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Printable bytes stand for themselves, all others for the characters from 256 on, in order.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = count(256)
    byte_of = {chr(b if b in printable else next(others)): b for b in range(256)}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    spelled = [bytes(byte_of.get(c, 0) for c in name) for name in names]
    return Side(lambda words: [e.ids for e in tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)], spelled)


@lru_cache(maxsize=2)
def sentence_pieces(path: str) -> Side:
    """A sentence-piece model that puts a space before every text and falls back to bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    spelled = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
               for i in range(model.get_piece_size())]
    return Side(lambda words: model.encode(words, num_threads=1), spelled)


def _written_ids(size: int, sign: str) -> np.ndarray:
    return np.array([f"{i}{sign}" for i in range(size)], dtype=object)


@lru_cache(maxsize=2)
def _signs(a: int, b: int) -> tuple[np.ndarray, ...]:
    return _written_ids(a, ","), _written_ids(a, "|"), _written_ids(b, ","), _written_ids(b, ";")


class Alignment:
    """How both tokenizers cut the distinct words of a block."""

    def __init__(self, words: list[str], first: Side, second: Side):
        expected = [(" " + w).encode() for w in words]
        (a, self.n_a, right_a), (b, self.n_b, right_b) = (side.ids(words, expected) for side in (first, second))
        self.exact = right_a & right_b
        a, b = a[np.repeat(self.exact, self.n_a)], b[np.repeat(self.exact, self.n_b)]
        self.n_a, self.n_b = self.n_a * self.exact, self.n_b * self.exact
        ends_a, ends_b = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
        ends = np.cumsum(np.array([len(e) for e in expected], dtype=np.int64) * self.exact)
        # Between two neighbouring cuts of either tokenizer lies exactly one link.
        is_cut = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, dtype=bool)
        is_cut[ends_a] = is_cut[ends_b] = True
        cuts = np.flatnonzero(is_cut)
        in_a, in_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        common = cuts[(ends_a[in_a] == cuts) & (ends_b[in_b] == cuts)]
        self.keys = (b[in_b] << 32) | a[in_a]
        self.n_links = np.diff(np.searchsorted(cuts, ends, side="right"), prepend=0)
        self.n_groups = np.diff(np.searchsorted(common, ends, side="right"), prepend=0)

        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        before_b = np.searchsorted(group_b, group_a, side="left")
        upto_a = np.searchsorted(group_a, group_b, side="right")
        more_a, last_a, more_b, last_b = _signs(len(first.sizes), len(second.sizes))
        signs = np.empty(len(a) + len(b), dtype=object)
        signs[np.arange(len(a)) + before_b] = np.where(ends_a == common[group_a], last_a[a], more_a[a])
        signs[np.arange(len(b)) + upto_a] = np.where(ends_b == common[group_b], last_b[b], more_b[b])
        signs, edges = signs.tolist(), np.append(0, np.cumsum(self.n_a + self.n_b)).tolist()
        self.groups = ["".join(signs[i:j]) for i, j in zip(edges[:-1], edges[1:], strict=True)]


def _lists(rows: list[np.ndarray | None], kind: pa.DataType) -> pa.Array:
    return pa.array(rows, pa.list_(kind))


def _align(first, second):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = (load(path) for load, path in (first, second))
        block = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                number = defaultdict(count().__next__)
                words = [np.fromiter(map(number.__getitem__, words_of(t.as_py())), dtype=np.int32) if t.is_valid and len(t.as_buffer())
                         else np.zeros(0, np.int32) for t in part.column("text")]
                found = Alignment(list(number), a, b)
                words = [own if found.exact[own].all() else own[:0] for own in words]
                times = np.bincount(np.concatenate(words), minlength=len(number))
                pairs, links = np.unique(found.keys, return_inverse=True)
                weights = np.bincount(links, np.repeat(times, found.n_links), len(pairs)).astype(np.int64)
                rows = len(words)
                sums = [[int(n[own].sum()) for own in words] + [None] for n in (found.n_a, found.n_b, found.n_groups, found.n_links)]
                groups = ["".join(map(found.groups.__getitem__, own.tolist()))[:-1] for own in words]
                nothing = [None] * rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(block)] * (rows + 1), pa.int64()), pa.array([*part.column("doc_id").to_pylist(), None], pa.int64()),
                     *(pa.array(s, pa.int64()) for s in sums), pa.array([*groups, None], pa.string()), _lists([*words, None], pa.int32()),
                     _lists([*nothing, pairs], pa.int64()), _lists([*nothing, weights], pa.int64()),
                     _lists([*nothing, links.astype(np.int32)], pa.int32()), _lists([*nothing, found.n_links.astype(np.int32)], pa.int32())],
                    names=["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "words", "pairs", "times", "links", "word_links"])
    return run


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row per document with its aligned ``groups``, and one per block with its pairs (``pairs`` is not null).

    ``first`` is the path of a byte-level tokenizer file, ``second`` that of a
    sentence-piece model, on every executor.  Groups look like ``a1,a2|b1;a3|b2``.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _align((byte_level, first), (sentence_pieces, second)), ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Links of the whole corpus per ``pair`` (second id in the upper 32 bits, first id in the lower)."""
    return (aligned.filter("pairs is not null").select(F.inline(F.arrays_zip("pairs", "times")))
            .groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("links")))


def _add_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their links."""
    own = documents.column("pairs").is_valid()
    shared, documents = documents.filter(own), documents.filter(pa.compute.invert(own))
    order = np.argsort(counts.column("pair").to_numpy())
    links = shared.column("links").combine_chunks().flatten().to_numpy()
    per_word = shared.column("word_links").combine_chunks().flatten().to_numpy().astype(np.int64)
    lists = documents.column("words").combine_chunks()
    words, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
    totals = []
    for column in ("best", "links"):
        values = counts.column(column).to_numpy().astype(np.int64)[order]
        totals.append(pa.array(sums(sums(values[links], per_word)[words], sizes)))
    kept = [documents.column(c).combine_chunks() for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    return pa.table([*kept, *totals, documents.column("groups_sha256").combine_chunks()],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def alignment_report(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per document: tokens, groups and links; how many links are the commonest of their second id; and the sum of all their counts."""
    spark = docs.sparkSession
    work = fresh_run_dir(spark, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = align(docs, first, second).withColumn("groups_sha256", digest).drop("groups")
    found.write.option("compression", "zstd").parquet(f"{work}/aligned")
    aligned = spark.read.schema(found.schema).parquet(f"{work}/aligned")
    counts = pair_counts(aligned)
    with shuffles_freed(spark):
        counts.write.option("compression", "zstd").parquet(f"{work}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{work}/counts")
    # One row per id of the second tokenizer, so the size of its vocabulary bounds it.
    second_id = F.shiftright("pair", 32)
    most = counts.groupBy(second_id.alias("id")).agg(F.max("links").alias("most"))
    valued = counts.join(F.broadcast(most), second_id == F.col("id")).select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    back = aligned.filter("pairs is not null").select(F.col("block").alias("home"), F.explode("pairs").alias("pair")).join(valued, "pair")
    return aligned.groupBy("block").cogroup(back.groupBy("home")).applyInArrow(_add_up, COUNTED)
