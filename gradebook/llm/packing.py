"""Packing documents into training sequences by dynamic programming.

The tokens of all documents form one stream, in the order of the documents.
The stream is cut into windows of at most ``length`` tokens, so that padding
plus a price for every document cut in two is as small as possible:

* a window is padded to ``length``, unless its size is a power of two;
* a cut between documents is free, one after a sentence costs SENTENCE_CUT
  tokens of padding, and one inside a long sentence COSTLY_CUT.

The best way to fill the stream up to each possible cut follows from the best
ways up to the cuts before it.  The cheapest start of a padded window is at
the head of a monotone queue, so each cut is looked at once.

Every task reads its documents one Arrow batch after the other and packs them
in blocks; the last windows of a block are packed again with the following
documents.  Nothing is shuffled, memory is bounded by a block and the longest
document, and a repeated task gives the same sequences.

A null or empty text has only its closing token.  Rows may repeat and ids may
be missing; an empty table has no sequences.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.llm.tokens import slices

BLOCK_TOKENS = 1 << 20
SENTENCE_CUT = 4
COSTLY_CUT = 32
#: Sentences longer than this may be cut at every STEP tokens.
LONG_SENTENCE = 96
STEP = 32
#: Words whose tokens are remembered by a Python worker.
REMEMBERED = 1_000_000
ENCODED_AT_ONCE = 20_000
JOINED_WORDS = 2_000

_MARKS = {b".", b",", b";", b":", b"!", b"?"}
_SENTENCE_ENDS = ['.', '!', '?', '...', '…', '。', '！', '？', '."', '!"', '?"', '.)', '.”']


class WordTokens:
    """Token ids of texts under a tokenizer that never joins words across a space.

    Each distinct word is encoded once; frequent words therefore cost a lookup.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[bytes, bytes] = {}
        self.ends_sentence = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=bool)
        for end in _SENTENCE_ENDS:
            self.ends_sentence[self.tokenizer.encode(end, add_special_tokens=False).ids[-1:]] = True

        self.ends_word = np.zeros_like(self.ends_sentence)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text, its ids as little-endian unsigned 32-bit numbers."""
        words = [self._plain(t or "").split(b" ") for t in texts]
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        new = set().union(*words).difference(self.ids)
        # A letter and the mark behind it never share a token, so the word is looked up without its mark.
        marked = {w for w in new if w[-1:] in _MARKS and w[:-1].decode()[-1:].isalpha()}
        self._remember((new - marked) | ({w[:-1] for w in marked} | {w[-1:] for w in marked}).difference(self.ids))
        for w in marked:
            self.ids[w] = self.ids[w[:-1]] + self.ids[w[-1:]]
        return [b"".join(map(self.ids.__getitem__, w)) for w in words]

    @staticmethod
    def _plain(text: str) -> bytes:
        """The text with equal bytes for what the tokenizer does not tell apart; names of special tokens keep their case."""
        data = text.encode().replace(b"\n", b" ")
        return data if b"<|" in data else data.lower()

    def _remember(self, words: set[bytes]) -> None:
        """Encode words.  Those of letters only are encoded many at once, as one text, if its tokens tell where each word ends."""
        letters, other = [], []
        for word in words:
            (letters if word.decode().isalpha() else other).append(word)
        for i in range(0, len(letters), JOINED_WORDS):
            some = letters[i:i + JOINED_WORDS]
            found = self.tokenizer.encode_batch_fast([b" ".join(some).decode()], add_special_tokens=False)[0]
            ids = np.array(found.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(some):  # every word has one end at least, so each has just one
                data = ids.tobytes()
                self.ids.update(zip(some, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))
            else:
                other += some
        for i in range(0, len(other), ENCODED_AT_ONCE):
            some = other[i:i + ENCODED_AT_ONCE]
            for word, found in zip(some, self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False), strict=True):
                self.ids[word] = array("I", found.ids).tobytes()


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def possible_cuts(tokens: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, from 0 to its end, and the price of each cut."""
    price = np.full(len(tokens) + 1, -1, dtype=np.int8)
    price[1:][ends_sentence[tokens]] = SENTENCE_CUT
    price[ends] = price[0] = 0
    natural = np.flatnonzero(price >= 0)
    gaps = np.diff(natural)
    long = np.flatnonzero(gaps > LONG_SENTENCE)
    counts = (gaps[long] - 1) // STEP
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + 1
    price[np.repeat(natural[long], counts) + STEP * step] = COSTLY_CUT
    cuts = np.flatnonzero(price >= 0)
    return cuts, price[cuts]


def best_windows(cuts: np.ndarray, price: np.ndarray, length: int) -> list[int]:
    """The cuts, from first to last, that cost least in padding and prices."""
    exact: list[tuple[int, int]] = []  # (cut, earlier cut) that enclose a power of two
    size = 1
    while size <= length:
        back = np.searchsorted(cuts, cuts - size)
        fits = np.flatnonzero(cuts[back] == cuts - size)
        exact += zip(fits.tolist(), back[fits].tolist(), strict=True)
        size *= 2
    exact.sort()
    exact.append((len(cuts), 0))
    at, prices = cuts.tolist(), price.tolist()
    cost, origin = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque()  # (cost + place, cut), rising
    n = 0
    for j in range(1, len(at)):
        key = cost[j - 1] + at[j - 1]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j - 1))
        while at[queue[0][1]] < at[j] - length:
            queue.popleft()
        least, start = queue[0]
        least += length - at[j]
        while exact[n][0] == j:
            if cost[exact[n][1]] <= least:
                start = exact[n][1]
                least = cost[start]
            n += 1
        cost[j], origin[j] = least + prices[j], start
    chosen = [len(at) - 1]
    while chosen[-1]:
        chosen.append(origin[chosen[-1]])
    return [at[i] for i in reversed(chosen)]


class Stream:
    """Documents that wait to be packed; the first may have been packed in part."""

    def __init__(self, tokens: WordTokens, length: int, end: int, first_sequence: int):
        self.words, self.length, self.sequence = tokens, length, first_sequence
        self.end = np.array([end], dtype="<u4").tobytes()
        self.ids, self.docs, self.sizes, self.taken = [], [], [], 0

    def add(self, part: pa.RecordBatch) -> None:
        self.docs += part.column("doc_id").to_pylist()
        for ids in self.words.encode(part.column("text").to_pylist()):
            self.ids.append(ids + self.end)
            self.sizes.append(len(ids) // 4 + 1)

    def waiting(self) -> int:
        return sum(self.sizes) - self.taken

    def packed(self, last: bool) -> pa.RecordBatch:
        """Pack what waits; unless it is the last time, its final windows go on waiting."""
        tokens = np.frombuffer(b"".join(self.ids), dtype="<u4")[self.taken:]
        ends = np.cumsum(self.sizes) - self.taken
        edges = np.array(best_windows(*possible_cuts(tokens, ends, self.words.ends_sentence), self.length))
        if not last:
            edges = edges[:max(1, len(edges) - 3)]
        stop = int(edges[-1])
        starts = np.union1d(edges[:-1], np.append(0, ends)[np.append(0, ends) < stop]).astype(np.int64)
        doc = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(edges, starts, side="right") - 1
        begins = ends - np.array(self.sizes)  # of documents; the first may have begun before this stream
        lengths = np.diff(np.append(starts, stop))
        offsets = pa.py_buffer((4 * np.append(starts, stop)).astype(np.int32))
        ids = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(tokens[:stop].tobytes())])
        out = pa.RecordBatch.from_arrays(
            [pa.array(self.docs, pa.int64()).take(pa.array(doc)), pa.array(starts - begins[doc]), pa.array(lengths), ids,
             pa.array(np.array(self.sizes, dtype=np.int64)[doc]), pa.array(self.sequence + window), pa.array(starts - edges[window])],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(edges) - 1
        done = int(np.searchsorted(ends, stop, side="right"))
        self.taken = int(stop - begins[done]) if done < len(ends) else 0
        self.ids, self.docs, self.sizes = self.ids[done:], self.docs[done:], self.sizes[done:]
        return out


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 1) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence.

    ``tokenizer`` is the path, on every executor, of a tokenizer file that
    never joins words across a space.  Each document is followed by the token
    ``end``.  Columns: doc_id, ``start`` (tokens of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = Stream(word_tokens(tokenizer), length, end, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch, "text"):
                stream.add(part)
                if stream.waiting() >= BLOCK_TOKENS:
                    yield stream.packed(last=False)
        if stream.docs:
            yield stream.packed(last=True)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packing_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
