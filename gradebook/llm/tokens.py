"""Vectorised word and n-gram hashes over Arrow text columns.

Spark hands Python tasks Arrow batches whose text column is one run of UTF-8
bytes.  These helpers hash every word of such a run at once with numpy,
instead of looping over documents or words.  A word alphabet is an array of
256 weights: bytes of weight 0 separate words, bytes of equal weight (such as
``A`` and ``a``) are equal.  Long inputs are hashed piece by piece, so memory
beyond the text itself is eight bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
RATIO = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def alphabet(separators: list[int], fold_case: bool = True) -> np.ndarray:
    """Weights of the 256 bytes: 0 for separators, A-Z equal to a-z on request."""
    weights = mix(np.arange(1, 257, dtype=np.uint64) * _ODD) | np.uint64(1)
    if fold_case:
        weights[65:91] = weights[97:123]
    weights[separators] = 0
    return weights


#: Words end at ASCII white space.
SPACED = alphabet([32, *range(9, 14)])
#: Words are runs of a-z, 0-9 and characters beyond ASCII.
ALPHANUMERIC = alphabet([*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)])
#: Runs of punctuation and symbols; letters, digits and white space separate them.
SYMBOLS = alphabet([*range(0, 33), *range(48, 58), *range(65, 91), *range(97, 123), *range(127, 256)])


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP = powers(RATIO, 2 * PIECE_BYTES)
DOWN = powers(pow(RATIO, -1, 1 << 64), 2 * PIECE_BYTES)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1, offset=8 * column.offset)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(table: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each; a longer row stands alone."""
    if not table.num_rows:
        return
    _, at = text_bytes(table.column(column))
    start = 0
    while start < table.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
        yield table.slice(start, end - start)
        start = end


def word_hashes(data: np.ndarray, at: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the word offsets of the rows."""
    found, starts, begin = [], [], 0
    while begin < len(data):
        end = min(begin + PIECE_BYTES, len(data))
        while end < len(data):  # end a piece at a separator
            gap = np.flatnonzero(weights[data[end:end + PIECE_BYTES]] == 0)
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + PIECE_BYTES, len(data))
        w = weights[data[begin:end]]
        word = w != 0
        first = word.copy()
        first[1:] &= ~word[:-1]
        rows = at[np.searchsorted(at, begin):np.searchsorted(at, end)] - begin
        first[rows] = word[rows]
        first = np.flatnonzero(first)
        if len(first):
            if len(w) > len(UP):  # one word longer than the tables of powers
                up, down = powers(RATIO, len(w)), powers(pow(RATIO, -1, 1 << 64), len(w))
            else:
                up, down = UP, DOWN
            found.append(mix(np.add.reduceat(w * up[:len(w)], first) * down[first]))
            starts.append(first + begin)
        begin = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), at).astype(np.int64)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words, rows ignored."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        total += words[k:k + count] * np.uint64(pow(RATIO, k + 1, 1 << 64))
    return mix(total)


def ngram_hashes(words: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each row, and their offsets.

    A row of fewer words, but not none, has one n-gram: all its words.
    """
    counts = np.diff(at)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_at = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(out_at[-1], dtype=np.uint64)
    full = counts >= n
    if full.any():
        every = run_hashes(words, n)
        row = np.repeat(np.flatnonzero(full), sizes[full])
        rank = np.arange(len(row)) - np.repeat(np.cumsum(sizes[full]) - sizes[full], sizes[full])
        out[out_at[row] + rank] = every[at[row] + rank]
    for k in range(1, n):
        rows = np.flatnonzero(counts == k)
        if len(rows):
            out[out_at[rows]] = run_hashes(words, k)[at[rows]]
    return out, out_at
