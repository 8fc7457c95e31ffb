"""URL filters: many glob rules simulated at once by a bit-parallel automaton.

Each rule is a glob over the canonical form ``.host/path`` of a URL: ``*``
stands for any run of characters except ``/``, ``**`` for any run at all.  The
states of all rules are packed side by side into 64-bit words (Shift-And
masks).  A task moves all URLs of an Arrow batch forward by one byte at a time,
so its work is the total length of the URLs times the number of mask words.

A null URL, or one without ``://``, has an empty host and path; no rule fits
it.  URLs that no rule fits get the default verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.tokens import slices, text_bytes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


class Automaton:
    """Shift-And masks of several globs: bit ``i`` of a glob means that its first ``i`` characters are matched."""

    def __init__(self, globs: list[str]):
        steps, loops, starts, accepts, bit = [], [], [], [], 0
        for glob in globs:
            starts.append(bit)
            rest = glob.encode()
            while rest:
                if rest.startswith(b"*"):
                    deep = rest.startswith(b"**")
                    loops.append((bit, deep))
                    rest = rest[1 + deep:]
                else:
                    steps.append((bit, rest[0]))
                    bit, rest = bit + 1, rest[1:]
            accepts.append(bit)
            bit += 1
        self.words = bit // 64 + 1
        self.step = np.zeros((256, self.words), dtype=np.uint64)
        self.loop = np.zeros((256, self.words), dtype=np.uint64)
        self.start = np.zeros(self.words, dtype=np.uint64)
        self.accepts = accepts
        for bit, char in steps:
            self.step[char, bit // 64] |= np.uint64(1 << bit % 64)
        for bit, deep in loops:
            rows = [c for c in range(256) if deep or c != ord("/")]
            self.loop[rows, bit // 64] |= np.uint64(1 << bit % 64)
        for bit in starts:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)

    def matches(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One row per string, one column per glob."""
        sizes = np.diff(at)
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = at[:-1][order], sizes[order]
        state = np.tile(self.start, (len(order), 1))
        active = len(order)
        for i in range(int(sizes[0]) if active else 0):
            active = int(np.searchsorted(-sizes[:active], -i, side="left"))  # strings longer than i
            now, char = state[:active], data[begin[:active] + i]
            moved = now & self.step[char]
            state[:active] = (moved << np.uint64(1)) | (now & self.loop[char])
            state[:active, 1:] |= moved[:, :-1] >> np.uint64(63)
        bits = np.array(self.accepts)
        found = np.empty((len(order), len(bits)), dtype=bool)
        found[order] = (state[:, bits // 64] >> (bits % 64).astype(np.uint64)) & np.uint64(1)
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits) and ``verdict``; existing columns of these names are replaced."""
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    automaton = Automaton([r.glob for r in ranked])
    names = np.array([r.name for r in ranked] + [None], dtype=object)
    verdicts = np.array([r.verdict for r in ranked] + [default], dtype=object)
    host, path = url_parts(F.col(url))
    parts = pages.withColumns({"host": host, "path": path}).withColumn("rule", F.concat(F.lit("."), "host", "path"))
    columns = [c for c in parts.columns if c not in ("rule", "verdict")] + ["rule"]
    parts = parts.select(columns)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in parts.schema] + [T.StructField("verdict", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "rule"):
                found = automaton.matches(*text_bytes(part.column(len(columns) - 1)))
                first = np.where(found.any(axis=1), found.argmax(axis=1), len(ranked))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names[first], pa.string()), pa.array(verdicts[first], pa.string())],
                    names=schema.names)
    return parts.mapInArrow(run, schema)
