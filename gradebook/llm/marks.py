"""Bit tables of fixed size that tell tasks which hashes may matter.

A table is built by Spark's bitmap aggregates and broadcast.  A set bit may
be a coincidence, so whatever passes is still joined exactly; when data
outgrow the table, more rows pass, and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.llm.frames import shuffles_freed

LOG2 = 26


def marked(hashes: DataFrame, column: str) -> np.ndarray:
    """The 8 MiB table of the values of a bigint column."""
    place = F.pmod(column, F.lit(1 << LOG2)) + 1
    buckets = (hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    with shuffles_freed(hashes.sparkSession):
        rows = buckets.collect()
    table = np.zeros(1 << LOG2 - 3, dtype=np.uint8)
    for row in rows:
        start = (row.bucket - 1) * len(row.bits)
        table[start:start + len(row.bits)] = np.frombuffer(bytes(row.bits), dtype=np.uint8)
    return table


def are_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each bigint's place is set."""
    place = hashes.view(np.int64) & ((1 << LOG2) - 1)
    return (table[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def where_marked(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """The rows whose bigint ``column`` may be among ``hashes``, picked before any shuffle."""
    table = rows.sparkSession.sparkContext.broadcast(marked(hashes, column))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(are_marked(table.value, batch.column(column).to_numpy())))
    return rows.mapInArrow(run, rows.schema)
