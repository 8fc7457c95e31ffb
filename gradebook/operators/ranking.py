"""Competition ranks over a whole table without gathering it into one task.

rank = 1 + the number of rows with a strictly better value.  Rows are first
reduced to one count per distinct value.  Values are counted cumulatively
inside ranges of equal width, and offset by the totals of the better ranges
(one row per range).  A value's range depends on the value alone, so the
result is the same however often Spark computes a step.  The ranks are then
joined back by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_WIDTH = 16


def value_ranks(df: DataFrame, value: str, descending: bool) -> DataFrame:
    """One row per distinct ``value`` (a number) with its competition rank."""
    def better_first(name: str):
        return F.col(name).desc() if descending else F.col(name).asc()

    counts = (df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", F.floor(F.col(value) / RANGE_WIDTH).cast("long")))
    before = Window.partitionBy("_range").orderBy(better_first(value)).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    better_ranges = Window.orderBy(better_first("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("_range").agg(F.sum("_n").alias("_total"))
               .select("_range", F.coalesce(F.sum("_total").over(better_ranges), F.lit(0)).alias("_offset")))
    return (local.join(offsets, "_range")
            .select(value, (F.lit(1) + F.col("_offset") + F.col("_before")).cast("long").alias("rank")))


def with_rank(df: DataFrame, value: str, descending: bool) -> DataFrame:
    return df.join(value_ranks(df, value, descending), value)
