"""Connected components of a link table, by alternating star contractions.

Each step replaces links by links to the smallest neighbour.  The number of
steps grows with the logarithm of the longest chain, every step is an
aggregate and a join on the shared cluster, and its result is written to the
shared work folder, so lineage stays short and no component is ever gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.llm.frames import written


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (the larger or the smaller ones) to its smallest neighbour."""
    both = links if not larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = both.join(least, "a")
    if larger_only:
        near = near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        near = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return near.filter("a <> b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node links to one other node, and none of those links on."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return roles.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).filter("out + into > 1").isEmpty()


def connected_components(spark: SparkSession, links: DataFrame, work: str) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has bigint columns ``a`` and ``b``; direction, repeats and self
    links do not matter.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    step = 0
    while True:
        edges = written(spark, edges, f"{work}/step-{step}")
        if _are_stars(edges):
            break
        step += 1
        edges = _toward_minimum(_toward_minimum(edges, True), False)
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
