"""Small helpers for multi-step jobs on DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of every action inside as soon as it ends."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back: cuts lineage, survives lost executors.

    Nothing reads the shuffles behind the table again, so their disk is given back.
    """
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_file_order(stored: DataFrame) -> DataFrame:
    """``stored``, a table as read from Parquet, with ``position``: each row's number in the order in which it was written.

    Reading does not keep the order of the files, so it is taken from their
    names, and the order inside a file from its row index.  An existing column
    ``position`` is replaced.
    """
    stored = stored.drop("position")
    file, row, start = (free_name(stored, c) for c in ("file", "row", "start"))
    placed = stored.select("*", F.col("_metadata.file_name").alias(file), F.col("_metadata.row_index").alias(row))
    task, part = (F.regexp_extract(file, p, 1).cast("long") for p in (r"^part-(\d+)", r"-c(\d+)\."))
    # One small row per file.
    files = placed.groupBy(file).count().withColumn(start, F.sum("count").over(Window.orderBy(task, part, file)) - F.col("count"))
    return (placed.join(F.broadcast(files.select(file, start)), file)
            .withColumn("position", F.col(start) + F.col(row)).select(*stored.columns, "position"))


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
