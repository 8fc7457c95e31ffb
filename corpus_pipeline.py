"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; its output is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradebook.llm.decontaminate import without_contaminated
from gradebook.llm.frames import in_file_order, written
from gradebook.llm.jaccard import one_of_each_group
from gradebook.llm.jobs import SHARD_BYTES, read
from gradebook.llm.mixing import in_mixed_order
from gradebook.llm.sharding import assign_shards
from gradebook.llm.toxicity import without_toxic
from gradebook.session import fresh_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose probability of being toxic is 0.7 or more."""
    return without_toxic(docs, read(spark, folder, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with a 5-word shingle similarity of 0.8 or more."""
    return one_of_each_group(docs, 5, 80)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a 10-word passage of a benchmark item."""
    return without_contaminated(docs, read(spark, folder, "benchmark"), 10)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents so that all sources alternate in equal parts for as long as they last."""
    return in_mixed_order(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's place in the mixed order and its shard, and sort every shard by that place.

    No shard holds more than 64 MiB of text.
    """
    return assign_shards(in_file_order(docs), SHARD_BYTES).orderBy("shard", "position")


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, work = read(spark, folder, "documents"), fresh_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(spark, stage(spark, docs, folder), f"{work}/stage-{number}")
    return docs
