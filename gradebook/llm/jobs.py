"""Ready-to-run jobs over a folder of text tables.

Each job takes a SparkSession and a folder holding documents, pages,
benchmark and labels (Parquet), and returns a DataFrame over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.llm.alignment import alignment_report
from gradebook.llm.decontaminate import contamination_report
from gradebook.llm.fingerprints import fingerprint_report
from gradebook.llm.jaccard import similar_documents
from gradebook.llm.mixing import mix_sources
from gradebook.llm.packing import packing_report
from gradebook.llm.quality import quality_report
from gradebook.llm.repeats import repeats_report
from gradebook.llm.sharding import assign_shards
from gradebook.llm.toxicity import toxicity_report
from gradebook.llm.urlrules import Rule, judge_urls
from gradebook.llm.warc import read_archive, write_archive
from gradebook.session import fresh_run_dir

URL_RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
             Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]
SHARD_BYTES = 64 << 20
#: Parts of each source in the mix; the others follow at the end.
SOURCE_PARTS = {f"src{i}": 1 + i % 4 for i in range(20)}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the longest rule that fits its URL, and the verdict."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets have a Jaccard similarity of 0.9 or more."""
    return similar_documents(read(spark, folder, "documents"), 3, 90)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 10-word windows of benchmark items."""
    return contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"), 10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document; no shard holds more than 64 MiB of text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs, SHARD_BYTES).select("doc_id", "shard", "shard_bytes", F.octet_length("text").alias("n_bytes"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in an order that interleaves the sources by their parts, from 1 to 4."""
    return mix_sources(read(spark, folder, "documents").select("doc_id", "source"), SOURCE_PARTS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    return quality_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learnt from the labelled ones."""
    return toxicity_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprint_report(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 100 bytes or more that occurred earlier are removed."""
    return repeats_report(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and describe every record as read back through the index."""
    archive = write_archive(read(spark, folder, "pages"), fresh_run_dir(spark, "archive"))
    return read_archive(archive).drop("url", "payload")


def _tokenizer(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names in every Python process."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut every document, and how common their links are in the corpus."""
    return alignment_report(read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 2,048 tokens."""
    return packing_report(read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
