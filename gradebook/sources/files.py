"""Transcript files: listing the input folder and decoding files into page texts.

The input is a table of file versions (path, batch_id, modified_at, length,
content), as a folder listing of successive load runs would give.  A file
is scanned when it lies directly in the input folder and its name ends in
``.pdf`` in any case.  Decoding turns the bytes into page texts; the
default decoder reads UTF-8 text whose pages are separated by form feeds
and runs entirely in the JVM.  Another decoder (a PDF library, say) plugs
in as a Python function ``bytes -> list[str]`` run over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook import schemas

UNREADABLE = "unreadable"

PAGES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("pages", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])


def read_transcript_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of file versions with its declared schema."""
    return spark.read.schema(schemas.TRANSCRIPT_FILES).parquet(path)


def read_folder(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """List a real folder of transcripts as one load batch of file versions.

    Only direct children whose names end in .pdf (any case) are listed.
    Spark's file listing skips names starting with '.' or '_'.  Paths are
    given as ``<folder name>/<file name>``, the form that a scan expects.
    """
    # The glob names the direct children; listing the folder itself would
    # also descend into subfolders.  A missing folder is an empty load.
    try:
        files = spark.read.format("binaryFile").load(folder.rstrip("/") + "/*.[pP][dD][fF]")
    except AnalysisException:
        return spark.createDataFrame([], schemas.TRANSCRIPT_FILES)
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    return files.select(
        F.concat(F.lit(f"{name}/"), F.element_at(F.split("path", "/"), -1)).alias("path"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )


def is_scanned(path: Column, folder: str = "source") -> Column:
    """True for a direct child of ``folder`` whose name ends in .pdf, any case."""
    prefix = folder.rstrip("/") + "/"
    name = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & ~name.contains("/") & F.lower(name).endswith(".pdf")


def scan_documents(files: DataFrame, folder: str = "source") -> DataFrame:
    """The scanned file versions: path, batch_id, modified_at, length."""
    return (files.filter(is_scanned(F.col("path"), folder))
            .select("path", "batch_id", "modified_at", "length"))


def _text_pages(content: Column) -> tuple[Column, Column]:
    text = content.cast("string")
    readable = (F.length(content) > 0) & F.is_valid_utf8(text)
    pages = F.when(readable, F.split(text, "\f", -1)).otherwise(F.array().cast("array<string>"))
    error = F.when(readable, F.lit(None).cast("string")).otherwise(F.lit(UNREADABLE))
    return pages, error


def extract_pages(files: DataFrame, folder: str = "source",
                  decoder: Callable[[bytes], list[str]] | None = None) -> DataFrame:
    """Decode each scanned file into its pages: path, batch_id, pages, error.

    A file that is empty or cannot be decoded gets no pages and the error
    'unreadable'; one bad file never stops the others.
    """
    scanned = spread(files.filter(is_scanned(F.col("path"), folder)).select("path", "batch_id", "content"))
    if decoder is None:
        pages, error = _text_pages(F.col("content"))
        return scanned.select("path", "batch_id", pages.alias("pages"), error.alias("error"))
    return scanned.mapInArrow(_arrow_decoder(decoder), PAGES_SCHEMA)


def spread(files: DataFrame) -> DataFrame:
    """Give CPU-heavy decoding and parsing every core of the cluster.

    A table of documents can arrive as a few large splits (one Parquet row
    group holds thousands of documents).  When the input has fewer splits
    than the cluster has cores, the files are redistributed round-robin;
    otherwise they are parsed where they are read, without a shuffle.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores)
    return files


def _arrow_decoder(decoder: Callable[[bytes], list[str]]):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            paths = batch.column("path").to_pylist()
            batch_ids = batch.column("batch_id").to_pylist()
            pages_out, errors = [], []
            for content in batch.column("content").to_pylist():
                try:
                    if not content:
                        raise ValueError("empty file")
                    pages_out.append([p if p is not None else "" for p in decoder(content)])
                    errors.append(None)
                except Exception:
                    pages_out.append([])
                    errors.append(UNREADABLE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(batch_ids, pa.int64()),
                 pa.array(pages_out, pa.list_(pa.string())), pa.array(errors, pa.string())],
                names=["path", "batch_id", "pages", "error"])

    return run


def utf8_form_feed_decoder(content: bytes) -> list[str]:
    """The Python twin of the built-in decoder: UTF-8 pages split at form feeds."""
    return content.decode("utf-8").split("\f")


def pdf_decoder(content: bytes) -> list[str]:
    """Page texts of a PDF, through an optional PDF library imported on the executor."""
    import io

    try:
        from pypdf import PdfReader
    except ImportError:
        from PyPDF2 import PdfReader
    reader = PdfReader(io.BytesIO(content))
    return [page.extract_text() or "" for page in reader.pages]
