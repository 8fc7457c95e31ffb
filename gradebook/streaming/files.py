"""Maintain the warehouse from transcript files read as a stream.

Each new file version arrives as a row of the file table (path, batch_id,
content, ...).  A checkpointed file stream hands new rows to
``foreachBatch``; each micro-batch is parsed into the record log and merged
into the versioned warehouse.  A micro-batch replayed after a failure
rewrites its own part of the record log.  Its batches are merged one by one,
and the warehouse skips what it has, so a stop between two of them is safe.  The files of a load batch may arrive in any number of triggers and in
any order; the result is that of one load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.plans import etl
from gradebook.plans.incremental import WarehouseStore, batch_ids


def _stream_path(path: str) -> str:
    """A file stream reads a folder or a glob; a single file is read through a glob."""
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def incremental_stream(spark: SparkSession, source: str, work_root: str,
                       folder: str = "source", decoder=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until all available input is processed; return processed/failed per batch."""
    root = work_root.rstrip("/")
    store = WarehouseStore(spark, f"{root}/warehouse")
    log_root = f"{root}/record_log"

    def load(micro_batch: DataFrame, epoch_id: int) -> None:
        etl.write_record_log(spark, micro_batch, log_root, folder, decoder, epoch_id)
        headers, courses = etl.read_record_log(spark, log_root, epoch_id)
        for batch in batch_ids(headers, courses):
            store.apply(*(df.filter(F.col("batch_id") == batch) for df in (headers, courses)))

    reader = spark.readStream.schema(schemas.TRANSCRIPT_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(_stream_path(source)).writeStream
             .foreachBatch(load)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return etl.read_summary(spark, log_root)
