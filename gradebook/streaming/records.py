"""Maintain the warehouse from the record log read as a stream.

The header and course-row tables are two streams; their union of load
batch ids drives ``foreachBatch``.  For every batch id that arrives, the
batch's headers and rows are read together from the record tables and
merged into the versioned warehouse, so a document is always loaded with
all of its rows.  The stream checkpoint records what was read, and the
warehouse commit records what was loaded; a restart after any stop
neither loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.plans.incremental import WarehouseStore
from gradebook.sources.records import read_course_records, read_student_records
from gradebook.streaming.files import _stream_path


def records_stream_load(spark: SparkSession, student_path: str, course_path: str, work_root: str) -> DataFrame:
    root = work_root.rstrip("/")
    store = WarehouseStore(spark, f"{root}/warehouse")
    def load(arrivals: DataFrame, epoch_id: int) -> None:
        arrived = [r[0] for r in arrivals.select("batch_id").distinct().orderBy("batch_id").collect()]
        # Listed here, the tables hold every file whose arrival the stream has seen.
        headers_all, courses_all = read_student_records(spark, student_path), read_course_records(spark, course_path)
        for b in arrived:
            store.apply(headers_all.filter(F.col("batch_id") == b),
                        courses_all.filter(F.col("batch_id") == b))

    heads = spark.readStream.schema(schemas.STUDENT_RECORDS).parquet(_stream_path(student_path))
    rows = spark.readStream.schema(schemas.COURSE_RECORDS).parquet(_stream_path(course_path))
    arrivals = heads.select("batch_id").unionByName(rows.select("batch_id"))
    query = (arrivals.writeStream.foreachBatch(load)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store.table_sizes()
