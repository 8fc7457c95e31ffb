"""Export the warehouse to a relational database over JDBC and read it back in parallel.

Writes go out from every partition at once with batched inserts; reads are
split into key ranges so that each task pulls its own slice.  The database
(URL, driver, credentials) is the caller's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradebook.operators.warehouse import Warehouse

# Column that splits each table into ranges when reading back.
SPLIT_COLUMNS = {
    "dim_grade": "grade_key", "dim_student": "student_key", "dim_course": "course_key",
    "dim_term": "term_key", "fact_enrollment": "student_key", "fact_course_pass": "course_key",
    "fact_student_term": "student_key", "fact_course_term": "course_key",
}


def export_warehouse(wh: Warehouse, url: str, properties: dict, prefix: str = "",
                     partitions: int = 16, batch_size: int = 10000) -> None:
    """Replace the eight tables in the database with the warehouse's contents."""
    tables = wh.tables()
    for name in SPLIT_COLUMNS:
        (tables[name].repartition(partitions).write
         .option("batchsize", batch_size)
         .jdbc(url, prefix + name, mode="overwrite", properties=properties))


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               split_column: str, partitions: int = 16) -> DataFrame:
    """Read one table in ``partitions`` key ranges between its smallest and largest key."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b",
        properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=properties)


def import_warehouse(spark: SparkSession, url: str, properties: dict, prefix: str = "",
                     partitions: int = 16) -> dict[str, DataFrame]:
    """The eight tables read back from the database, each split into key ranges."""
    return {name: read_table(spark, url, prefix + name, properties, column, partitions)
            for name, column in SPLIT_COLUMNS.items()}
