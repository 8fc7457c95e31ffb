"""The record log: parsed student headers and course rows, one load batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradebook import schemas


def read_student_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STUDENT_RECORDS).parquet(path)


def read_course_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.COURSE_RECORDS).parquet(path)


def read_record_log(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The two record tables of a folder: student_records and course_records."""
    folder = folder.rstrip("/")
    return (read_student_records(spark, f"{folder}/student_records.parquet"),
            read_course_records(spark, f"{folder}/course_records.parquet"))
