"""Students over time: every state their record has had, and their transcripts put together.

* StudentHistory: a stored table of versions, each valid from one load batch to
  the next change, so that reports can be repeated as of an earlier load.
* current_transcripts: one up-to-date transcript per student out of all printouts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.operators.metrics import document_terms, term_gpa
from gradebook.operators.warehouse import DOCUMENT, STUDENT_ATTRIBUTES, RecordLoad, accepted_records, batch_states
from gradebook.plans.incremental import batch_ids

VERSION = ["student_no", "valid_from"]


def versions(states: DataFrame) -> DataFrame:
    """The changes among states (student_no, valid_from, state, stored), each valid until the student's next one.

    A student has one state per batch at most.
    """
    in_order = Window.partitionBy("student_no").orderBy("valid_from")
    changed = (states.withColumn("before", F.lag("state").over(in_order))
               .filter(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))))
    return changed.select(*VERSION, F.lead("valid_from").over(in_order).alias("valid_to"), "state", "stored")


class StudentHistory:
    """The versions of all students, stored under one folder.

    Batches must arrive in order; those up to the latest one stored are skipped,
    so a load can be repeated.  Each load writes only the versions that it adds
    or closes, under ``versions/through=<its last batch>``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _stored(self) -> DataFrame:
        types = {f.name: f.dataType.simpleString() for f in schemas.STUDENT_RECORDS}
        state = ", ".join(f"{c}: {types[c]}" for c in STUDENT_ATTRIBUTES)
        fields = f"student_no string, valid_from bigint, valid_to bigint, state struct<{state}>, through bigint"
        try:
            return self.spark.read.schema(fields).parquet(f"{self.root}/versions")
        except AnalysisException:
            return self.spark.createDataFrame([], fields)

    def _newest(self) -> DataFrame:
        newest = self._stored().groupBy(*VERSION).agg(F.max_by(F.struct("valid_to", "state"), "through").alias("v"))
        return newest.select(*VERSION, "v.*")

    def read(self) -> DataFrame:
        """All versions; the current one of each student has no ``valid_to``."""
        return self._newest().select(*VERSION, "valid_to", "state.*")

    def add(self, headers: DataFrame, courses: DataFrame) -> None:
        """Take in the batches of a record log that are later than those stored."""
        last = self._stored().agg(F.max("through")).first()[0]
        if last is not None:
            headers, courses = (df.filter(F.col("batch_id") > last) for df in (headers, courses))
        arrived = batch_ids(headers, courses)
        if not arrived:
            return
        states = batch_states(accepted_records(headers, courses)[1]).withColumnRenamed("batch_id", "valid_from")
        arriving = f"{self.root}/states/through={arrived[-1]}"
        states.write.mode("overwrite").parquet(arriving)
        states = self.spark.read.schema(states.schema).parquet(arriving)
        current = self._newest().filter("valid_to is null").drop("valid_to").join(states.select("student_no"), "student_no", "left_semi")
        found = versions(states.withColumn("stored", F.lit(False)).unionByName(current.withColumn("stored", F.lit(True))))
        changes = found.filter("not stored or valid_to is not null").drop("stored")
        changes.write.mode("overwrite").parquet(f"{self.root}/versions/through={arrived[-1]}")


def student_history(spark: SparkSession, headers: DataFrame, courses: DataFrame, root: str) -> DataFrame:
    """Build the history of a record log at ``root``, batch by batch, and return it."""
    history = StudentHistory(spark, root)
    for batch in batch_ids(headers, courses):
        history.add(*(df.filter(F.col("batch_id") == batch) for df in (headers, courses)))
    return history.read()


def current_transcripts(load: RecordLoad) -> DataFrame:
    """One transcript per student: each term as printed in the last accepted document that contains it.

    Corrected grades of a reissue replace older ones, and terms that a newer
    printout lacks stay.  The lists hold one student's terms and lines.
    """
    term = ["student_no", "year", "semester"]
    line = F.struct("line_no", "course_code", "course_name", "credits", "grade")
    courses = F.transform(F.sort_array(F.collect_list(line)), lambda c: F.struct(c["course_code"], c["course_name"], c["credits"], c["grade"]))
    # A student's rows lie together, so their terms are put together where they are.
    printed = document_terms(load.rows, courses.alias("courses"))
    last = printed.groupBy(*term).agg(F.max_by(F.struct("C", "P", "courses"), F.struct(*DOCUMENT)).alias("last"))
    terms = last.select(*term, term_gpa(F.col("last.C"), F.col("last.P")).alias("term_gpa"), "last.courses")
    # Semester names sort in calendar order.
    listed = terms.groupBy("student_no").agg(F.sort_array(F.collect_list(F.struct("year", "semester", "term_gpa", "courses"))).alias("terms"))
    return load.students.select("student_no", "student_name", "status", "gpa").join(listed, "student_no")
