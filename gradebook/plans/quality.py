"""Data-quality reports over the record log, for the team that runs the loads.

* grade_corrections: enrollments whose grade a later row contradicts.
  The enrollment fact keeps the first known grade seen for a student,
  course and term, so a correction in a reissued transcript (or a second
  line for the same course and term) reaches the semester snapshot but
  not the enrollment; this lists every such case with the latest grade.
* printed_gpa_check: students whose printed cumulative GPA disagrees with
  the GPA computed from the course rows of the same document.
* rejects_by_reason: documents of the record log turned away, per batch and
  reason.
* late_printouts: documents that end before a term already on record for the
  student, such as an old printout handed in after a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradebook.functions.grades import grade_weight_hundredths, is_known_grade, rounded_ratio
from gradebook.operators.warehouse import RecordLoad


def grade_corrections(load: RecordLoad) -> DataFrame:
    """student_no, course_code, year, semester, enrolled_grade, latest_grade, latest_doc_id."""
    known = load.rows.filter(is_known_grade(F.col("grade")))
    arrival = F.struct("batch_id", "doc_id", "line_no")
    per_enrollment = (known.groupBy("student_no", "course_code", "year", "semester")
                      .agg(F.min_by("grade", arrival).alias("enrolled_grade"),
                           F.max_by(F.struct("grade", "doc_id"), arrival).alias("latest")))
    return (per_enrollment.filter(F.col("enrolled_grade") != F.col("latest.grade"))
            .select("student_no", "course_code", "year", "semester", "enrolled_grade",
                    F.col("latest.grade").alias("latest_grade"), F.col("latest.doc_id").alias("latest_doc_id")))


def printed_gpa_check(load: RecordLoad) -> DataFrame:
    """Students whose printed GPA differs from their latest document's computed GPA.

    The computed GPA is Σ(credits × weight) / Σ credits over all course rows
    of the document that supplies the student's header (unknown grades
    weigh 0), rounded half away from zero; 0 with no credits.
    """
    sums = (load.rows.join(load.students.select("batch_id", "doc_id"), ["batch_id", "doc_id"], "left_semi")
            .select("batch_id", "doc_id", "credits", "grade"))
    per_doc = (sums.groupBy("batch_id", "doc_id")
               .agg(F.sum("credits").cast("long").alias("c"),
                    F.sum(F.col("credits") * F.coalesce(grade_weight_hundredths(F.col("grade")), F.lit(0)))
                     .cast("long").alias("p")))
    computed = F.when(F.col("c") > 0, rounded_ratio(F.col("p"), F.col("c") * 100, 2, 3)).otherwise(
        F.lit(0).cast("decimal(3,2)"))
    checked = (load.students.join(per_doc, ["batch_id", "doc_id"])
               .select("student_no", F.col("gpa").alias("printed_gpa"), computed.alias("computed_gpa")))
    return (checked.filter(F.col("printed_gpa") != F.col("computed_gpa"))
            .withColumn("difference", (F.col("printed_gpa") - F.col("computed_gpa")).cast("decimal(4,2)"))
            .orderBy(F.abs(F.col("difference")).desc(), "student_no"))


def rejects_by_reason(load: RecordLoad) -> DataFrame:
    """batch_id, reject_reason, n_documents over the rejected documents."""
    return (load.validation.filter(~F.col("accepted"))
            .groupBy("batch_id", "reject_reason")
            .agg(F.count(F.lit(1)).alias("n_documents")))


def late_printouts(load: RecordLoad) -> DataFrame:
    """Accepted documents whose last term is older than the latest term of the student's earlier documents.

    Earlier means before in arrival order, (batch_id, doc_id), so documents
    that arrive later never change a row.
    """
    last_terms = load.rows.groupBy("batch_id", "doc_id").agg(F.max(F.struct("year", "semester")).alias("last"))
    earlier = Window.partitionBy("student_no").orderBy("batch_id", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (load.headers.select("batch_id", "doc_id", "student_no").join(last_terms, ["batch_id", "doc_id"])
            .withColumn("stored", F.max("last").over(earlier))
            .filter(F.col("last") < F.col("stored"))
            .select("batch_id", "doc_id", "student_no",
                    F.col("last.year").alias("last_year"), F.col("last.semester").alias("last_semester"),
                    F.col("stored.year").alias("stored_year"), F.col("stored.semester").alias("stored_semester")))
