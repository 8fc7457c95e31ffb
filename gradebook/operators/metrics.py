"""Semester metrics of one document and course-term statistics.

Term GPA, running GPA and GPA change are computed per document from its
own course rows (a reissued transcript is evaluated on its own, never
added to the original).  Sums are exact integers (credits, and points in
hundredths); every stored value is divided and rounded once, half away
from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradebook.functions.grades import (
    FAILING_GRADES, GRADE_SCALE, grade_weight_hundredths, passes, rounded_ratio, semester_rank,
)

DOCUMENT = ("batch_id", "doc_id")


def document_terms(rows: DataFrame, *more: Column) -> DataFrame:
    """Per document and term: credits (C), points in hundredths (P), passed credits, rows, and ``more`` aggregates.

    ``rows`` are distinct course rows of accepted documents.  Unknown grades
    weigh 0 and pass.
    """
    weight = F.coalesce(grade_weight_hundredths(F.col("grade")), F.lit(0))
    return (rows.groupBy(*DOCUMENT, "student_no", "year", "semester")
            .agg(F.sum("credits").cast("long").alias("C"),
                 F.sum(F.col("credits") * weight).cast("long").alias("P"),
                 F.sum(F.when(passes(F.col("grade")), F.col("credits")).otherwise(0))
                  .cast("long").alias("passed_credits"),
                 F.count(F.lit(1)).alias("n_rows"), *more))


def term_gpa(credits: Column, points: Column) -> Column:
    """Mean weight of a term from its credits and its points in hundredths; 0 without credits."""
    return F.when(credits > 0, rounded_ratio(points, credits * 100, 2, 3)).otherwise(F.lit(0).cast("decimal(3,2)"))


def term_metrics(doc_terms: DataFrame) -> DataFrame:
    """Add term_gpa, running_gpa and gpa_change to per-document term sums.

    The window is partitioned by document and holds one row per term, so
    it stays small however large the data grows.
    """
    order = Window.partitionBy(*DOCUMENT).orderBy("year", semester_rank(F.col("semester")))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = (doc_terms
         .withColumn("run_C", F.sum("C").over(running))
         .withColumn("run_P", F.sum("P").over(running))
         .withColumn("prev_C", F.lag("C").over(order))
         .withColumn("prev_P", F.lag("P").over(order)))
    # g - g' = (P·C' - P'·C) / (C·C'); with no credits this term, g is 0.
    change = (F.when(F.col("C") > 0,
                     rounded_ratio(F.col("P") * F.col("prev_C") - F.col("prev_P") * F.col("C"),
                                   F.col("C") * F.col("prev_C") * 100, 2, 4))
              .otherwise(rounded_ratio(-F.col("prev_P"), F.col("prev_C") * 100, 2, 4)))
    previous_positive = (F.col("prev_C") > 0) & (F.col("prev_P") > 0)
    gpa_change = F.when(previous_positive, change).otherwise(F.lit(0).cast("decimal(4,2)"))
    return t.select(
        *DOCUMENT, "student_no", "year", "semester",
        F.col("C").cast("int").alias("credits_taken"),
        F.col("passed_credits").cast("int").alias("credits_passed"),
        F.col("n_rows").cast("int").alias("n_courses"),
        term_gpa(F.col("C"), F.col("P")).alias("term_gpa"),
        term_gpa(F.col("run_C"), F.col("run_P")).alias("running_gpa"),
        gpa_change.alias("gpa_change"),
    )


def grade_count_columns(scale=None) -> list[str]:
    return [f"n_{letter.lower()}" for letter, _ in (scale or GRADE_SCALE)]


def grade_counts(enrollments: DataFrame, keys: list[str], scale=None) -> DataFrame:
    """Per key: one count per scale grade over enrollment rows (grade column)."""
    scale = scale or GRADE_SCALE
    return enrollments.groupBy(*keys).agg(
        *[F.count_if(F.col("grade") == letter).alias(f"n_{letter.lower()}") for letter, _ in scale])


def course_term_statistics(counts: DataFrame, keys: list[str], scale=None) -> DataFrame:
    """Takers, passes, mean weight and pass percentage from the grade counts.

    The mean weight keeps 6 places (``avg_weight_6``); the stored one is that
    value rounded again to 2 places.
    """
    scale = scale or GRADE_SCALE
    ns = {letter: F.col(f"n_{letter.lower()}") for letter, _ in scale}
    takers = sum((ns[g] for g, _ in scale), F.lit(0).cast("long"))
    passed = sum((ns[g] for g, _ in scale if g not in FAILING_GRADES), F.lit(0).cast("long"))
    weight_sum = sum((ns[g] * int(round(float(w) * 100)) for g, w in scale), F.lit(0).cast("long"))
    avg6 = rounded_ratio(weight_sum, takers * 100, 6, 7)
    return counts.select(
        *keys, *[ns[g] for g, _ in scale],
        takers.cast("long").alias("takers"),
        passed.cast("long").alias("passed"),
        (takers - passed).cast("long").alias("failed"),
        avg6.alias("avg_weight_6"),
        F.round(avg6, 2).cast("decimal(3,2)").alias("avg_weight"),
        rounded_ratio(passed * 100, takers, 2, 5).alias("pass_pct"),
    )
