"""Totals for dashboards: grades by programme, cohort, phase and term, and the progress of each intake.

A student number names the programme in its first four characters and the
cohort year in the next two.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradebook.functions.collation import loosely_equals
from gradebook.functions.grades import SEMESTERS, grade_weight_hundredths, passes, rounded_ratio, semester_rank
from gradebook.operators.warehouse import RecordLoad
from gradebook.session import fresh_run_dir

OF_STUDENT, OF_COURSE, OF_TERM = ["program", "cohort"], ["phase"], ["term"]
DIMENSIONS = OF_STUDENT + OF_COURSE + OF_TERM
GRADUATED = "Lulus"


def _all(dimension: str) -> str:
    """Name of the column that tells a total over a dimension from a missing value."""
    return f"all_{dimension}"


def _subtotals(rows: DataFrame, always: list[str], over: list[str], *values: Column) -> DataFrame:
    """Aggregate by ``always`` and every subset of ``over``."""
    sets = [[*always, *some] for n in range(len(over) + 1) for some in combinations(over, n)]
    return rows.groupingSets(sets, *always, *over).agg(*[F.grouping(d).cast("int").alias(_all(d)) for d in over], *values)


def _distinct(rows: DataFrame, member: str, own: list[str], name: str) -> DataFrame:
    """Distinct members per combination of dimensions.

    A member has one value of its ``own`` dimensions, so counts add up over
    those; only the others need the members themselves.
    """
    others = [d for d in DIMENSIONS if d not in own]
    once = _subtotals(rows.select(member, *DIMENSIONS).distinct(), [member, *own], others)
    kept = [*others, *map(_all, others)]
    counts = once.groupBy(*own, *kept).agg(F.count(F.lit(1)).alias("n"))
    return _subtotals(counts, kept, own, F.sum("n").alias(name))


def grade_cube(load: RecordLoad) -> DataFrame:
    """Enrollments, students, courses, pass rate and mean weight for all 16 subsets of the dimensions."""
    spark, place = load.rows.sparkSession, fresh_run_dir(load.rows.sparkSession, "grade-cube")
    enrolled = load.enrollments.select("student_no", "course_code", "grade", "year", "semester")
    enrolled.write.parquet(place)  # once for the three counts below
    rows = spark.read.schema(enrolled.schema).parquet(place).join(F.broadcast(load.courses.select("course_code", "phase")), "course_code").select(
        "student_no", "course_code", "grade", F.substring("student_no", 1, 4).alias("program"),
        F.substring("student_no", 5, 2).alias("cohort"), "phase", F.concat_ws("/", F.col("year").cast("string"), "semester").alias("term"))
    sums = {"n_enrollments": F.count(F.lit(1)), "passed": F.count_if(passes(F.col("grade"))),
            "weight": F.sum(grade_weight_hundredths(F.col("grade")))}
    finest = rows.groupBy(*DIMENSIONS).agg(*[value.alias(name) for name, value in sums.items()])
    parts = [_subtotals(finest, [], DIMENSIONS, *[F.sum(name).alias(name) for name in sums]),
             _distinct(rows, "student_no", OF_STUDENT, "n_students"), _distinct(rows, "course_code", OF_COURSE, "n_courses")]
    together = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    n = F.col("n_enrollments")
    return (together.groupBy(*DIMENSIONS, *map(_all, DIMENSIONS))
            .agg(*[F.sum(name).alias(name) for name in (*sums, "n_students", "n_courses")])
            .filter(n > 0)
            .select(*DIMENSIONS, "n_enrollments", "n_students", "n_courses", rounded_ratio(F.col("passed") * 100, n, 2, 5).alias("pass_pct"),
                    rounded_ratio(F.col("weight"), n * 100, 2, 3).alias("avg_weight")))


def cohort_progress(load: RecordLoad) -> DataFrame:
    """Per intake and term since: how many study, pause, have graduated or have left, and the credits passed so far.

    Students are reduced to counts per first and last term before terms without
    any row are filled in, so only calendar-sized tables pass the last windows.
    """
    number = F.col("year") * 2 + semester_rank(F.col("semester")) - 1
    so_far = Window.partitionBy("student_no").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    terms = load.student_terms.select("student_no", number.alias("t"), "credits_passed").select(
        "student_no", "t", F.min("t").over(so_far).alias("start"), F.sum("credits_passed").over(so_far).alias("credits"))
    studying = terms.groupBy("start", "t").agg(F.count(F.lit(1)).alias("n_studying"), F.sum("credits").alias("credits"))
    graduated = F.coalesce(loosely_equals(F.col("status"), GRADUATED), F.lit(False))
    ended = (terms.groupBy("student_no").agg(F.min("start").alias("start"), F.max("t").alias("t"))
             .join(load.students.select("student_no", "status"), "student_no", "left")
             .groupBy("start", "t").agg(F.count(F.lit(1)).alias("ended"), F.count_if(graduated).alias("done")))

    latest = F.max(F.max("t")).over(Window.partitionBy(F.lit(0)))  # over one row per start term
    grid = (ended.groupBy("start").agg(F.sum("ended").alias("n_started"), latest.alias("latest"))
            .select("start", "n_started", F.explode(F.sequence("start", "latest")).alias("t")))
    before = Window.partitionBy("start").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    counted = (grid.join(studying, ["start", "t"], "left").join(ended, ["start", "t"], "left")
               .withColumn("n_studying", F.coalesce("n_studying", F.lit(0)))
               .withColumn("n_graduated", F.coalesce(F.sum("done").over(before), F.lit(0)))
               .withColumn("gone", F.coalesce(F.sum("ended").over(before), F.lit(0))))
    first, second = (name for _, name in SEMESTERS)
    average = F.when(F.col("n_studying") > 0, rounded_ratio(F.col("credits"), F.greatest("n_studying", F.lit(1)), 2, 9))
    return counted.select(
        F.floor(F.col("start") / 2).cast("int").alias("start_year"), F.when(F.col("start") % 2 == 0, first).otherwise(second).alias("start_semester"),
        (F.col("t") - F.col("start") + 1).cast("int").alias("term_no"), "n_started", "n_studying",
        (F.col("n_started") - F.col("n_studying") - F.col("gone")).alias("n_paused"), "n_graduated",
        (F.col("gone") - F.col("n_graduated")).alias("n_left"), average.alias("avg_credits"))
