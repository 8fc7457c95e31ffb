"""Reports for curriculum and study planning, over the enrollments and term results of a load.

* retake_outcomes: what becomes of students who fail a course at first.
* course_grade_links: how grades in one course go with grades in later ones.
* gpa_forecast: next term's GPA per active student, with a check on the latest term.

An attempt is an enrollment; a student has at most one per course and term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.functions.collation import ACTIVE_STATUS, loosely_equals
from gradebook.functions.grades import SEMESTERS, grade_weight_hundredths, passes, rounded_ratio, term_key
from gradebook.operators.warehouse import RecordLoad


def _term() -> Column:
    return term_key(F.col("year"), F.col("semester")).alias("term")


def retake_outcomes(load: RecordLoad) -> DataFrame:
    """Per course that someone failed at first: who tried again, who passed in the end, and after how many attempts."""
    attempts = F.sort_array(F.collect_list(F.struct(_term(), passes(F.col("grade")).alias("passed"))))
    # A student's attempts at one course are as many as terms at most.
    failed = (load.enrollments.groupBy("student_no", "course_code").agg(attempts.alias("attempts"))
              .select("course_code", F.col("attempts.passed").alias("passed")).filter(~F.col("passed")[0])
              .select("course_code", F.size("passed").alias("n"), F.array_position("passed", True).alias("needed")))
    per_course = failed.groupBy("course_code").agg(
        F.count(F.lit(1)).alias("failed_first"), F.count_if(F.col("n") > 1).alias("retook"),
        F.count_if(F.col("needed") > 0).alias("recovered"), F.sum("needed").alias("needed"))
    mean = F.when(F.col("recovered") > 0, rounded_ratio(F.col("needed"), F.greatest("recovered", F.lit(1)), 2, 6))
    return (per_course.join(load.courses.select("course_code", "course_name"), "course_code")
            .select("course_code", "course_name", "failed_first", "retook", "recovered", mean.alias("avg_attempts")))


def course_grade_links(load: RecordLoad) -> DataFrame:
    """Pearson correlation of first-attempt grades for every two courses that some student first took in that order.

    Sums are exact integers (weights in hundredths), so equal grades give
    exactly no variance, and a null correlation.
    """
    first = (load.enrollments.groupBy("student_no", "course_code")
             .agg(F.min(F.struct(_term(), grade_weight_hundredths(F.col("grade")).cast("long").alias("w"))).alias("first"))
             .select("student_no", "course_code", "first.*"))
    earlier = first.select("student_no", F.col("course_code").alias("earlier_course"), F.col("term").alias("t1"), F.col("w").alias("x"))
    later = first.select("student_no", F.col("course_code").alias("later_course"), F.col("term").alias("t2"), F.col("w").alias("y"))
    x, y = F.col("x"), F.col("y")
    sums = {"sx": x, "sy": y, "sxx": x * x, "syy": y * y, "sxy": x * y}
    pairs = (earlier.join(later, "student_no").filter("t1 < t2").groupBy("earlier_course", "later_course")
             .agg(F.count(F.lit(1)).alias("n_students"), *(F.sum(v).alias(k) for k, v in sums.items())))

    def spread(product: str, a: str, b: str) -> Column:
        n, both, left, right = (F.col(c).cast("decimal(19,0)") for c in ("n_students", product, a, b))
        return (n * both - left * right).cast("double")
    vx, vy = spread("sxx", "sx", "sx"), spread("syy", "sy", "sy")
    correlation = F.when((vx > 0) & (vy > 0), F.round(spread("sxy", "sx", "sy") / (F.sqrt(vx) * F.sqrt(vy)), 9))
    return pairs.select("earlier_course", "later_course", "n_students", correlation.alias("correlation"))


def _expected_gpa(history: DataFrame) -> DataFrame:
    """Per student, the mean GPA of past terms, drawn towards everyone's mean.

    The pull follows from the data: it is strong for students with few terms
    and where terms of one student differ as much as students do.
    """
    own = history.groupBy("student_no").agg(F.count(F.lit(1)).alias("n"), F.avg("gpa").alias("mean"), F.sum(F.col("gpa") * F.col("gpa")).alias("squares"))
    n, mean = F.col("n"), F.col("mean")
    within = F.sum(F.col("squares") - n * mean * mean) / F.nullif(F.sum(n - 1), F.lit(0))
    overall = own.agg(F.sum(n * mean) / F.sum(n), F.greatest(F.coalesce(within, F.lit(0.0)), F.lit(0.0)),
                      F.coalesce(F.var_samp("mean"), F.lit(0.0)), F.avg(1 / n)).toDF("centre", "within", "means", "share")
    between = F.greatest(F.col("means") - F.col("within") * F.col("share"), F.lit(0.0))
    # One row, looked up as a scalar.
    all_ = overall.select(F.struct("centre", "within", between.alias("between"))).scalar()
    signal = n * all_["between"]
    trust = F.when(signal > 0, signal / (signal + all_["within"])).otherwise(0.0)
    expected = all_["centre"] + trust * (mean - all_["centre"])
    return own.select("student_no", F.least(F.greatest(expected, F.lit(0.0)), F.lit(4.0)).alias("forecast_gpa"))


def gpa_forecast(load: RecordLoad) -> DataFrame:
    """Forecasts for the term after the latest one, and for the latest one beside what it brought.

    A forecast uses only the results of earlier terms.
    """
    results = load.student_terms.select("student_no", "term_gpa", _term(), F.col("term_gpa").cast("double").alias("gpa"))
    latest = results.select(F.max("term")).scalar()
    check = (results.filter(F.col("term") == latest).select("student_no", "term", F.col("term_gpa").alias("actual_gpa"))
             .join(_expected_gpa(results.filter(F.col("term") < latest)), "student_no"))
    following = F.when(latest % 10 == 1, latest + 1).otherwise(latest + 9)
    coming = (load.students.filter(loosely_equals(F.col("status"), ACTIVE_STATUS)).select("student_no")
              .join(_expected_gpa(results), "student_no")
              .select("student_no", following.alias("term"), F.lit(None).cast("decimal(3,2)").alias("actual_gpa"), "forecast_gpa"))
    names = F.when(F.col("term") % 10 == 1, SEMESTERS[0][1]).otherwise(SEMESTERS[1][1])
    return check.unionByName(coming).select(
        "student_no", F.floor(F.col("term") / 10).cast("int").alias("year"), names.alias("semester"), "actual_gpa", "forecast_gpa")
