"""The thirty warehouse reports.

Each report takes a ``Warehouse`` and returns a lazy DataFrame; facts join
their dimensions on the surrogate keys and Catalyst with AQE picks the
join strategy from runtime sizes.  Literals of the original report set
(course names, a student number, limits) are parameters.  Every sort ends
with natural keys so that ordered and limited reports are deterministic.
Names and statuses are compared and grouped ignoring case and accents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.functions.collation import ACTIVE_STATUS, loose, loosely_equals
from gradebook.functions.grades import hundredths, rounded_ratio
from gradebook.operators.ranking import with_rank
from gradebook.operators.warehouse import Warehouse

DB_SYSTEMS = "Sistem Basis Data"
DB_ADMIN = "Administrasi Basis Data"
DEFAULT_STUDENT = "1000190001"

HISTOGRAM = ["n_a", "n_ab", "n_b", "n_bc", "n_c", "n_d", "n_e"]


def _active(wh: Warehouse) -> DataFrame:
    return wh.dim_student.filter(loosely_equals(F.col("status"), ACTIVE_STATUS))


def _ranked_students(wh: Warehouse, value: str, descending: bool) -> DataFrame:
    s = wh.dim_student.select("student_no", "student_name", value)
    order = F.col(value).desc() if descending else F.col(value).asc()
    return (with_rank(s, value, descending)
            .select("student_no", "student_name", value, "rank")
            .orderBy(order, F.col("student_no")))


def students_by_gpa_desc(wh: Warehouse) -> DataFrame:
    return _ranked_students(wh, "gpa", True)


def students_by_gpa_asc(wh: Warehouse) -> DataFrame:
    return _ranked_students(wh, "gpa", False)


def students_by_degree_gpa(wh: Warehouse) -> DataFrame:
    return _ranked_students(wh, "degree_gpa", True)


def students_by_prep_gpa(wh: Warehouse) -> DataFrame:
    return _ranked_students(wh, "prep_gpa", True)


def students_by_credits_desc(wh: Warehouse) -> DataFrame:
    return _ranked_students(wh, "credits_passed", True)


def students_by_credits_asc(wh: Warehouse) -> DataFrame:
    return _ranked_students(wh, "credits_passed", False)


def status_distribution(wh: Warehouse) -> DataFrame:
    return (wh.dim_student.groupBy(loose(F.col("status")).alias("_k"))
            .agg(F.min("status").alias("status"), F.count(F.lit(1)).alias("n_students"))
            .select("status", "n_students"))


def phase_gpa_change(wh: Warehouse) -> DataFrame:
    return (_active(wh)
            .select("student_no", "student_name", "prep_gpa", "degree_gpa",
                    (F.col("degree_gpa") - F.col("prep_gpa")).cast("decimal(4,2)").alias("gpa_change"))
            .orderBy(F.col("gpa_change").desc(), "student_no"))


def _grade_counts(wh: Warehouse) -> DataFrame:
    """Enrollments per course and grade: a popular course shrinks to a few rows before any join."""
    return wh.fact_enrollment.groupBy("course_key", "grade_key").agg(F.count(F.lit(1)).alias("_n"))


def _with_grades(df: DataFrame, wh: Warehouse) -> DataFrame:
    # The grade dimension holds one row per scale letter: a fixed, tiny table.
    return df.join(F.broadcast(wh.dim_grade), "grade_key")


def course_average_grade(wh: Warehouse) -> DataFrame:
    per_course = (_with_grades(_grade_counts(wh), wh).groupBy("course_key")
                  .agg(F.sum(hundredths(F.col("weight")) * F.col("_n")).alias("_w"), F.sum("_n").alias("_n")))
    return (per_course.join(wh.dim_course, "course_key")
            .select("course_code", "course_name",
                    rounded_ratio(F.col("_w"), F.col("_n") * 100, 6, 7).alias("avg_weight"))
            .orderBy(F.col("avg_weight").desc(), "course_code"))


def course_popularity(wh: Warehouse) -> DataFrame:
    takers = wh.fact_enrollment.groupBy("course_key").agg(F.count(F.lit(1)).alias("takers"))
    return (takers.join(wh.dim_course, "course_key")
            .select("course_code", "course_name", "takers")
            .orderBy(F.col("takers").desc(), "course_code"))


def _matched_courses(wh: Warehouse, course_name: str) -> DataFrame:
    return wh.dim_course.filter(loosely_equals(F.col("course_name"), course_name))


def grade_spread(wh: Warehouse, course_name: str) -> DataFrame:
    courses = _matched_courses(wh, course_name).select("course_key", "course_name")
    graded = _with_grades(_grade_counts(wh).join(courses, "course_key"), wh)
    return (graded.groupBy("grade", "weight")
            .agg(F.min("course_name").alias("course_name"), F.sum("_n").alias("n_students"))
            .orderBy(F.col("weight").desc())
            .select("course_name", "grade", "n_students"))


def grade_spread_db_systems(wh: Warehouse, course_name: str = DB_SYSTEMS) -> DataFrame:
    return grade_spread(wh, course_name)


def grade_spread_db_admin(wh: Warehouse, course_name: str = DB_ADMIN) -> DataFrame:
    return grade_spread(wh, course_name)


def _pass_pct(passed: Column, failed: Column) -> Column:
    return rounded_ratio(passed * 100, passed + failed, 5, 8)


def course_pass_rates(wh: Warehouse) -> DataFrame:
    fp = wh.fact_course_pass.join(wh.dim_course, "course_key").join(wh.dim_term, "term_key")
    return (fp.select("course_name", "year", "semester", "passed", "failed",
                      _pass_pct(F.col("passed"), F.col("failed")).alias("pass_pct"))
            .orderBy(F.col("pass_pct").desc(), "course_name", "year", "semester", "course_code"))


def pass_trend(wh: Warehouse, course_name: str) -> DataFrame:
    courses = _matched_courses(wh, course_name).select("course_key", "course_code")
    fp = wh.fact_course_pass.join(courses, "course_key").join(wh.dim_term, "term_key")
    return (fp.select("year", "semester", _pass_pct(F.col("passed"), F.col("failed")).alias("pass_pct"))
            .orderBy("year", "semester", "course_code"))


def pass_trend_db_admin(wh: Warehouse, course_name: str = DB_ADMIN) -> DataFrame:
    return pass_trend(wh, course_name)


def pass_trend_db_systems(wh: Warehouse, course_name: str = DB_SYSTEMS) -> DataFrame:
    return pass_trend(wh, course_name)


def student_gpa_trend(wh: Warehouse, student_no: str = DEFAULT_STUDENT) -> DataFrame:
    student = wh.dim_student.filter(F.col("student_no") == student_no).select("student_key")
    fs = wh.fact_student_term.join(student, "student_key").join(wh.dim_term, "term_key")
    return (fs.select("year", "semester", "term_gpa", "running_gpa", "gpa_change")
            .orderBy("year", "semester"))


def smallest_gpa_gains(wh: Warehouse, limit: int = 10) -> DataFrame:
    fs = (wh.fact_student_term.filter(F.col("gpa_change") > 0)
          .join(wh.dim_student, "student_key").join(wh.dim_term, "term_key"))
    return (fs.select("student_no", "student_name", "year", "semester", "gpa_change")
            .orderBy("gpa_change", "student_no", "year", "semester")
            .limit(limit))


def course_term_average(wh: Warehouse) -> DataFrame:
    fc = wh.fact_course_term.join(wh.dim_course, "course_key").join(wh.dim_term, "term_key")
    return (fc.select("course_code", "course_name", "avg_weight", "year", "semester")
            .orderBy(F.col("avg_weight").desc(), "course_code", "year", "semester"))


def term_average_header_gpa(wh: Warehouse) -> DataFrame:
    fs = (wh.fact_student_term.select("student_key", "term_key")
          .join(wh.dim_student.select("student_key", "gpa"), "student_key"))
    per_term = (fs.groupBy("term_key")
                .agg(F.sum(hundredths(F.col("gpa"))).alias("_g"), F.count(F.lit(1)).alias("_n")))
    return (per_term.join(wh.dim_term, "term_key")
            .select("year", "semester", rounded_ratio(F.col("_g"), F.col("_n") * 100, 6, 7).alias("avg_gpa"))
            .orderBy("year", "semester"))


def grade_history(wh: Warehouse, course_name: str) -> DataFrame:
    courses = _matched_courses(wh, course_name).select("course_key", "course_code", "course_name")
    fc = wh.fact_course_term.join(courses, "course_key").join(wh.dim_term, "term_key")
    return (fc.select("course_name", *HISTOGRAM, "year", "semester")
            .orderBy(F.col("year").desc(), F.col("semester").desc(), "course_code"))


def grade_history_db_admin(wh: Warehouse, course_name: str = DB_ADMIN) -> DataFrame:
    return grade_history(wh, course_name)


def grade_history_db_systems(wh: Warehouse, course_name: str = DB_SYSTEMS) -> DataFrame:
    return grade_history(wh, course_name)


def students_above_average(wh: Warehouse) -> DataFrame:
    s = wh.dim_student
    # The exact mean, compared without division: gpa · n > Σ gpa.
    total = s.select(F.sum(hundredths(F.col("gpa")))).scalar()
    n = s.select(F.count(F.lit(1))).scalar()
    return (s.filter(hundredths(F.col("gpa")).cast("decimal(38,0)") * n > total)
            .select("student_no", "student_name", "gpa"))


def largest_courses(wh: Warehouse, limit: int = 10) -> DataFrame:
    return (wh.dim_course.select("course_code", "course_name", "credits")
            .orderBy(F.col("credits").desc(), "course_code")
            .limit(limit))


def students_per_phase(wh: Warehouse) -> DataFrame:
    return (wh.fact_enrollment.join(wh.dim_course.select("course_key", "phase"), "course_key")
            .groupBy("phase").agg(F.count_distinct("student_key").alias("n_students")))


def lowest_degree_gpa(wh: Warehouse, limit: int = 5) -> DataFrame:
    return (_active(wh).select("student_no", "student_name", "degree_gpa")
            .orderBy("degree_gpa", "student_no")
            .limit(limit))


def terms_by_average_gpa(wh: Warehouse) -> DataFrame:
    per_term = (wh.fact_student_term.groupBy("term_key")
                .agg(F.sum(hundredths(F.col("term_gpa"))).alias("_g"), F.count(F.lit(1)).alias("_n")))
    return (per_term.join(wh.dim_term, "term_key")
            .select("year", "semester",
                    rounded_ratio(F.col("_g"), F.col("_n") * 100, 6, 7).alias("avg_term_gpa"))
            .orderBy(F.col("avg_term_gpa").desc(), "year", "semester"))


def most_failures(wh: Warehouse) -> DataFrame:
    fp = wh.fact_course_pass.join(wh.dim_course, "course_key").join(wh.dim_term, "term_key")
    return (fp.select("course_name", "year", "semester", "failed")
            .orderBy(F.col("failed").desc(), "course_name", "year", "semester"))


def term_credit_load(wh: Warehouse) -> DataFrame:
    active = _active(wh).select("student_key")
    per_term = (wh.fact_student_term.join(active, "student_key")
                .groupBy("term_key")
                .agg(F.sum("credits_taken").alias("_c"), F.count(F.lit(1)).alias("_n")))
    return (per_term.join(wh.dim_term, "term_key")
            .select("year", "semester", rounded_ratio(F.col("_c"), F.col("_n"), 4, 14).alias("avg_credits"))
            .orderBy("year", "semester"))


def cohort_sizes(wh: Warehouse) -> DataFrame:
    return (wh.dim_student
            .groupBy(F.substring("student_no", 5, 2).alias("cohort"))
            .agg(F.count_distinct("student_key").alias("n_students"))
            .orderBy("cohort"))


def grade_variety(wh: Warehouse) -> DataFrame:
    fe = wh.fact_enrollment.select("course_key", "grade_key").distinct().join(
        wh.dim_course.select("course_key", "course_name"), "course_key")
    return (fe.groupBy(loose(F.col("course_name")).alias("_k"))
            .agg(F.min("course_name").alias("course_name"),
                 F.count_distinct("grade_key").alias("n_grades"))
            .select("course_name", "n_grades")
            .orderBy(F.col("n_grades").desc(), "course_name"))
