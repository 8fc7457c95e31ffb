"""Ready-to-run jobs over a folder of input tables, one per published query.

Each job takes a SparkSession and a folder holding transcript_files,
student_records and course_records (Parquet), and returns a DataFrame.
Jobs that maintain state (the warehouse, stream checkpoints) write it
under a fresh folder of the shared work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.functions import text as repair
from gradebook.functions.grades import grade_weight, is_known_grade, term_key
from gradebook.functions.keys import natural_key_id
from gradebook.operators import extract
from gradebook.operators.audit import audit_constraints as audit_warehouse
from gradebook.operators.metrics import course_term_statistics, grade_counts
from gradebook.operators.warehouse import (
    Warehouse, prepare_load, seed_grades, validate_records as validate_record_log, warehouse_from_records,
)
from gradebook.plans import dashboard, etl, history, incremental, planning, quality, reports
from gradebook.session import fresh_run_dir
from gradebook.sources import files as file_source
from gradebook.sources.records import read_record_log


# ---------------------------------------------------------------- inputs

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return file_source.read_transcript_files(spark, f"{folder.rstrip('/')}/transcript_files.parquet")


def _records(spark: SparkSession, folder: str):
    return read_record_log(spark, folder)


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    headers, courses = _records(spark, folder)
    return warehouse_from_records(spark, headers, courses)


def _load(spark: SparkSession, folder: str):
    headers, courses = _records(spark, folder)
    return prepare_load(headers, courses)


# ---------------------------------------------------------------- files and text

def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    return file_source.scan_documents(_files(spark, folder))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    return file_source.extract_pages(_files(spark, folder))


def _page_rows(spark: SparkSession, folder: str) -> DataFrame:
    pages = file_source.extract_pages(_files(spark, folder)).filter(F.col("error").isNull())
    return pages.select("path", "batch_id", F.posexplode("pages").alias("page_no", "page")).select(
        "path", "batch_id", F.col("page_no").cast("int"), "page")


def join_split_words(spark: SparkSession, folder: str) -> DataFrame:
    return _page_rows(spark, folder).select(
        "path", "batch_id", "page_no", repair.join_split_words(F.col("page")).alias("text"))


def split_conjunctions(spark: SparkSession, folder: str) -> DataFrame:
    return _page_rows(spark, folder).select(
        "path", "batch_id", "page_no",
        repair.split_conjunctions(repair.join_split_words(F.col("page"))).alias("text"))


def split_camel_case(spark: SparkSession, folder: str) -> DataFrame:
    step = repair.split_camel_case(repair.split_conjunctions(repair.join_split_words(F.col("page"))))
    return _page_rows(spark, folder).select("path", "batch_id", "page_no", step.alias("text"))


def squeeze_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    return _page_rows(spark, folder).select(
        "path", "batch_id", "page_no", repair.repair_page(F.col("page")).alias("text"))


def assemble_document(spark: SparkSession, folder: str) -> DataFrame:
    return extract.assemble(file_source.extract_pages(_files(spark, folder))).select("path", "batch_id", "text")


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return etl.parse_files(_files(spark, folder))


def extract_student(spark: SparkSession, folder: str) -> DataFrame:
    return extract.header_rows(_parsed(spark, folder))


def extract_phase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return extract.phase_rows(_parsed(spark, folder))


def extract_courses(spark: SparkSession, folder: str) -> DataFrame:
    return extract.course_match_rows(_parsed(spark, folder)).drop("start")


def decode_term(spark: SparkSession, folder: str) -> DataFrame:
    return extract.course_match_rows(_parsed(spark, folder)).select(
        "path", "batch_id", "line_no", "year", "semester")


def assign_phase(spark: SparkSession, folder: str) -> DataFrame:
    return extract.course_match_rows(_parsed(spark, folder)).select("path", "batch_id", "line_no", "phase")


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted records and the quarantine, by batch; return the verdict on every document."""
    return etl.write_record_log(spark, _files(spark, folder), fresh_run_dir(spark, "documents")).select(
        "path", "batch_id", F.col("reject_reason").isNull().alias("accepted"), "reject_reason")


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return etl.load_summary(_parsed(spark, folder))


def parse_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the record log of the transcript files; return its course records."""
    root = fresh_run_dir(spark, "record-log")
    etl.write_record_log(spark, _files(spark, folder), root)
    _, courses = etl.read_record_log(spark, root)
    return courses.select("doc_id", "batch_id", "line_no", "student_no", "course_code", "course_name",
                          "credits", "year", "semester", "grade", "phase")


def transcript_etl(spark: SparkSession, folder: str) -> DataFrame:
    return etl.transcript_etl(spark, _files(spark, folder), fresh_run_dir(spark, "transcript-etl"))


def retry_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the transcript files, then try the rejected ones again with a mended rule."""
    root = fresh_run_dir(spark, "retry")
    etl.transcript_etl(spark, _files(spark, folder), root)
    return etl.retry_quarantine(spark, _files(spark, folder), root)


# ---------------------------------------------------------------- record log and warehouse

def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected documents with their reason to a quarantine, by batch; return the verdict on every document."""
    verdicts = validate_record_log(*_records(spark, folder))
    rejects = verdicts.filter("not accepted").select("doc_id", "batch_id", "reject_reason")
    rejects.write.partitionBy("batch_id").parquet(fresh_run_dir(spark, "quarantine"))
    return verdicts


def dim_student(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).dim_student


def dim_course(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).dim_course


def dim_term(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).dim_term


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every dimension member with its surrogate key."""
    load = _load(spark, folder)
    students = load.students.select(F.lit("student").alias("dimension"), F.col("student_no").alias("natural_key"),
                                    natural_key_id(F.col("student_no")).alias("surrogate_key"))
    courses = load.courses.select(F.lit("course").alias("dimension"), F.col("course_code").alias("natural_key"),
                                  natural_key_id(F.col("course_code")).alias("surrogate_key"))
    terms = load.terms.select(F.lit("term").alias("dimension"),
                              F.concat_ws("/", F.col("year").cast("string"), "semester").alias("natural_key"),
                              term_key(F.col("year"), F.col("semester")).cast("long").alias("surrogate_key"))
    grades = seed_grades(spark).select(F.lit("grade").alias("dimension"), F.col("grade").alias("natural_key"),
                                       F.col("grade_key").cast("long").alias("surrogate_key"))
    return students.unionByName(courses).unionByName(terms).unionByName(grades)


def grade_points(spark: SparkSession, folder: str) -> DataFrame:
    rows = _load(spark, folder).rows
    return (rows.filter(is_known_grade(F.col("grade")))
            .select("doc_id", "line_no", "student_no", "course_code", "grade",
                    (F.col("credits") * grade_weight(F.col("grade"))).try_cast("decimal(4,2)").alias("points")))


def unknown_grade_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = _load(spark, folder).rows
    return (rows.filter(~is_known_grade(F.col("grade")))
            .select("doc_id", "line_no", "student_no", "course_code", "year", "semester", "grade"))


def fact_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).enrollments.select(
        "student_no", "course_code", "year", "semester", "grade", "points")


def _course_terms(spark: SparkSession, folder: str) -> DataFrame:
    enrollments = _load(spark, folder).enrollments
    keys = ["course_code", "year", "semester"]
    return course_term_statistics(grade_counts(enrollments, keys), keys)


def fact_course_pass(spark: SparkSession, folder: str) -> DataFrame:
    return _course_terms(spark, folder).select("course_code", "year", "semester", "passed", "failed")


def fact_course_pass_delivered(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).delivered


def course_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _course_terms(spark, folder).select(
        "course_code", "year", "semester", "takers", "passed",
        F.col("avg_weight_6").alias("avg_weight"), "pass_pct")


def grade_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return _course_terms(spark, folder).select(
        "course_code", "year", "semester", "n_a", "n_ab", "n_b", "n_bc", "n_c", "n_d", "n_e")


def fact_course_term(spark: SparkSession, folder: str) -> DataFrame:
    return _course_terms(spark, folder).select(
        "course_code", "year", "semester", "avg_weight", "pass_pct", "takers",
        "n_a", "n_ab", "n_b", "n_bc", "n_c", "n_d", "n_e")


def term_gpa(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).doc_terms.select(
        "doc_id", "year", "semester", "credits_taken", "credits_passed", "n_courses", "term_gpa")


def running_gpa(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).doc_terms.select("doc_id", "year", "semester", "running_gpa")


def gpa_change(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).doc_terms.select("doc_id", "year", "semester", "gpa_change")


def fact_student_term(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).student_terms.drop("origin")


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    headers, courses = _records(spark, folder)
    return incremental.incremental_load(spark, headers, courses, fresh_run_dir(spark, "incremental-load"))


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations of the stored warehouse of the record log.

    The warehouse is loaded through the same versioned merge as the
    batch-by-batch load, in one step; loading batch by batch gives the same
    tables.
    """
    headers, courses = _records(spark, folder)
    store = incremental.WarehouseStore(spark, fresh_run_dir(spark, "audit"))
    store.apply(headers, courses)
    return audit_warehouse(store.read())


def withdraw_batch(spark: SparkSession, folder: str) -> DataFrame:
    """What taking batch 7 back out of the loaded warehouse removes and changes, per table."""
    headers, courses = _records(spark, folder)
    return incremental.withdraw_batch(spark, headers, courses, fresh_run_dir(spark, "withdrawal"), 7)


def backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    headers, courses = _records(spark, folder)
    return incremental.backfill_history(spark, headers, courses, fresh_run_dir(spark, "backfill"))


def student_history(spark: SparkSession, folder: str) -> DataFrame:
    headers, courses = _records(spark, folder)
    return history.student_history(spark, headers, courses, fresh_run_dir(spark, "student-history"))


def records_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    from gradebook.streaming.records import records_stream_load as run
    folder = folder.rstrip("/")
    return run(spark, f"{folder}/student_records.parquet", f"{folder}/course_records.parquet",
               fresh_run_dir(spark, "records-stream"))


def incremental_stream(spark: SparkSession, folder: str) -> DataFrame:
    from gradebook.streaming.files import incremental_stream as run
    return run(spark, f"{folder.rstrip('/')}/transcript_files.parquet", fresh_run_dir(spark, "files-stream"))


# ---------------------------------------------------------------- reports

def _report(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_warehouse(spark, folder))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


students_by_gpa_desc = _report(reports.students_by_gpa_desc)
students_by_gpa_asc = _report(reports.students_by_gpa_asc)
students_by_degree_gpa = _report(reports.students_by_degree_gpa)
students_by_prep_gpa = _report(reports.students_by_prep_gpa)
students_by_credits_desc = _report(reports.students_by_credits_desc)
students_by_credits_asc = _report(reports.students_by_credits_asc)
status_distribution = _report(reports.status_distribution)
phase_gpa_change = _report(reports.phase_gpa_change)
course_average_grade = _report(reports.course_average_grade)
course_popularity = _report(reports.course_popularity)
grade_spread_db_systems = _report(reports.grade_spread_db_systems)
grade_spread_db_admin = _report(reports.grade_spread_db_admin)
course_pass_rates = _report(reports.course_pass_rates)
pass_trend_db_admin = _report(reports.pass_trend_db_admin)
pass_trend_db_systems = _report(reports.pass_trend_db_systems)
student_gpa_trend = _report(reports.student_gpa_trend)
smallest_gpa_gains = _report(reports.smallest_gpa_gains)
course_term_average = _report(reports.course_term_average)
term_average_header_gpa = _report(reports.term_average_header_gpa)
grade_history_db_admin = _report(reports.grade_history_db_admin)
grade_history_db_systems = _report(reports.grade_history_db_systems)
students_above_average = _report(reports.students_above_average)
largest_courses = _report(reports.largest_courses)
students_per_phase = _report(reports.students_per_phase)
lowest_degree_gpa = _report(reports.lowest_degree_gpa)
terms_by_average_gpa = _report(reports.terms_by_average_gpa)
most_failures = _report(reports.most_failures)
term_credit_load = _report(reports.term_credit_load)
cohort_sizes = _report(reports.cohort_sizes)
grade_variety = _report(reports.grade_variety)


# ---------------------------------------------------------------- data quality

def grade_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return quality.grade_corrections(_load(spark, folder))


def printed_gpa_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.printed_gpa_check(_load(spark, folder))


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rejects_by_reason(_load(spark, folder))


def late_printouts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_printouts(_load(spark, folder))


# ---------------------------------------------------------------- planning

def retake_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return planning.retake_outcomes(_load(spark, folder))


def course_grade_links(spark: SparkSession, folder: str) -> DataFrame:
    return planning.course_grade_links(_load(spark, folder))


def gpa_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return planning.gpa_forecast(_load(spark, folder))


# ---------------------------------------------------------------- portals and dashboards

def current_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    return history.current_transcripts(_load(spark, folder))


def grade_cube(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.grade_cube(_load(spark, folder))


def cohort_progress(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.cohort_progress(_load(spark, folder))
