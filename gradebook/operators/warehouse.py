"""The star-schema warehouse: building it from the record log and merging loads.

A load is a set of record-log batches (student headers and course rows).
``prepare_load`` validates its documents and derives everything the
warehouse needs from it, keyed by natural keys, and ``Warehouse.from_load``
turns that into the eight tables.  Every decided row carries its ``origin``,
the place in arrival order of the document or row that decided it, so loads
can be merged in any order (``replacing_rows``) with each table's policy:

* dim_student, fact_student_term: last document in arrival order wins;
* dim_course, fact_enrollment: first row in arrival order wins;
* dim_term: inserted once; dim_grade: seeded once;
* fact_course_pass, fact_course_term: grade counts per course and term;
  a replaced enrollment is subtracted and the new one added, which equals
  recomputing them over all enrollments.

Arrival order is (batch_id, doc_id, line_no).  Surrogate keys are pure
functions of the natural keys (see ``functions.keys``), so facts never join
a dimension to find a key.  Course rows are dealt by student once, and copies
collapse there; only reduced rows are shuffled after that.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.functions.grades import (
    GRADE_SCALE, grade_key, grade_weight, is_known_grade, passes, term_key,
)
from gradebook.functions.keys import natural_key_id
from gradebook.operators.metrics import (
    course_term_statistics, document_terms, grade_count_columns, grade_counts, term_metrics,
)
from gradebook.session import fresh_run_dir

DOCUMENT = ["batch_id", "doc_id"]
ROW = [*DOCUMENT, "line_no"]
REQUIRED_HEADER = ["student_no", "student_name", "status", "gpa", "credits_attempted", "credits_passed"]
STUDENT_ATTRIBUTES = ["student_name", "status", "gpa", "credits_attempted", "credits_passed",
                      "prep_gpa", "prep_credits", "degree_gpa", "degree_credits"]
#: What identifies a member of each table.  Dimensions are merged by natural key.
TABLE_KEYS = {
    "dim_student": ["student_no"], "dim_course": ["course_code"], "dim_term": ["year", "semester"],
    "fact_enrollment": ["student_key", "course_key", "term_key"], "fact_student_term": ["student_key", "term_key"],
    "fact_course_pass": ["course_key", "term_key"], "fact_course_term": ["course_key", "term_key"],
    "fact_course_pass_delivered": ["course_key", "term_key"],
}
#: Tables whose members follow the last document; in the others the first row decides.
LAST_WINS = ("dim_student", "fact_student_term")
#: Course rows that one task sorts in memory.
ROWS_PER_TASK = 500_000
#: Up to this many parts, Spark writes a shuffle as rows come (spark.shuffle.sort.bypassMergeThreshold);
#: for more, it sorts them first, and a task that reads many rows spills.
MOST_TASKS = 200
#: About every how many documents one limits the search for first rows.
LIMIT_EVERY = 256
_PHASE_TYPES = {"prep_gpa": "decimal(3,2)", "prep_credits": "int",
                "degree_gpa": "decimal(3,2)", "degree_credits": "int"}


def is_complete() -> Column:
    """Whether a header has every required field."""
    return reduce(and_, (F.col(c).isNotNull() for c in REQUIRED_HEADER))


def validate_records(headers: DataFrame, courses: DataFrame) -> DataFrame:
    """Accept or reject each document of the record log with the first reason that applies.

    One union and one aggregate: course rows collapse to one flag row per
    document on the map side before the shuffle.
    """
    flags = (
        headers.select(*DOCUMENT, F.lit(True).alias("has_header"), is_complete().alias("complete"),
                       F.lit(False).alias("has_courses"))
        .unionByName(courses.select(*DOCUMENT, F.lit(False).alias("has_header"),
                                    F.lit(False).alias("complete"), F.lit(True).alias("has_courses")))
        .groupBy(*DOCUMENT)
        .agg(F.bool_or("has_header").alias("has_header"), F.bool_or("complete").alias("complete"),
             F.bool_or("has_courses").alias("has_courses")))
    reason = (F.when(~F.col("has_header"), F.lit("missing_header"))
              .when(~F.col("complete"), F.lit("missing_field"))
              .when(~F.col("has_courses"), F.lit("no_courses")))
    return flags.select("doc_id", "batch_id", reason.isNull().alias("accepted"), reason.alias("reject_reason"))


@dataclass
class RecordLoad:
    """Everything one load contributes, keyed by natural keys, before merging."""

    validation: DataFrame      # doc_id, batch_id, accepted, reject_reason
    rows: DataFrame            # distinct course rows of accepted documents, dealt by student
    headers: DataFrame         # distinct headers of accepted documents
    students: DataFrame        # last header per student_no
    courses: DataFrame         # first row per course_code
    terms: DataFrame           # distinct (year, semester), with their first row's place
    enrollments: DataFrame     # first known-grade row per (student, course, term)
    delivered: DataFrame       # pass/fail counts over every known-grade row
    doc_terms: DataFrame       # term metrics per document
    student_terms: DataFrame   # last document's metrics per (student, term)


def accepted_records(headers: DataFrame, courses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The course rows of accepted documents, copies included, and their distinct headers.

    Rejected documents are few as a rule.  They are written first, so that Spark
    knows their size and can leave out their rows where these are read, without a shuffle.
    """
    spark = headers.sparkSession
    rejected = validate_records(headers, courses).filter("not accepted").select(DOCUMENT)
    place = fresh_run_dir(spark, "rejected")
    rejected.write.parquet(place)
    rejected = spark.read.schema(rejected.schema).parquet(place)
    rows, complete = (df.dropna(subset=DOCUMENT).join(rejected, DOCUMENT, "left_anti") for df in (courses, headers.filter(is_complete())))
    return rows, complete.dropDuplicates(DOCUMENT)


def prepare_load(headers: DataFrame, courses: DataFrame, scale=None) -> RecordLoad:
    return derive_load(validate_records(headers, courses), *accepted_records(headers, courses), scale, n_rows=courses.count())


def dealt(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Deal rows by key over as many tasks as ``n_rows`` need, so that none has more than it can sort in memory.

    Few rows are dealt as the session is set, which keeps all its cores busy.
    """
    tasks = min(n_rows // ROWS_PER_TASK, MOST_TASKS)
    return rows.repartition(tasks, *keys) if tasks >= 16 else rows.repartition(*keys)


def early_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """A small part of the rows that has, for each of a few keys, the first row in arrival order.

    About one document in LIMIT_EVERY is looked at beforehand.  A row that comes
    after the first of these with the same key cannot be the first of all.
    """
    document = F.struct(*DOCUMENT)
    limits = (rows.filter(F.xxhash64("doc_id") % LIMIT_EVERY == 0).groupBy(*keys).agg(F.min(document).alias("document"))
              .toDF(*[f"limit_{c}" for c in [*keys, "document"]]))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"limit_{c}")) for c in keys))
    limited = rows.join(F.broadcast(limits), same, "left")  # one small row per key
    return limited.filter(F.col("limit_document").isNull() | (document <= F.col("limit_document"))).select(rows.columns)


def first_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The first row in arrival order for each of a few keys, such as course codes; few rows are sorted, and hardly any shuffled."""
    values = [c for c in rows.columns if c not in keys]
    return early_rows(rows, keys).groupBy(*keys).agg(F.min_by(F.struct(*values), F.struct(*ROW)).alias("first")).select(*keys, "first.*")


def _attributes(header: str) -> list[Column]:
    """A student's attributes from a struct; a phase summary missing from the header counts as 0."""
    return [F.coalesce(F.col(f"{header}.{c}"), F.lit(0).cast(_PHASE_TYPES[c])).alias(c) if c in _PHASE_TYPES
            else F.col(f"{header}.{c}").alias(c) for c in STUDENT_ATTRIBUTES]


def batch_states(headers: DataFrame) -> DataFrame:
    """student_no, batch_id and attributes (``state``) after each batch with a document of the student: its last one counts."""
    latest = headers.groupBy("student_no", "batch_id").agg(F.max_by(F.struct(*STUDENT_ATTRIBUTES), "doc_id").alias("h"))
    return latest.select("student_no", "batch_id", F.struct(*_attributes("h")).alias("state"))


def derive_load(validation: DataFrame | None, rows: DataFrame, accepted_headers: DataFrame, scale=None, distinct: bool = False,
                n_rows: int = 0) -> RecordLoad:
    """Everything the warehouse needs from the accepted rows and headers of a load; unless ``distinct``, rows may have copies.

    Rows are dealt by student before they are reduced.  All that concerns one
    student then follows without another shuffle.  ``n_rows``, about how many
    course rows there are, sets the number of tasks.
    """
    scale = scale or GRADE_SCALE

    doc_order = F.struct("batch_id", "doc_id")
    row_order = F.struct("batch_id", "doc_id", "line_no")

    latest = (accepted_headers.groupBy("student_no")
              .agg(F.max_by(F.struct(*STUDENT_ATTRIBUTES, *DOCUMENT), doc_order).alias("h")))
    students = latest.select("student_no", *_attributes("h"), F.col("h.batch_id").alias("batch_id"), F.col("h.doc_id").alias("doc_id"))

    origin = F.struct(*ROW).alias("origin")
    course_dim = (first_rows(rows.select("course_code", "course_name", "credits", "phase", *ROW), ["course_code"])
                  .select("course_code", "course_name", "credits", "phase", origin))

    terms = first_rows(rows.select("year", "semester", *ROW), ["year", "semester"]).select("year", "semester", origin)

    by_student = dealt(rows, n_rows, "student_no")
    points = (F.col("credits") * grade_weight(F.col("grade"), scale)).try_cast("decimal(4,2)")
    first_enrollment = (by_student.filter(is_known_grade(F.col("grade"), scale)).groupBy("student_no", "course_code", "year", "semester")
                        .agg(F.min_by(F.struct(F.col("grade"), points.alias("points")), row_order).alias("f"),
                             F.min(row_order).alias("origin")))
    enrollments = first_enrollment.select("student_no", "course_code", "year", "semester",
                                          "f.grade", "f.points", "origin")

    rows = rows if distinct else by_student.dropDuplicates(["student_no", *ROW])
    known = rows.filter(is_known_grade(F.col("grade"), scale))
    delivered = (known.groupBy("course_code", "year", "semester")
                 .agg(F.count_if(passes(F.col("grade"))).alias("passed"),
                      F.count_if(~passes(F.col("grade"))).alias("failed")))

    doc_terms = term_metrics(document_terms(rows))
    metric_cols = ["term_gpa", "credits_taken", "credits_passed", "n_courses", "running_gpa", "gpa_change"]
    student_terms = (doc_terms.groupBy("student_no", "year", "semester")
                     .agg(F.max_by(F.struct(*metric_cols), doc_order).alias("m"), F.max(doc_order).alias("d"))
                     .select("student_no", "year", "semester", *[f"m.{c}" for c in metric_cols],
                             F.struct("d.batch_id", "d.doc_id", F.lit(0).alias("line_no")).alias("origin")))

    return RecordLoad(validation, rows, accepted_headers, students, course_dim, terms,
                      enrollments, delivered, doc_terms, student_terms)


def _student_key():
    return natural_key_id(F.col("student_no")).alias("student_key")


def _course_key():
    return natural_key_id(F.col("course_code")).alias("course_key")


def _term_key():
    return term_key(F.col("year"), F.col("semester")).alias("term_key")


def seed_grades(spark: SparkSession, scale=None) -> DataFrame:
    scale = scale or GRADE_SCALE
    rows = [(i, g, w) for i, (g, w) in enumerate(scale, start=1)]
    return spark.createDataFrame(rows, "grade_key int, grade string, weight string").select(
        "grade_key", "grade", F.col("weight").cast("decimal(3,2)").alias("weight"))


@dataclass
class Warehouse:
    """The eight warehouse tables, plus the delivered-mode pass counts."""

    dim_grade: DataFrame
    dim_student: DataFrame
    dim_course: DataFrame
    dim_term: DataFrame
    fact_enrollment: DataFrame
    fact_course_pass: DataFrame
    fact_student_term: DataFrame
    fact_course_term: DataFrame
    fact_course_pass_delivered: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    @staticmethod
    def from_load(spark: SparkSession, load: RecordLoad, scale=None) -> "Warehouse":
        """The warehouse of one load on an empty warehouse."""
        decided = {name: df.drop("origin") for name, df in decided_tables(load, scale).items()}
        fact_course_term, fact_course_pass = course_term_tables(_enrollment_counts(load.enrollments, scale), scale)
        return Warehouse(dim_grade=seed_grades(spark, scale), fact_course_pass=fact_course_pass, fact_course_term=fact_course_term,
                         fact_course_pass_delivered=delivered_counts(load), **decided)


def decided_tables(load: RecordLoad, scale=None) -> dict[str, DataFrame]:
    """The tables in which one document or row decides each member, with its ``origin``."""
    student_origin = F.struct("batch_id", "doc_id", F.lit(0).alias("line_no")).alias("origin")
    return {
        "dim_student": load.students.select(_student_key(), "student_no", *STUDENT_ATTRIBUTES, student_origin),
        "dim_course": load.courses.select(_course_key(), "course_code", "course_name", "credits", "phase", "origin"),
        "dim_term": load.terms.select(_term_key(), "year", "semester", "origin"),
        "fact_enrollment": load.enrollments.select(
            _student_key(), _course_key(), _term_key(), grade_key(F.col("grade"), scale or GRADE_SCALE).alias("grade_key"), "points", "origin"),
        "fact_student_term": load.student_terms.select(
            _student_key(), _term_key(), "term_gpa", "credits_taken", "credits_passed", "n_courses", "running_gpa", "gpa_change", "origin"),
    }


def delivered_counts(load: RecordLoad) -> DataFrame:
    return load.delivered.select(_course_key(), _term_key(), "passed", "failed")


def values_of(table: str, rows: DataFrame) -> Column:
    """The columns of a member apart from its natural and surrogate keys and its origin, as one struct."""
    aside = [*TABLE_KEYS[table], f"{table.removeprefix('dim_')}_key", "origin"]
    return F.struct(F.lit(1).alias("present"), *[c for c in rows.columns if c not in aside])


def replaced_rows(table: str, current: DataFrame) -> DataFrame:
    """Keys, ``old_origin``, ``old`` values and, for enrollments, ``replaced_grade_key`` of members that may be replaced."""
    replaced = F.col("grade_key") if table == "fact_enrollment" else F.lit(None).cast("int")
    return current.select(*TABLE_KEYS[table], F.col("origin").alias("old_origin"), values_of(table, current).alias("old"),
                          replaced.alias("replaced_grade_key"))


def replacing_rows(table: str, offered: DataFrame, current: DataFrame) -> DataFrame:
    """The offered rows that the table's policy puts in place of the current ones, and those with a new key.

    ``added`` marks new keys, ``differs`` other values than before.  For
    enrollments, ``replaced_grade_key`` is the grade that goes.
    """
    wins = F.col("origin") >= F.col("old_origin") if table in LAST_WINS else F.col("origin") < F.col("old_origin")
    return (offered.join(replaced_rows(table, current), TABLE_KEYS[table], "left").filter(F.col("old_origin").isNull() | wins)
            .withColumns({"added": F.col("old_origin").isNull(), "differs": ~F.col("old").eqNullSafe(values_of(table, offered))})
            .drop("old_origin", "old"))


def added_counts(current: DataFrame, signed: DataFrame, columns: list[str]) -> DataFrame:
    """New counts of the courses and terms in ``signed``, whose counts may be negative."""
    keys = ["course_key", "term_key"]
    changed = signed.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in columns])
    old = current.select(*keys, *[F.col(c).alias(f"old_{c}") for c in columns])
    return changed.join(old, keys, "left").select(
        *keys, *[(F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).cast("long").alias(c) for c in columns])


def signed_grades(changes: DataFrame, scale=None) -> DataFrame:
    """Grade counts of changed enrollments: their grades count 1, the grades they replace -1."""
    new = changes.filter("not deleted").select("course_key", "term_key", "grade_key", F.lit(1).alias("n"))
    old = changes.filter("replaced_grade_key is not null").select("course_key", "term_key", "replaced_grade_key", F.lit(-1))
    columns = enumerate(grade_count_columns(scale), start=1)
    return new.union(old).select("course_key", "term_key", *[F.when(F.col("grade_key") == i, F.col("n")).otherwise(0).alias(c) for i, c in columns])


def _enrollment_counts(enrollments: DataFrame, scale) -> DataFrame:
    keyed = enrollments.select(_course_key(), _term_key(), "grade")
    return grade_counts(keyed, ["course_key", "term_key"], scale)


def course_term_tables(counts: DataFrame, scale=None) -> tuple[DataFrame, DataFrame]:
    """fact_course_term and fact_course_pass from grade counts per course and term."""
    stats = course_term_statistics(counts, ["course_key", "term_key"], scale)
    count_cols = grade_count_columns(scale)
    fact_course_term = stats.select("course_key", "term_key", "avg_weight", "pass_pct", "takers", *count_cols)
    fact_course_pass = stats.select("course_key", "term_key", "passed", "failed")
    return fact_course_term, fact_course_pass


def empty_warehouse(spark: SparkSession, scale=None) -> Warehouse:
    """A warehouse with no rows (and the grade scale seeded)."""
    empty_headers = spark.createDataFrame([], schemas.STUDENT_RECORDS)
    empty_courses = spark.createDataFrame([], schemas.COURSE_RECORDS)
    return Warehouse.from_load(spark, derive_load(None, empty_courses, empty_headers, scale), scale)


def warehouse_from_records(spark: SparkSession, headers: DataFrame, courses: DataFrame,
                           scale=None) -> Warehouse:
    """The warehouse of the whole record log loaded at once."""
    return Warehouse.from_load(spark, prepare_load(headers, courses, scale), scale)
