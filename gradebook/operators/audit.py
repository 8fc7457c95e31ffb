"""Constraint audit of the warehouse: one row per rule with its violation count.

Parquet enforces no keys, so the rules of the star schema are checked as
a job: uniqueness of natural keys and fact keys (rows beyond the first per
key), required columns (null values), string length limits (non-null values
that are longer) and foreign keys from every fact key column to its dimension (rows without a match).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.operators.warehouse import Warehouse
from gradebook.schemas import STRING_LIMITS

UNIQUE_KEYS = {
    "dim_student": ["student_no"],
    "dim_course": ["course_code"],
    "dim_term": ["year", "semester"],
    "dim_grade": ["grade"],
    "fact_enrollment": ["student_key", "course_key", "term_key"],
    "fact_course_pass": ["course_key", "term_key"],
    "fact_student_term": ["student_key", "term_key"],
    "fact_course_term": ["course_key", "term_key"],
}

FOREIGN_KEYS = {
    "fact_enrollment": {"student_key": "dim_student", "course_key": "dim_course",
                        "term_key": "dim_term", "grade_key": "dim_grade"},
    "fact_course_pass": {"course_key": "dim_course", "term_key": "dim_term"},
    "fact_student_term": {"student_key": "dim_student", "term_key": "dim_term"},
    "fact_course_term": {"course_key": "dim_course", "term_key": "dim_term"},
}

#: Columns that must have a value, besides every dimension key in a fact.
REQUIRED = {
    "dim_student": ["student_no", "student_name"],
    "dim_course": ["course_code", "course_name", "credits", "phase"],
    "dim_term": ["year", "semester"],
    "dim_grade": ["grade", "weight"],
    "fact_enrollment": ["points"],
    "fact_student_term": ["term_gpa", "credits_taken", "credits_passed", "n_courses", "running_gpa"],
}


def _rule(name: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(name).alias("rule"), F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))


def audit_constraints(wh: Warehouse) -> DataFrame:
    tables = wh.tables()
    rules = []
    for table, keys in UNIQUE_KEYS.items():
        extra = (tables[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.sum(F.col("n") - 1).alias("v")))
        rules.append(_rule(f"{table}.{'_'.join(keys)}.unique", extra))
    # All null and length counts of a table come from one scan, and are then laid out as rows.
    for table, df in tables.items():
        required = [*FOREIGN_KEYS.get(table, {}), *REQUIRED.get(table, [])]
        checks = {f"{table}.{c}.not_null": F.col(c).isNull() for c in required}
        checks |= {f"{table}.{c}.length": F.length(c) > n for c, n in STRING_LIMITS.get(table, {}).items()}
        if checks:
            counts = df.agg(F.array(*[F.struct(F.lit(name).alias("rule"), F.count_if(bad).alias("violations"))
                                      for name, bad in checks.items()]).alias("found"))
            rules.append(counts.select(F.inline("found")))
    for table, refs in FOREIGN_KEYS.items():
        for column, dim in refs.items():
            orphans = (tables[table].select(column)
                       .join(tables[dim].select(column), column, "left_anti")
                       .agg(F.count(F.lit(1)).alias("v")))
            rules.append(_rule(f"{table}.{column}.foreign_key", orphans))
    return reduce(DataFrame.unionByName, rules)
