"""The audit on a small warehouse with planted violations, made up for this test."""

from __future__ import annotations

from dataclasses import replace

from gradebook.operators.audit import audit_constraints
from gradebook.operators.warehouse import empty_warehouse


def test_every_kind_of_violation_is_counted(spark):
    empty = empty_warehouse(spark)

    def rows(table: str, *values: tuple):
        return spark.createDataFrame(list(values), getattr(empty, table).schema)
    student = (1, "5018201001", "Ani", "Aktif", None, 1, 1, None, 0, None, 0)
    planted = replace(
        empty,
        dim_student=rows("dim_student", student, student, (2, "5018201002", None, "s" * 51, None, 1, 1, None, 0, None, 0)),
        dim_course=rows("dim_course", (7, "KM184101", "n" * 201, None, "Sarjana")),
        fact_enrollment=rows("fact_enrollment", (1, 7, 20181, 1, None), (1, 7, 20181, 2, None), (3, 8, None, 9, None)))
    found = {r.rule: r.violations for r in audit_constraints(planted).collect()}
    kinds = [rule.rsplit(".", 1)[1] for rule in found]
    assert [kinds.count(k) for k in ("unique", "not_null", "length", "foreign_key")] == [8, 26, 8, 10]
    assert {rule: n for rule, n in found.items() if n} == {
        "dim_student.student_no.unique": 1, "dim_student.student_name.not_null": 1, "dim_student.status.length": 1,
        "dim_course.course_name.length": 1, "dim_course.credits.not_null": 1,
        "fact_enrollment.student_key_course_key_term_key.unique": 1, "fact_enrollment.points.not_null": 3,
        "fact_enrollment.term_key.not_null": 1, "fact_enrollment.student_key.foreign_key": 1,
        "fact_enrollment.course_key.foreign_key": 1, "fact_enrollment.term_key.foreign_key": 3,
        "fact_enrollment.grade_key.foreign_key": 1}
