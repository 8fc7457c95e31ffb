"""Declared schemas of the inputs, the record log and the warehouse tables."""

from pyspark.sql import types as T

STRING, LONG, INT = T.StringType(), T.LongType(), T.IntegerType()
GPA = T.DecimalType(3, 2)

TRANSCRIPT_FILES = T.StructType([
    T.StructField("path", STRING, False),
    T.StructField("batch_id", LONG, False),
    T.StructField("modified_at", T.TimestampNTZType(), False),
    T.StructField("length", LONG, False),
    T.StructField("content", T.BinaryType(), False),
])

STUDENT_RECORDS = T.StructType([
    T.StructField("doc_id", STRING),
    T.StructField("batch_id", LONG),
    T.StructField("student_no", STRING),
    T.StructField("student_name", STRING),
    T.StructField("status", STRING),
    T.StructField("gpa", GPA),
    T.StructField("credits_attempted", INT),
    T.StructField("credits_passed", INT),
    T.StructField("prep_gpa", GPA),
    T.StructField("prep_credits", INT),
    T.StructField("degree_gpa", GPA),
    T.StructField("degree_credits", INT),
])

COURSE_RECORDS = T.StructType([
    T.StructField("doc_id", STRING),
    T.StructField("batch_id", LONG),
    T.StructField("line_no", INT),
    T.StructField("student_no", STRING),
    T.StructField("course_code", STRING),
    T.StructField("course_name", STRING),
    T.StructField("credits", INT),
    T.StructField("year", INT),
    T.StructField("semester", STRING),
    T.StructField("grade", STRING),
    T.StructField("phase", STRING),
])

REJECTS = T.StructType([
    T.StructField("doc_id", STRING),
    T.StructField("batch_id", LONG),
    T.StructField("reject_reason", STRING),
])

# Warehouse tables, in load order.  Keys are bigint for students and
# courses, int for terms and grades.
WAREHOUSE_TABLES = (
    "dim_grade", "dim_student", "dim_course", "dim_term",
    "fact_enrollment", "fact_course_pass", "fact_student_term", "fact_course_term",
)

# Maximum string lengths of the warehouse columns, checked by the audit job.
STRING_LIMITS = {
    "dim_student": {"student_no": 20, "student_name": 100, "status": 50},
    "dim_course": {"course_code": 20, "course_name": 200, "phase": 50},
    "dim_term": {"semester": 20},
    "dim_grade": {"grade": 5},
}
