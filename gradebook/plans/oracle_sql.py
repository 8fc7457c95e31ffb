"""Reference SQL for DuckDB, stating independently what each job returns.

The statements read the input tables registered as views under their own
names (student_records, course_records, transcript_files) and recompute
every result from them: the warehouse with natural keys, then each report.
Divisions are exact integer arithmetic, (2|n|·10^s + d) // 2d, because
DuckDB divides decimals in floating point.  The tests compare each job
with its statement.
"""

from __future__ import annotations

_SCALE_ROWS = "('A', 400, 1), ('AB', 350, 2), ('B', 300, 3), ('BC', 250, 4), ('C', 200, 5), ('D', 100, 6), ('E', 0, 7)"


def _ratio(n: str, d: str, scale: int, precision: int) -> str:
    """Exact n/d rounded half away from zero, as DECIMAL(precision, scale)."""
    units = f"(sign({n}) * ((2 * abs({n})::HUGEINT * {10 ** scale} + ({d})) // (2 * ({d}))))"
    step = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return f"CAST({units} * CAST({step} AS DECIMAL({scale + 1},{scale})) AS DECIMAL({precision},{scale}))"


def _key(expr: str) -> str:
    """Surrogate key of a code of 0-9 and A-Z: the base-36 value of '1' followed by it."""
    digit = "(CASE WHEN c BETWEEN '0' AND '9' THEN ascii(c) - 48 ELSE ascii(c) - 55 END)::BIGINT"
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9A-Z]{{1,11}}') THEN "
            f"list_reduce(list_transform(string_split('1' || {expr}, ''), lambda c: {digit}), "
            f"lambda a, b: a * 36 + b) END")


def _term_key(year: str, semester: str) -> str:
    return f"({year} * 10 + CASE {semester} WHEN 'Gasal' THEN 1 WHEN 'Genap' THEN 2 END)::INTEGER"


def _loose(expr: str) -> str:
    return f"lower(strip_accents({expr}))"


# The warehouse over the whole record log, with natural keys.
WAREHOUSE_CTES = f"""
scale(grade, w100, grade_key) AS (VALUES {_SCALE_ROWS}),
flags AS (
  SELECT doc_id, batch_id, bool_or(has_header) AS has_header, bool_or(complete) AS complete,
         bool_or(has_courses) AS has_courses
  FROM (
    SELECT doc_id, batch_id, true AS has_header,
           (student_no IS NOT NULL AND student_name IS NOT NULL AND status IS NOT NULL AND gpa IS NOT NULL
            AND credits_attempted IS NOT NULL AND credits_passed IS NOT NULL) AS complete,
           false AS has_courses
    FROM student_records
    UNION ALL
    SELECT doc_id, batch_id, false, false, true FROM course_records
  ) GROUP BY doc_id, batch_id
),
validation AS (
  SELECT doc_id, batch_id,
         CASE WHEN NOT has_header THEN 'missing_header' WHEN NOT complete THEN 'missing_field'
              WHEN NOT has_courses THEN 'no_courses' END AS reject_reason
  FROM flags
),
acc AS (SELECT doc_id, batch_id FROM validation WHERE reject_reason IS NULL),
rows_ AS (SELECT c.* FROM (SELECT DISTINCT * FROM course_records) c JOIN acc USING (doc_id, batch_id)),
heads AS (SELECT h.* FROM (SELECT DISTINCT * FROM student_records) h JOIN acc USING (doc_id, batch_id)),
S AS (
  SELECT student_no, student_name, status, gpa, credits_attempted, credits_passed,
         coalesce(prep_gpa, 0)::DECIMAL(3,2) AS prep_gpa, coalesce(prep_credits, 0) AS prep_credits,
         coalesce(degree_gpa, 0)::DECIMAL(3,2) AS degree_gpa, coalesce(degree_credits, 0) AS degree_credits
  FROM (SELECT *, row_number() OVER (PARTITION BY student_no ORDER BY batch_id DESC, doc_id DESC) AS rn
        FROM heads) WHERE rn = 1
),
C AS (
  SELECT course_code, course_name, credits, phase
  FROM (SELECT *, row_number() OVER (PARTITION BY course_code ORDER BY batch_id, doc_id, line_no) AS rn
        FROM rows_) WHERE rn = 1
),
T AS (SELECT DISTINCT year, semester FROM rows_),
known AS (SELECT r.*, s.w100 FROM rows_ r JOIN scale s USING (grade)),
FE AS (
  SELECT student_no, course_code, year, semester, grade, w100,
         CAST(CAST(credits * w100 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2)) AS points
  FROM (SELECT *, row_number() OVER (PARTITION BY student_no, course_code, year, semester
                                     ORDER BY batch_id, doc_id, line_no) AS rn FROM known) WHERE rn = 1
),
CT AS (
  SELECT course_code, year, semester,
         count(*) FILTER (WHERE grade = 'A') AS n_a, count(*) FILTER (WHERE grade = 'AB') AS n_ab,
         count(*) FILTER (WHERE grade = 'B') AS n_b, count(*) FILTER (WHERE grade = 'BC') AS n_bc,
         count(*) FILTER (WHERE grade = 'C') AS n_c, count(*) FILTER (WHERE grade = 'D') AS n_d,
         count(*) FILTER (WHERE grade = 'E') AS n_e, count(*) AS takers,
         count(*) FILTER (WHERE grade NOT IN ('D', 'E')) AS passed,
         count(*) FILTER (WHERE grade IN ('D', 'E')) AS failed,
         sum(w100) AS wsum
  FROM FE GROUP BY course_code, year, semester
),
DT0 AS (
  SELECT doc_id, batch_id, student_no, year, semester,
         sum(credits) AS c, sum(credits * coalesce(s.w100, 0)) AS p,
         sum(CASE WHEN grade NOT IN ('D', 'E') THEN credits ELSE 0 END) AS passed_credits,
         count(*) AS n_rows
  FROM rows_ LEFT JOIN scale s USING (grade)
  GROUP BY doc_id, batch_id, student_no, year, semester
),
DT1 AS (
  SELECT *,
    sum(c) OVER w AS run_c, sum(p) OVER w AS run_p,
    lag(c) OVER w0 AS prev_c, lag(p) OVER w0 AS prev_p
  FROM DT0
  WINDOW w0 AS (PARTITION BY doc_id, batch_id ORDER BY year, CASE semester WHEN 'Gasal' THEN 1 ELSE 2 END),
         w AS (PARTITION BY doc_id, batch_id ORDER BY year, CASE semester WHEN 'Gasal' THEN 1 ELSE 2 END
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
DT AS (
  SELECT doc_id, batch_id, student_no, year, semester,
         c::INTEGER AS credits_taken, passed_credits::INTEGER AS credits_passed, n_rows::INTEGER AS n_courses,
         CASE WHEN c > 0 THEN {_ratio('p', 'c * 100', 2, 3)} ELSE 0::DECIMAL(3,2) END AS term_gpa,
         CASE WHEN run_c > 0 THEN {_ratio('run_p', 'run_c * 100', 2, 3)} ELSE 0::DECIMAL(3,2) END AS running_gpa,
         CASE WHEN prev_c > 0 AND prev_p > 0 THEN
              (CASE WHEN c > 0 THEN {_ratio('p * prev_c - prev_p * c', 'c * prev_c * 100', 2, 4)}
                    ELSE {_ratio('-prev_p', 'prev_c * 100', 2, 4)} END)
              ELSE 0::DECIMAL(4,2) END AS gpa_change
  FROM DT1
),
FST AS (
  SELECT student_no, year, semester, term_gpa, credits_taken, credits_passed, n_courses, running_gpa, gpa_change
  FROM (SELECT *, row_number() OVER (PARTITION BY student_no, year, semester ORDER BY batch_id DESC, doc_id DESC) AS rn
        FROM DT) WHERE rn = 1
)
"""


def _with(select: str) -> str:
    return "WITH " + WAREHOUSE_CTES.strip() + "\n" + select.strip()


VALIDATE_RECORDS_SQL = _with("""
SELECT doc_id, batch_id, reject_reason IS NULL AS accepted, reject_reason FROM validation""")

DIM_STUDENT_SQL = _with(f"SELECT {_key('student_no')} AS student_key, * FROM S")
DIM_COURSE_SQL = _with(f"SELECT {_key('course_code')} AS course_key, * FROM C")
DIM_TERM_SQL = _with(f"SELECT {_term_key('year', 'semester')} AS term_key, * FROM T")

RESOLVE_KEYS_SQL = _with(f"""
SELECT 'student' AS dimension, student_no AS natural_key, {_key('student_no')} AS surrogate_key FROM S
UNION ALL SELECT 'course', course_code, {_key('course_code')} FROM C
UNION ALL SELECT 'term', year::VARCHAR || '/' || semester, {_term_key('year', 'semester')} FROM T
UNION ALL SELECT 'grade', grade, grade_key FROM scale""")

GRADE_POINTS_SQL = _with("""
SELECT doc_id, line_no, student_no, course_code, grade, CAST(CAST(credits * w100 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2)) AS points
FROM known""")

UNKNOWN_GRADE_ROWS_SQL = _with("""
SELECT doc_id, line_no, student_no, course_code, year, semester, grade
FROM rows_ WHERE grade NOT IN (SELECT grade FROM scale)""")

FACT_ENROLLMENT_SQL = _with("SELECT student_no, course_code, year, semester, grade, points FROM FE")

FACT_COURSE_PASS_SQL = _with("SELECT course_code, year, semester, passed, failed FROM CT")

FACT_COURSE_PASS_DELIVERED_SQL = _with("""
SELECT course_code, year, semester,
       count(*) FILTER (WHERE grade NOT IN ('D', 'E')) AS passed,
       count(*) FILTER (WHERE grade IN ('D', 'E')) AS failed
FROM known GROUP BY course_code, year, semester""")

_AVG6 = _ratio("wsum", "takers * 100", 6, 7)
_AVG6_UNITS = "((2 * wsum::HUGEINT * 1000000 + takers * 100) // (2 * takers * 100))"

COURSE_TERM_STATS_SQL = _with(f"""
SELECT course_code, year, semester, takers, passed, {_AVG6} AS avg_weight,
       {_ratio('passed * 100', 'takers', 2, 5)} AS pass_pct
FROM CT""")

GRADE_HISTOGRAM_SQL = _with("SELECT course_code, year, semester, n_a, n_ab, n_b, n_bc, n_c, n_d, n_e FROM CT")

FACT_COURSE_TERM_SQL = _with(f"""
SELECT course_code, year, semester, {_ratio(_AVG6_UNITS, '1000000', 2, 3)} AS avg_weight,
       {_ratio('passed * 100', 'takers', 2, 5)} AS pass_pct, takers,
       n_a, n_ab, n_b, n_bc, n_c, n_d, n_e
FROM CT""")

TERM_GPA_SQL = _with("""
SELECT doc_id, year, semester, credits_taken, credits_passed, n_courses, term_gpa FROM DT""")
RUNNING_GPA_SQL = _with("SELECT doc_id, year, semester, running_gpa FROM DT")
GPA_CHANGE_SQL = _with("SELECT doc_id, year, semester, gpa_change FROM DT")
FACT_STUDENT_TERM_SQL = _with("SELECT * FROM FST")

WAREHOUSE_TABLE_SIZES_SQL = _with("""
SELECT 'dim_grade' AS table_name, count(*) AS n_rows FROM scale
UNION ALL SELECT 'dim_student', count(*) FROM S
UNION ALL SELECT 'dim_course', count(*) FROM C
UNION ALL SELECT 'dim_term', count(*) FROM T
UNION ALL SELECT 'fact_enrollment', count(*) FROM FE
UNION ALL SELECT 'fact_course_pass', count(*) FROM CT
UNION ALL SELECT 'fact_student_term', count(*) FROM FST
UNION ALL SELECT 'fact_course_term', count(*) FROM CT""")

AUDIT_CONSTRAINTS_SQL = _with("""
SELECT 'dim_student.student_no.unique' AS rule, 0::BIGINT AS violations
UNION ALL SELECT 'dim_course.course_code.unique', 0
UNION ALL SELECT 'dim_term.year_semester.unique', 0
UNION ALL SELECT 'dim_grade.grade.unique', 0
UNION ALL SELECT 'fact_enrollment.student_key_course_key_term_key.unique', 0
UNION ALL SELECT 'fact_course_pass.course_key_term_key.unique', 0
UNION ALL SELECT 'fact_student_term.student_key_term_key.unique', 0
UNION ALL SELECT 'fact_course_term.course_key_term_key.unique', 0
UNION ALL SELECT 'dim_student.student_no.length', count(*) FILTER (WHERE length(student_no) > 20) FROM S
UNION ALL SELECT 'dim_student.student_name.length', count(*) FILTER (WHERE length(student_name) > 100) FROM S
UNION ALL SELECT 'dim_student.status.length', count(*) FILTER (WHERE length(status) > 50) FROM S
UNION ALL SELECT 'dim_course.course_code.length', count(*) FILTER (WHERE length(course_code) > 20) FROM C
UNION ALL SELECT 'dim_course.course_name.length', count(*) FILTER (WHERE length(course_name) > 200) FROM C
UNION ALL SELECT 'dim_course.phase.length', count(*) FILTER (WHERE length(phase) > 50) FROM C
UNION ALL SELECT 'dim_term.semester.length', count(*) FILTER (WHERE length(semester) > 20) FROM T
UNION ALL SELECT 'dim_grade.grade.length', 0
UNION ALL SELECT 'fact_enrollment.student_key.foreign_key', 0
UNION ALL SELECT 'fact_enrollment.course_key.foreign_key', 0
UNION ALL SELECT 'fact_enrollment.term_key.foreign_key', 0
UNION ALL SELECT 'fact_enrollment.grade_key.foreign_key', 0
UNION ALL SELECT 'fact_course_pass.course_key.foreign_key', 0
UNION ALL SELECT 'fact_course_pass.term_key.foreign_key', 0
UNION ALL SELECT 'fact_student_term.student_key.foreign_key', 0
UNION ALL SELECT 'fact_student_term.term_key.foreign_key', 0
UNION ALL SELECT 'fact_course_term.course_key.foreign_key', 0
UNION ALL SELECT 'fact_course_term.term_key.foreign_key', 0
UNION ALL SELECT 'dim_student.student_no.not_null', count(*) FILTER (WHERE student_no IS NULL) FROM S
UNION ALL SELECT 'dim_student.student_name.not_null', count(*) FILTER (WHERE student_name IS NULL) FROM S
UNION ALL SELECT 'dim_course.course_code.not_null', count(*) FILTER (WHERE course_code IS NULL) FROM C
UNION ALL SELECT 'dim_course.course_name.not_null', count(*) FILTER (WHERE course_name IS NULL) FROM C
UNION ALL SELECT 'dim_course.credits.not_null', count(*) FILTER (WHERE credits IS NULL) FROM C
UNION ALL SELECT 'dim_course.phase.not_null', count(*) FILTER (WHERE phase IS NULL) FROM C
UNION ALL SELECT 'dim_term.year.not_null', count(*) FILTER (WHERE year IS NULL) FROM T
UNION ALL SELECT 'dim_term.semester.not_null', count(*) FILTER (WHERE semester IS NULL) FROM T
-- Keys, points and semester figures are computed and never null.
UNION ALL SELECT unnest(['dim_grade.grade', 'dim_grade.weight',
  'fact_enrollment.student_key', 'fact_enrollment.course_key', 'fact_enrollment.term_key', 'fact_enrollment.grade_key', 'fact_enrollment.points',
  'fact_course_pass.course_key', 'fact_course_pass.term_key', 'fact_course_term.course_key', 'fact_course_term.term_key',
  'fact_student_term.student_key', 'fact_student_term.term_key', 'fact_student_term.term_gpa', 'fact_student_term.credits_taken',
  'fact_student_term.credits_passed', 'fact_student_term.n_courses', 'fact_student_term.running_gpa']) || '.not_null', 0""")


def _students_ranked(column: str, descending: bool) -> str:
    direction = "DESC" if descending else "ASC"
    return _with(f"""
SELECT student_no, student_name, {column}, rank() OVER (ORDER BY {column} {direction}) AS rank
FROM S ORDER BY {column} {direction}, student_no""")


STUDENTS_BY_GPA_DESC_SQL = _students_ranked("gpa", True)
STUDENTS_BY_GPA_ASC_SQL = _students_ranked("gpa", False)
STUDENTS_BY_DEGREE_GPA_SQL = _students_ranked("degree_gpa", True)
STUDENTS_BY_PREP_GPA_SQL = _students_ranked("prep_gpa", True)
STUDENTS_BY_CREDITS_DESC_SQL = _students_ranked("credits_passed", True)
STUDENTS_BY_CREDITS_ASC_SQL = _students_ranked("credits_passed", False)

STATUS_DISTRIBUTION_SQL = _with(f"""
SELECT min(status) AS status, count(*) AS n_students FROM S GROUP BY {_loose('status')}""")

_ACTIVE = f"{_loose('status')} = 'normal/aktif'"

PHASE_GPA_CHANGE_SQL = _with(f"""
SELECT student_no, student_name, prep_gpa, degree_gpa, CAST(degree_gpa - prep_gpa AS DECIMAL(4,2)) AS gpa_change
FROM S WHERE {_ACTIVE} ORDER BY gpa_change DESC, student_no""")

COURSE_AVERAGE_GRADE_SQL = _with(f"""
SELECT course_code, course_name, {_ratio('sum(w100)', 'count(*) * 100', 6, 7)} AS avg_weight
FROM FE JOIN C USING (course_code) GROUP BY course_code, course_name
ORDER BY avg_weight DESC, course_code""")

COURSE_POPULARITY_SQL = _with("""
SELECT course_code, course_name, count(*) AS takers FROM FE JOIN C USING (course_code)
GROUP BY course_code, course_name ORDER BY takers DESC, course_code""")


def _grade_spread(name: str) -> str:
    return _with(f"""
SELECT min(C.course_name) AS course_name, FE.grade, count(*) AS n_students
FROM FE JOIN C USING (course_code)
WHERE {_loose('C.course_name')} = {_loose(repr(name))}
GROUP BY FE.grade, FE.w100 ORDER BY FE.w100 DESC""")


GRADE_SPREAD_DB_SYSTEMS_SQL = _grade_spread("Sistem Basis Data")
GRADE_SPREAD_DB_ADMIN_SQL = _grade_spread("Administrasi Basis Data")

_PCT5 = _ratio("passed * 100", "passed + failed", 5, 8)

COURSE_PASS_RATES_SQL = _with(f"""
SELECT course_name, year, semester, passed, failed, {_PCT5} AS pass_pct
FROM CT JOIN C USING (course_code) ORDER BY pass_pct DESC, course_name, year, semester, course_code""")


def _pass_trend(name: str) -> str:
    return _with(f"""
SELECT year, semester, {_PCT5} AS pass_pct FROM CT JOIN C USING (course_code)
WHERE {_loose('course_name')} = {_loose(repr(name))} ORDER BY year, semester, course_code""")


PASS_TREND_DB_ADMIN_SQL = _pass_trend("Administrasi Basis Data")
PASS_TREND_DB_SYSTEMS_SQL = _pass_trend("Sistem Basis Data")

STUDENT_GPA_TREND_SQL = _with("""
SELECT year, semester, term_gpa, running_gpa, gpa_change FROM FST WHERE student_no = '1000190001'
ORDER BY year, semester""")

SMALLEST_GPA_GAINS_SQL = _with("""
SELECT student_no, student_name, year, semester, gpa_change FROM FST JOIN S USING (student_no)
WHERE gpa_change > 0 ORDER BY gpa_change, student_no, year, semester LIMIT 10""")

COURSE_TERM_AVERAGE_SQL = _with(f"""
SELECT course_code, course_name, {_ratio(_AVG6_UNITS, '1000000', 2, 3)} AS avg_weight, year, semester
FROM CT JOIN C USING (course_code) ORDER BY avg_weight DESC, course_code, year, semester""")

TERM_AVERAGE_HEADER_GPA_SQL = _with(f"""
SELECT year, semester, {_ratio('sum(CAST(S.gpa * 100 AS BIGINT))', 'count(*) * 100', 6, 7)} AS avg_gpa
FROM FST JOIN S USING (student_no) GROUP BY year, semester ORDER BY year, semester""")


def _grade_history(name: str) -> str:
    return _with(f"""
SELECT course_name, n_a, n_ab, n_b, n_bc, n_c, n_d, n_e, year, semester
FROM CT JOIN C USING (course_code) WHERE {_loose('course_name')} = {_loose(repr(name))}
ORDER BY year DESC, semester DESC, course_code""")


GRADE_HISTORY_DB_ADMIN_SQL = _grade_history("Administrasi Basis Data")
GRADE_HISTORY_DB_SYSTEMS_SQL = _grade_history("Sistem Basis Data")

STUDENTS_ABOVE_AVERAGE_SQL = _with("""
SELECT student_no, student_name, gpa FROM S
WHERE CAST(gpa * 100 AS HUGEINT) * (SELECT count(*) FROM S) > (SELECT sum(CAST(gpa * 100 AS HUGEINT)) FROM S)""")

LARGEST_COURSES_SQL = _with("""
SELECT course_code, course_name, credits FROM C ORDER BY credits DESC, course_code LIMIT 10""")

STUDENTS_PER_PHASE_SQL = _with("""
SELECT C.phase, count(DISTINCT FE.student_no) AS n_students FROM FE JOIN C USING (course_code) GROUP BY C.phase""")

LOWEST_DEGREE_GPA_SQL = _with(f"""
SELECT student_no, student_name, degree_gpa FROM S WHERE {_ACTIVE} ORDER BY degree_gpa, student_no LIMIT 5""")

TERMS_BY_AVERAGE_GPA_SQL = _with(f"""
SELECT year, semester, {_ratio('sum(CAST(term_gpa * 100 AS BIGINT))', 'count(*) * 100', 6, 7)} AS avg_term_gpa
FROM FST GROUP BY year, semester ORDER BY avg_term_gpa DESC, year, semester""")

MOST_FAILURES_SQL = _with("""
SELECT course_name, year, semester, failed FROM CT JOIN C USING (course_code)
ORDER BY failed DESC, course_name, year, semester""")

TERM_CREDIT_LOAD_SQL = _with(f"""
SELECT year, semester, {_ratio('sum(credits_taken)', 'count(*)', 4, 14)} AS avg_credits
FROM FST JOIN S USING (student_no) WHERE {_ACTIVE} GROUP BY year, semester ORDER BY year, semester""")

COHORT_SIZES_SQL = _with("""
SELECT substring(student_no, 5, 2) AS cohort, count(DISTINCT student_no) AS n_students FROM S
GROUP BY cohort ORDER BY cohort""")

GRADE_VARIETY_SQL = _with(f"""
SELECT min(C.course_name) AS course_name, count(DISTINCT FE.grade) AS n_grades
FROM FE JOIN C USING (course_code) GROUP BY {_loose('C.course_name')}
ORDER BY n_grades DESC, course_name""")

GRADE_CORRECTIONS_SQL = _with("""
SELECT student_no, course_code, year, semester,
       arg_min(grade, (batch_id, doc_id, line_no)) AS enrolled_grade,
       arg_max(grade, (batch_id, doc_id, line_no)) AS latest_grade,
       arg_max(doc_id, (batch_id, doc_id, line_no)) AS latest_doc_id
FROM known GROUP BY student_no, course_code, year, semester
HAVING enrolled_grade <> latest_grade""")

PRINTED_GPA_CHECK_SQL = _with(f"""
SELECT student_no, printed_gpa, computed_gpa, CAST(printed_gpa - computed_gpa AS DECIMAL(4,2)) AS difference
FROM (
  SELECT l.student_no, l.gpa AS printed_gpa,
         CASE WHEN sum(r.credits) > 0
              THEN {_ratio('sum(r.credits * coalesce(s.w100, 0))', 'sum(r.credits) * 100', 2, 3)}
              ELSE 0::DECIMAL(3,2) END AS computed_gpa
  FROM (SELECT *, row_number() OVER (PARTITION BY student_no ORDER BY batch_id DESC, doc_id DESC) AS rn
        FROM heads) l
  JOIN rows_ r USING (batch_id, doc_id) LEFT JOIN scale s ON s.grade = r.grade
  WHERE l.rn = 1 GROUP BY l.student_no, l.gpa
) WHERE printed_gpa <> computed_gpa
ORDER BY abs(difference) DESC, student_no""")

REJECTS_BY_REASON_SQL = _with("""
SELECT batch_id, reject_reason, count(*) AS n_documents FROM validation
WHERE reject_reason IS NOT NULL GROUP BY batch_id, reject_reason""")

_LAST_TERMS = """(
  SELECT h.batch_id, h.doc_id, h.student_no, max(r.year * 10 + CASE r.semester WHEN 'Gasal' THEN 1 ELSE 2 END) AS last
  FROM heads h JOIN rows_ r USING (batch_id, doc_id) GROUP BY h.batch_id, h.doc_id, h.student_no)"""

LATE_PRINTOUTS_SQL = _with(f"""
SELECT d.batch_id, d.doc_id, d.student_no,
       d.last // 10 AS last_year, CASE d.last % 10 WHEN 1 THEN 'Gasal' ELSE 'Genap' END AS last_semester,
       max(e.last) // 10 AS stored_year, CASE max(e.last) % 10 WHEN 1 THEN 'Gasal' ELSE 'Genap' END AS stored_semester
FROM {_LAST_TERMS} d JOIN {_LAST_TERMS} e
  ON e.student_no = d.student_no AND (e.batch_id < d.batch_id OR e.batch_id = d.batch_id AND e.doc_id < d.doc_id)
GROUP BY d.batch_id, d.doc_id, d.student_no, d.last HAVING d.last < max(e.last)""")

RETAKE_OUTCOMES_SQL = _with(f"""
, tries AS (
  SELECT *, grade NOT IN ('D', 'E') AS ok,
         row_number() OVER (PARTITION BY student_no, course_code ORDER BY year, semester) AS nth FROM FE),
outcomes AS (
  SELECT student_no, course_code, max(nth) AS n, min(nth) FILTER (WHERE ok) AS needed
  FROM tries GROUP BY student_no, course_code HAVING NOT bool_or(ok AND nth = 1))
SELECT course_code, course_name, count(*) AS failed_first, count(*) FILTER (WHERE n > 1) AS retook,
       count(needed) AS recovered,
       CASE WHEN count(needed) > 0 THEN {_ratio('sum(needed)', 'count(needed)', 2, 6)} END AS avg_attempts
FROM outcomes JOIN C USING (course_code) GROUP BY course_code, course_name""")

COURSE_GRADE_LINKS_SQL = _with("""
, firsts AS (
  SELECT *, year * 10 + CASE semester WHEN 'Gasal' THEN 1 ELSE 2 END AS term FROM FE
  QUALIFY row_number() OVER (PARTITION BY student_no, course_code ORDER BY year, semester) = 1)
SELECT a.course_code AS earlier_course, b.course_code AS later_course, count(*) AS n_students,
       CASE WHEN min(a.w100) < max(a.w100) AND min(b.w100) < max(b.w100)
            THEN round(corr(a.w100, b.w100), 9) + 0 END AS correlation
FROM firsts a JOIN firsts b ON a.student_no = b.student_no AND a.term < b.term
GROUP BY a.course_code, b.course_code""")

STUDENT_HISTORY_SQL = _with("""
, states AS (
  SELECT student_no, batch_id, student_name, status, gpa, credits_attempted, credits_passed,
         coalesce(prep_gpa, 0)::DECIMAL(3,2) AS prep_gpa, coalesce(prep_credits, 0) AS prep_credits,
         coalesce(degree_gpa, 0)::DECIMAL(3,2) AS degree_gpa, coalesce(degree_credits, 0) AS degree_credits
  FROM heads QUALIFY row_number() OVER (PARTITION BY student_no, batch_id ORDER BY doc_id DESC) = 1),
attributed AS (
  SELECT *, row(student_name, status, gpa, credits_attempted, credits_passed, prep_gpa, prep_credits, degree_gpa, degree_credits) AS a
  FROM states),
starts AS (
  SELECT * FROM attributed
  QUALIFY row_number() OVER (PARTITION BY student_no ORDER BY batch_id) = 1
       OR a IS DISTINCT FROM lag(a) OVER (PARTITION BY student_no ORDER BY batch_id))
SELECT student_no, batch_id AS valid_from, lead(batch_id) OVER (PARTITION BY student_no ORDER BY batch_id) AS valid_to,
       student_name, status, gpa, credits_attempted, credits_passed, prep_gpa, prep_credits, degree_gpa, degree_credits
FROM starts""")

GRADE_CUBE_SQL = _with(f"""
, graded AS (
  SELECT FE.*, substr(student_no, 1, 4) AS program, substr(student_no, 5, 2) AS cohort, phase, year || '/' || semester AS term
  FROM FE JOIN C USING (course_code))
SELECT program, cohort, phase, term, count(*) AS n_enrollments, count(DISTINCT student_no) AS n_students,
       count(DISTINCT course_code) AS n_courses,
       {_ratio("count(*) FILTER (WHERE grade NOT IN ('D', 'E')) * 100", 'count(*)', 2, 5)} AS pass_pct,
       {_ratio('sum(w100)', 'count(*) * 100', 2, 3)} AS avg_weight
FROM graded GROUP BY CUBE (program, cohort, phase, term) HAVING count(*) > 0""")

COHORT_PROGRESS_SQL = _with(f"""
, numbered AS (SELECT *, year * 2 + (semester = 'Genap')::INTEGER AS t FROM FST),
spans AS (
  SELECT student_no, min(t) AS s, max(t) AS e, coalesce(any_value({_loose('status')}) = 'lulus', false) AS done
  FROM numbered LEFT JOIN S USING (student_no) GROUP BY student_no),
terms AS (SELECT unnest(range((SELECT min(s) FROM spans), (SELECT max(e) + 1 FROM spans))) AS t),
states AS (
  SELECT s, terms.t, e, done, n.student_no IS NOT NULL AS studying,
         (SELECT sum(credits_passed) FROM numbered x WHERE x.student_no = spans.student_no AND x.t <= terms.t) AS credits
  FROM spans JOIN terms ON terms.t >= s LEFT JOIN numbered n ON n.student_no = spans.student_no AND n.t = terms.t)
SELECT (s // 2)::INTEGER AS start_year, CASE s % 2 WHEN 0 THEN 'Gasal' ELSE 'Genap' END AS start_semester, (t - s + 1)::INTEGER AS term_no,
       count(*) AS n_started, count(*) FILTER (WHERE studying) AS n_studying,
       count(*) FILTER (WHERE NOT studying AND e > t) AS n_paused, count(*) FILTER (WHERE e < t AND done) AS n_graduated,
       count(*) FILTER (WHERE e < t AND NOT done) AS n_left,
       CASE WHEN bool_or(studying) THEN {_ratio('sum(credits) FILTER (WHERE studying)', 'greatest(count(*) FILTER (WHERE studying), 1)', 2, 9)} END AS avg_credits
FROM states GROUP BY s, t""")

SCAN_DOCUMENTS_SQL = """
SELECT path, batch_id, modified_at, length FROM transcript_files
WHERE starts_with(path, 'source/') AND position('/' IN substring(path, 8)) = 0
  AND lower(path) LIKE '%.pdf'"""

ORACLE_SQL = {
    "scan_documents": SCAN_DOCUMENTS_SQL,
    "validate_records": VALIDATE_RECORDS_SQL,
    "dim_student": DIM_STUDENT_SQL,
    "dim_course": DIM_COURSE_SQL,
    "dim_term": DIM_TERM_SQL,
    "resolve_keys": RESOLVE_KEYS_SQL,
    "grade_points": GRADE_POINTS_SQL,
    "unknown_grade_rows": UNKNOWN_GRADE_ROWS_SQL,
    "fact_enrollment": FACT_ENROLLMENT_SQL,
    "fact_course_pass": FACT_COURSE_PASS_SQL,
    "fact_course_pass_delivered": FACT_COURSE_PASS_DELIVERED_SQL,
    "course_term_stats": COURSE_TERM_STATS_SQL,
    "grade_histogram": GRADE_HISTOGRAM_SQL,
    "fact_course_term": FACT_COURSE_TERM_SQL,
    "term_gpa": TERM_GPA_SQL,
    "running_gpa": RUNNING_GPA_SQL,
    "gpa_change": GPA_CHANGE_SQL,
    "fact_student_term": FACT_STUDENT_TERM_SQL,
    "incremental_load": WAREHOUSE_TABLE_SIZES_SQL,
    "records_stream_load": WAREHOUSE_TABLE_SIZES_SQL,
    "audit_constraints": AUDIT_CONSTRAINTS_SQL,
    "students_by_gpa_desc": STUDENTS_BY_GPA_DESC_SQL,
    "students_by_gpa_asc": STUDENTS_BY_GPA_ASC_SQL,
    "students_by_degree_gpa": STUDENTS_BY_DEGREE_GPA_SQL,
    "students_by_prep_gpa": STUDENTS_BY_PREP_GPA_SQL,
    "students_by_credits_desc": STUDENTS_BY_CREDITS_DESC_SQL,
    "students_by_credits_asc": STUDENTS_BY_CREDITS_ASC_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "phase_gpa_change": PHASE_GPA_CHANGE_SQL,
    "course_average_grade": COURSE_AVERAGE_GRADE_SQL,
    "course_popularity": COURSE_POPULARITY_SQL,
    "grade_spread_db_systems": GRADE_SPREAD_DB_SYSTEMS_SQL,
    "grade_spread_db_admin": GRADE_SPREAD_DB_ADMIN_SQL,
    "course_pass_rates": COURSE_PASS_RATES_SQL,
    "pass_trend_db_admin": PASS_TREND_DB_ADMIN_SQL,
    "pass_trend_db_systems": PASS_TREND_DB_SYSTEMS_SQL,
    "student_gpa_trend": STUDENT_GPA_TREND_SQL,
    "smallest_gpa_gains": SMALLEST_GPA_GAINS_SQL,
    "course_term_average": COURSE_TERM_AVERAGE_SQL,
    "term_average_header_gpa": TERM_AVERAGE_HEADER_GPA_SQL,
    "grade_history_db_admin": GRADE_HISTORY_DB_ADMIN_SQL,
    "grade_history_db_systems": GRADE_HISTORY_DB_SYSTEMS_SQL,
    "students_above_average": STUDENTS_ABOVE_AVERAGE_SQL,
    "largest_courses": LARGEST_COURSES_SQL,
    "students_per_phase": STUDENTS_PER_PHASE_SQL,
    "lowest_degree_gpa": LOWEST_DEGREE_GPA_SQL,
    "terms_by_average_gpa": TERMS_BY_AVERAGE_GPA_SQL,
    "most_failures": MOST_FAILURES_SQL,
    "term_credit_load": TERM_CREDIT_LOAD_SQL,
    "cohort_sizes": COHORT_SIZES_SQL,
    "grade_variety": GRADE_VARIETY_SQL,
    "grade_corrections": GRADE_CORRECTIONS_SQL,
    "printed_gpa_check": PRINTED_GPA_CHECK_SQL,
    "rejects_by_reason": REJECTS_BY_REASON_SQL,
    "late_printouts": LATE_PRINTOUTS_SQL,
    "retake_outcomes": RETAKE_OUTCOMES_SQL,
    "course_grade_links": COURSE_GRADE_LINKS_SQL,
    "student_history": STUDENT_HISTORY_SQL,
    "grade_cube": GRADE_CUBE_SQL,
    "cohort_progress": COHORT_PROGRESS_SQL,
}
