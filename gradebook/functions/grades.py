"""The grade scale, term ordering and exact decimal rounding as column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The grade scale: letter and weight, best first.  Any other letter is an
# unknown grade.  Grade keys are the 1-based positions in this list.
GRADE_SCALE: tuple[tuple[str, str], ...] = (
    ("A", "4.00"),
    ("AB", "3.50"),
    ("B", "3.00"),
    ("BC", "2.50"),
    ("C", "2.00"),
    ("D", "1.00"),
    ("E", "0.00"),
)

# Grades that fail a course; every other grade, unknown ones included, passes.
FAILING_GRADES: tuple[str, ...] = ("D", "E")

# Semester names as printed, in calendar order within a year, with the
# abbreviations used in a course row's history token.
SEMESTERS: tuple[tuple[str, str], ...] = (("Gs", "Gasal"), ("Gn", "Genap"))

WEIGHT_TYPE = T.DecimalType(3, 2)


def _scale(scale: tuple[tuple[str, str], ...] | None) -> tuple[tuple[str, str], ...]:
    return tuple(scale) if scale is not None else GRADE_SCALE


def grade_weight(grade: Column, scale=None) -> Column:
    """Weight of a grade letter as decimal(3,2); null for an unknown grade.

    A literal map keeps the lookup inside whole-stage codegen: no join.
    """
    pairs = []
    for letter, weight in _scale(scale):
        pairs += [F.lit(letter), F.lit(Decimal(weight)).cast(WEIGHT_TYPE)]
    return F.element_at(F.create_map(*pairs), grade)


def grade_weight_hundredths(grade: Column, scale=None) -> Column:
    """Weight times 100 as an exact integer; null for an unknown grade."""
    pairs = []
    for letter, weight in _scale(scale):
        pairs += [F.lit(letter), F.lit(int(Decimal(weight) * 100))]
    return F.element_at(F.create_map(*pairs), grade)


def grade_key(grade: Column, scale=None) -> Column:
    """Surrogate key of a grade: its 1-based position on the scale."""
    pairs = []
    for i, (letter, _) in enumerate(_scale(scale), start=1):
        pairs += [F.lit(letter), F.lit(i)]
    return F.element_at(F.create_map(*pairs), grade)


def is_known_grade(grade: Column, scale=None) -> Column:
    return grade.isin([g for g, _ in _scale(scale)])


def passes(grade: Column) -> Column:
    """True unless the grade is a failing one; unknown grades pass."""
    return ~grade.isin(list(FAILING_GRADES))


def semester_name(code: Column) -> Column:
    out = None
    for abbrev, name in SEMESTERS:
        out = (F.when(code == abbrev, F.lit(name)) if out is None
               else out.when(code == abbrev, F.lit(name)))
    return out


def semester_rank(semester: Column) -> Column:
    """1 for the first semester of a year, 2 for the second; null otherwise."""
    out = None
    for i, (_, name) in enumerate(SEMESTERS, start=1):
        out = (F.when(semester == name, F.lit(i)) if out is None
               else out.when(semester == name, F.lit(i)))
    return out


def term_key(year: Column, semester: Column) -> Column:
    """Surrogate key of a term: year * 10 + semester rank, ordered like terms."""
    return (year * 10 + semester_rank(semester)).cast("int")


def rounded_ratio(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places.

    Both inputs are exact integers and the denominator is positive.  The
    quotient is formed in integer arithmetic, (2|n|·10^s + d) div 2d, so no
    intermediate rounding can move a value across a rounding tie.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    doubled = (F.abs(n) * F.lit(2 * 10 ** scale).cast("decimal(38,0)") + d).cast("decimal(38,0)")
    units = F.call_function("div", doubled, (d * 2).cast("decimal(38,0)"))
    signed = F.when(n < 0, -units).otherwise(units).cast("decimal(38,0)")
    step = F.lit(Decimal(1).scaleb(-scale)).cast(T.DecimalType(scale + 1, scale))
    return (signed * step).cast(T.DecimalType(precision, scale))


def hundredths(value: Column) -> Column:
    """A decimal with two places as an exact integer count of hundredths."""
    return (value * 100).cast("long")
