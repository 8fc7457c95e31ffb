"""Name and status matching that ignores case and accents.

Course names and statuses arrive in mixed case and with accents; reports
compare and group them under an accent- and case-insensitive collation,
and label a group with its smallest original spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOSE_COLLATION = "UNICODE_CI_AI"

ACTIVE_STATUS = "Normal/Aktif"


def loose(value: Column) -> Column:
    return F.collate(value, LOOSE_COLLATION)


def loosely_equals(value: Column, literal: str) -> Column:
    return loose(value) == F.lit(literal)
