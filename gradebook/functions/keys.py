"""Surrogate keys that are pure functions of the natural key.

A key computed from the natural key alone is stable across runs, batches
and rebuilds, and facts can carry it without a join against the dimension.
Codes of up to 11 characters from 0-9 and A-Z (student numbers, course
codes) are packed injectively as base-36 numbers behind a leading 1, so
they never collide.  Any other value takes a 64-bit hash in the negative
range, disjoint from the packed range; the audit job reports a collision
there as a uniqueness violation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PACKABLE = r"^[0-9A-Z]{1,11}\z"


def natural_key_id(value: Column) -> Column:
    packed = F.conv(F.concat(F.lit("1"), value), 36, 10).cast("bigint")
    hashed = F.lit(-1) - F.xxhash64(value).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return F.when(value.rlike(_PACKABLE), packed).otherwise(hashed)
