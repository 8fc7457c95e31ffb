"""Helpers to compare a Spark result with a DuckDB result or with expected rows."""

from __future__ import annotations

from decimal import Decimal

import duckdb


def normalise(value):
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for table in ("student_records", "course_records", "transcript_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return [tuple(normalise(v) for v in r) for r in con.sql(sql).fetchall()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_bag(left: list[tuple], right: list[tuple]) -> bool:
    return sorted(left, key=sort_key) == sorted(right, key=sort_key)
