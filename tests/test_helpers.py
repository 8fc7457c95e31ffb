"""Exact rounding, computed keys and distributed ranks against brute force."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from gradebook.functions.grades import rounded_ratio
from gradebook.functions.keys import natural_key_id
from gradebook.operators.ranking import value_ranks
from gradebook.operators.warehouse import prepare_load
from gradebook.plans.quality import late_printouts


def test_rounded_ratio_matches_decimal_rounding(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10 ** 6, 10 ** 6), rng.randint(1, 5000)) for _ in range(3000)]
    pairs += [(29, 8), (-29, 8), (1, 8), (5, 1000), (-5, 1000), (0, 3)]  # exact ties and zero
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.q for r in df.select("n", "d", rounded_ratio(F.col("n"), F.col("d"), 2, 12).alias("q"))
           .collect()}
    for n, d in pairs:
        want = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[(n, d)] == want, (n, d)


def test_computed_keys_are_distinct_and_stable(spark):
    codes = [f"QA{i:06d}" for i in range(2000)] + [f"{i:010d}" for i in range(2000)] + [
        "0001", "001", "1", "qa123456", "Ölçü", "", "A" * 40]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    keys = [r.k for r in df.select(natural_key_id(F.col("c")).alias("k")).collect()]
    assert len(set(keys)) == len(codes)
    again = [r.k for r in df.select(natural_key_id(F.col("c")).alias("k")).collect()]
    assert keys == again


def test_value_ranks_match_competition_ranks(spark):
    rng = random.Random(3)
    values = [rng.randrange(40) for _ in range(5000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(16)
    for descending in (True, False):
        got = {r.v: r.rank for r in value_ranks(df, "v", descending).collect()}
        for v in set(values):
            better = sum(1 for x in values if (x > v if descending else x < v))
            assert got[v] == better + 1


def test_late_printouts_compare_with_documents_that_arrived_before(spark):
    def header(batch, doc, student="1000190001"):
        return doc, batch, student, "Made up", "Lulus", 3, 20, 20

    headers = spark.createDataFrame(
        [header(1, "b"), header(1, "c"), header(2, "a"), header(3, "a2"), header(3, "z"), header(3, "o", "1000190002")],
        "doc_id string, batch_id long, student_no string, student_name string, status string, gpa int, "
        "credits_attempted int, credits_passed int").selectExpr(
        "*", "cast(null as decimal(3,2)) prep_gpa", "cast(null as int) prep_credits",
        "cast(null as decimal(3,2)) degree_gpa", "cast(null as int) degree_credits").withColumn("gpa", F.col("gpa").cast("decimal(3,2)"))
    terms = [(1, "b", 2020, "Genap"), (1, "c", 2020, "Gasal"), (2, "a", 2021, "Gasal"), (3, "a2", 2021, "Gasal"),
             (3, "z", 2019, "Genap"), (3, "o", 2018, "Gasal")]
    courses = spark.createDataFrame(
        [(doc, batch, 0, "1000190001", "AB12345", "Made up", 3, year, semester, "T", "Sarjana") for batch, doc, year, semester in terms],
        "doc_id string, batch_id long, line_no int, student_no string, course_code string, course_name string, credits int, "
        "year int, semester string, grade string, phase string")
    found = {tuple(r) for r in late_printouts(prepare_load(headers, courses)).collect()}
    assert found == {(1, "c", "1000190001", 2020, "Gasal", 2020, "Genap"), (3, "z", "1000190001", 2019, "Genap", 2021, "Gasal")}
