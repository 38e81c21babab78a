"""Exact half-away-from-zero rounding against Python's Decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revcycle.functions.rounding import pct, round_exact, round_ratio


def _expected(n: int, d: int, k: int) -> float | None:
    if d == 0:
        return None
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP)
    # Decimal division has 28 digits; integer arithmetic settles exact halves.
    twice = Decimal(2 * abs(n) * 10**k + abs(d)) // Decimal(2 * abs(d))
    exact = (twice if (n < 0) == (d < 0) else -twice) / Decimal(10**k)
    assert abs(exact - q) <= Decimal(1).scaleb(-k)
    return float(exact)


def test_halves_round_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 8), (-1, 8), (2, 3), (5, 0)],
                               "n long, d long")
    out = df.select(round_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()
    assert [r.r for r in out] == [1.01, -1.01, 0.13, -0.13, 0.67, None]


def test_decimal_sum_rounding(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-0.125,)], "x double")
    out = df.select(round_exact(F.col("x").cast("decimal(18,3)"), 2).alias("r")).collect()
    assert [r.r for r in out] == [1.01, 2.68, -0.13]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)),
                min_size=1, max_size=20), st.sampled_from([0, 1, 2, 4]))
def test_ratio_matches_decimal(spark, pairs, k):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(round_ratio(F.col("n"), F.col("d"), k).alias("r")).collect()]
    assert got == [_expected(n, d, k) for n, d in pairs]


def test_pct_scales(spark):
    df = spark.createDataFrame([(1, 3)], "a long, b long")
    assert df.select(pct(F.col("a"), F.col("b"), 4).alias("p")).first().p == 33.3333
