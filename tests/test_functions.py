"""Exact rounding helpers against Python's exact fractions."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from ordermart.functions import ratio_pct, round_half_up, round_quotient


def _half_away(q: Fraction, places: int) -> float:
    scaled = q * 10 ** places
    units = (abs(scaled) * 2 + 1) // 2
    return float((1 if scaled >= 0 else -1) * units) / 10 ** places


def test_round_quotient_is_exact(spark):
    rng = random.Random(7)
    rows = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**9)) for _ in range(500)]
    # Lags of 17.999999 and 18.000001 seconds in hours: just below and above a tie.
    rows += [(5, 1000), (-5, 1000), (17_999_999, 3_600_000_000), (18_000_001, 3_600_000_000),
             (-17_999_999, 3_600_000_000), (0, 3), (1, 0)]
    df = spark.createDataFrame(rows, "n long, d long")
    for r in df.select("n", "d", round_quotient(F.col("n"), F.col("d"), 2).alias("r")).collect():
        if r["d"] == 0:
            assert r["r"] is None
        else:
            assert r["r"] == _half_away(Fraction(r["n"], r["d"]), 2)


def test_ratio_pct_and_rounding(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 10**7), rng.randint(1, 10**7)) for _ in range(500)] + [(1, 8), (1, 0)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select("a", "b", ratio_pct(F.col("a"), F.col("b")).alias("p")).collect()
    for r in got:
        if r["b"] == 0:
            assert r["p"] is None
        else:
            assert r["p"] == _half_away(Fraction(100 * r["a"], r["b"]), 2)
    one = spark.createDataFrame([(1.005,), (2.675,), (-1.005,)], "x double")
    assert [r[0] for r in one.select(round_half_up(F.col("x").cast("decimal(10,3)"), 2)).collect()] == [
        1.01, 2.68, -1.01]
