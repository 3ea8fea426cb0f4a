"""Exact money arithmetic: units, rounding and ratios against the decimal reference."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.functions.money import exact, mean2, ratio2, round2, total2, units

EDGES = [0.0, -0.0, 1.00005, 2.00005, -1.00005, 0.00005, 1.005, 2.675, 0.125, -0.125,
         12345678.12345, 99999999999999.9999, 1e15, -1e15, 1e-7, 5e-5, 4.99999e-5,
         float("nan"), float("inf"), float("-inf"), 123.45, 9.999949999, 0.1 + 0.2]


def _units_both(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(units("x").alias("fast"),
                     (exact("x") * 10000).cast("bigint").alias("slow")).collect()
    return [(r.fast, r.slow) for r in rows]


def test_units_equal_decimal_cast_on_edges(spark):
    for fast, slow in _units_both(spark, EDGES + [None]):
        assert fast == slow


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(
    st.floats(allow_nan=True, allow_infinity=True),
    st.floats(min_value=-1e6, max_value=1e6),
    st.integers(min_value=-10**9, max_value=10**9).map(lambda i: i / 10**5),
    st.integers(min_value=-10**7, max_value=10**7).map(lambda i: i / 100 + 0.00005),
), min_size=1, max_size=200))
def test_units_equal_decimal_cast(spark, values):
    for fast, slow in _units_both(spark, values):
        assert fast == slow


def test_round2_is_half_up_on_decimal_form(spark):
    df = spark.createDataFrame([(v,) for v in (1.005, 2.675, -1.005, 0.125, 100.33333)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [1.01, 2.68, -1.01, 0.13, 100.33]


def test_ratio2_rounds_exact_values(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (-1, 8), (1, 0), (None, 2), (5, 1)], "n long, d long")
    got = [r[0] for r in df.select(ratio2("n", "d", 100)).collect()]
    assert got == [33.33, 66.67, -12.5, None, None, 500.0]


def test_total_and_mean_from_units(spark):
    values = [10.005, 20.0, 0.01, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = df.agg(F.sum(units("x")).alias("s"), F.count(units("x")).alias("c")).select(
        total2("s").alias("t"), mean2("s", "c").alias("m")).first()
    exact_sum = Decimal("10.005") + Decimal("20.0") + Decimal("0.01")
    assert row.t == float(exact_sum.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert row.m == float((exact_sum / 3).quantize(Decimal("0.01"), ROUND_HALF_UP))
