"""Column rules: tolerance, number text, year built, deductible split."""

import decimal
import math

import pytest
from pyspark.sql import functions as F

from exposure_engine.functions.render import double_text
from exposure_engine.functions.terms import split_deductible, year_built
from exposure_engine.functions.tolerance import STRICT_TOLERANCE, Tolerance, numbers_match

D = decimal.Decimal


@pytest.mark.parametrize("a,b,tol,expected", [
    (None, None, Tolerance(), True),
    (1.0, None, Tolerance(), False),
    (0.5, 0.50004, Tolerance(), True),        # both below 1: relative test
    (0.5, 0.51, Tolerance(), False),
    (1000.0, 1099.0, Tolerance(), True),      # rounded difference within 100
    (1000.0, 1100.01, Tolerance(), False),
    (0.0, 0.0, Tolerance(), True),
    (1000.0, 1001.0, STRICT_TOLERANCE, True),
    (1000.0, 1002.0, STRICT_TOLERANCE, False),
    (5.0, 5.0004, Tolerance(decimal_places=None), True),
    (float("nan"), float("nan"), Tolerance(), False),
])
def test_numbers_match(spark, a, b, tol, expected):
    df = spark.createDataFrame([(a, b)], "a double, b double")
    assert df.select(numbers_match(F.col("a"), F.col("b"), tol)).first()[0] is expected


def test_double_text_matches_shortest_repr(spark):
    values = [38107320.123, 0.0001, 1e-05, 2625093.0, 12345678.0, -0.00012345, 1.5e-07, 123.456, 0.0, 1e7,
              3e-4, 9.999999999999999e15, 1e16, 1e20, -2.5e-10]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(double_text(F.col("v"))).collect()]
    assert got == [repr(v) for v in values]


def test_year_built(spark):
    rows = [("0",), ("1750",), ("1800",), ("1800  ",), ("1801",), ("2020 ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "y string").select(year_built("y")).collect()]
    assert got == ["12/31/9999", "12/31/9999", "12/31/9999", "12/31/9999", "12/31/1801", "12/31/2020 ", None]


def test_split_deductible(spark):
    rows = [(D("0"), D("0"), D("0"), D("0"), D("500")), (D("1"), D("0"), D("2"), D("0"), D("500")),
            (None, D("0"), D("0"), D("0"), D("500"))]
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2), c decimal(18,2), d decimal(18,2), s decimal(18,2)")
    covs, site = split_deductible(["a", "b", "c", "d"], "s")
    got = [tuple(r) for r in df.select(*covs, site).collect()]
    assert got == [(0, 0, 0, 0, D("500")), (D("1"), 0, D("2"), 0, 0), (None, 0, 0, 0, 0)]
    assert not math.isnan(0.0)
