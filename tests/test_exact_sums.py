"""Test the fixed-point representation against exact rational arithmetic."""

import math
import sys
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hazecast.operators.exact_sums import FixedPoint

SAMPLES = {
    "ordinary": [12.3, -999.0, 0.001, 0.0, 41.7],
    "cancelling": [9.99e37, 5e6, -9.99e37, 0.1],
    "beside powers of two": [
        math.nextafter(2.0**p, target) for p in (-29, 3, 70) for target in (0, 2**99)
    ],
    "extreme": [sys.float_info.max, sys.float_info.max, 5e-324, -1e-300],
    "zeros": [0.0, -0.0],
}


@pytest.mark.parametrize("values", SAMPLES.values(), ids=SAMPLES)
def test_fixed_point_digits_are_lossless_and_mean_is_accurate(spark, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    fixed_point = FixedPoint.covering(df, "value")
    digit_cols = fixed_point.digits(col("value"))
    for value, *digits in df.select("value", *digit_cols).collect():
        assert (
            sum(
                digit * Fraction(2) ** p for digit, p in zip(digits, fixed_point.powers)
            )
            == value
        )
    (mean,) = df.agg(
        fixed_point.mean([F.sum(digit) for digit in digit_cols], count("*"))
    ).first()
    assert mean == pytest.approx(
        float(sum(map(Fraction, values)) / len(values)), rel=1e-15
    )


def test_skips_unused_digits_between_magnitudes(spark):
    df = spark.createDataFrame(pa.table({"value": [1e300, 1.5]}))
    assert len(FixedPoint.covering(df, "value").powers) == 4
    assert FixedPoint.covering(df.limit(0), "value").powers == (0,)
