"""Exact summation of doubles, encoded as the integer digits of a fixed-point number.

The cheapest way to compute a window sum is to subtract two running totals. With doubles, one huge
value would cause precision loss in all later differences. Sums of integer digits stay exact at any
magnitude and do not depend on the order in which tasks add them.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, floor, log2

_LONG_BITS = 63
_MANTISSA_BITS = sys.float_info.mant_dig
# Base-2 exponents that the bits of a double can represent.
_EXPONENT_RANGE = range(sys.float_info.min_exp - _MANTISSA_BITS, sys.float_info.max_exp)


@dataclass(frozen=True)
class FixedPoint:
    """A fixed-point format of ``width``-bit digits with ascending base-2 exponents ``powers``."""

    width: int
    powers: tuple[int, ...]

    @classmethod
    def covering(cls, df: DataFrame, column: str) -> "FixedPoint":
        """Choose a format that represents a column of finite values and sums without overflow."""
        magnitudes = collect_set(floor(log2(F.abs(column))))
        n_rows, exponents = df.agg(count("*"), magnitudes).first()
        width = min(_LONG_BITS - 1 - n_rows.bit_length(), _MANTISSA_BITS)
        # The rounded logarithm may be off by one, so cover an extra bit at each end.
        used_bits = {
            bit for exp in exponents for bit in range(exp - _MANTISSA_BITS, exp + 2)
        }
        powers: list[int] = []
        for bit in sorted(used_bits.intersection(_EXPONENT_RANGE)):
            if not powers or bit >= powers[-1] + width:
                powers.append(bit)
        return cls(width, tuple(powers or [0]))

    def digits(self, value: Column) -> list[Column]:
        """Split a value into signed integer digits."""

        def low_bits(power: int) -> Column:
            return value % math.ldexp(1, power) if power in _EXPONENT_RANGE else value

        return [
            (low_bits(p + self.width) / math.ldexp(1, p)).cast("long")
            for p in self.powers
        ]

    def mean(self, totals: Sequence[Column], n: Column) -> Column:
        """Compute the mean of ``n`` values from their per-digit ``totals``."""
        # Scale the sum down until after the division to avoid overflow near the largest double.
        shift = max(self.powers[-1] + _LONG_BITS - _EXPONENT_RANGE[-1], 0)
        terms = [
            total * math.ldexp(1, p - shift) for total, p in zip(totals, self.powers)
        ]
        return sum(reversed(terms)) / n * math.ldexp(1, shift)
