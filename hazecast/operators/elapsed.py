"""Trailing counts and means over whole days of elapsed time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, struct

from hazecast.functions.dates import period_start, second_of_day
from hazecast.operators.exact_sums import FixedPoint
from hazecast.operators.readings import latest_deliveries
from hazecast.operators.skew import find_hot_keys
from hazecast.schema import SERIES_KEYS

_SECONDS_PER_DAY = 86_400
_SLOTS_PER_PARTITION = 24


def time_based_rolling_means(measured: DataFrame, days: Sequence[int]) -> DataFrame:
    """For each reading, ``n_<D>d`` and ``mean_<D>d`` over the D days that end with it.

    A range frame would be summed anew for every row, which is quadratic on a dense series. Here a
    window is the difference of two running totals, so one sort serves all windows. The totals are
    exact integers, so a value outside a window leaves no trace in its mean. Values must be finite.
    """
    hot = find_hot_keys(measured, SERIES_KEYS)
    fixed = FixedPoint.covering(measured, "valeur")
    digits = {f"digit{n}": digit for n, digit in enumerate(fixed.digits(col("valeur")))}
    amounts = ["n", *digits]

    def points(readings: DataFrame) -> DataFrame:
        latest = latest_deliveries(readings).selectExpr(
            *SERIES_KEYS, "date_start", "valeur", "1L AS n"
        )
        return latest.withColumns(digits)

    ordinary = points(measured.filter(~hot.matches).repartition(*SERIES_KEYS))
    totals = ordinary.withColumns(
        _rolling_sum_columns(amounts, days, SERIES_KEYS, "date_start")
    )
    if hot:
        width = ceil(_SECONDS_PER_DAY / (hot.pieces * _SLOTS_PER_PARTITION))
        dense = points(measured.filter(hot.matches))
        whole = _add_rolling_sums_by_slot(dense, amounts, days, width)
        totals = totals.unionByName(whole.select(*totals.columns))

    results = []
    for d in days:
        n, sums = col(f"n_{d}d"), [col(f"{digit}_{d}d") for digit in digits]
        results += [n, fixed.mean(sums, n).alias(f"mean_{d}d")]
    return totals.select(*SERIES_KEYS, "date_start", "valeur", *results)


def _rolling_sum_columns(
    amounts: Sequence[str], days: Sequence[int], keys: Sequence[str], moment: str
) -> dict[str, Column]:
    """``<amount>_<D>d``: the total of each integer amount over the D days that end with a row."""
    in_order = f"PARTITION BY {', '.join(keys)} ORDER BY {moment}"
    until = f"{in_order} RANGE BETWEEN UNBOUNDED PRECEDING AND"
    return {
        f"{amount}_{d}d": expr(
            f"sum({amount}) OVER ({until} CURRENT ROW)"
            f" - coalesce(sum({amount}) OVER ({until} INTERVAL {d} DAYS PRECEDING), 0)"
        )
        for d in days
        for amount in amounts
    }


def _add_rolling_sums_by_slot(
    points: DataFrame, amounts: Sequence[str], days: Sequence[int], width: Column
) -> DataFrame:
    """Add the trailing totals to hot series, cut by time of day into slots of ``width`` seconds.

    Since windows span whole days, both ends of a window fall into the reading's own slot. What the
    other slots add comes from a small table of totals per day and slot, so no reading is copied.
    """
    midnight = period_start("date_start", "day").cast("timestamp_ntz")
    points = points.withColumn("slot", floor(second_of_day("date_start") / width))
    points = points.withColumn("cell", midnight + expr("slot * INTERVAL 1 SECOND"))
    slot = [*SERIES_KEYS, "slot"]
    cell = [*SERIES_KEYS, "slot", "cell"]

    cells = points.groupBy(*cell).agg(
        *(F.sum(amount).alias(amount) for amount in amounts)
    )
    every, own = (
        _rolling_sum_columns(amounts, days, keys, "cell")
        for keys in (SERIES_KEYS, slot)
    )
    others = struct(*((every[name] - own[name]).alias(name) for name in every))
    return (
        points.withColumns(_rolling_sum_columns(amounts, days, slot, "date_start"))
        .join(cells.select(*cell, others.alias("others")), cell)
        .withColumns({name: col(name) + col("others")[name] for name in every})
    )
