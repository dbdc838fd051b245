"""SQL expressions for lags, differences and rolling statistics over a series' latest values.

Training gets those values from window functions and forecasting gets them from summaries; both
then apply these formulas. Spark would recompute a sliding frame for every row and window size,
whereas plain arithmetic with partial sums shared across sizes takes about half as long. SQL strings
are used because they build a plan with hundreds of columns far faster than Column objects do.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from hazecast.operators.grid import FeatureGrid


def derive_features(
    df: DataFrame,
    keep_cols: Sequence[str],
    value_cols: Sequence[str],
    grid: FeatureGrid,
    lag_expr: Callable[[str, int], str],
    n_seen: str,
) -> DataFrame:
    """Select ``keep_cols`` followed by the features derived from ``value_cols``.

    ``lag_expr(column, k)`` returns SQL for the value k rows before the latest (null if there is
    none), and ``n_seen`` is SQL for the running row count. ``df`` must already contain the
    exponentially weighted means.
    """
    sizes = sorted(grid.windows)
    partials = {
        f"_n{size}": f"double(greatest(1, least({n_seen}, {size})))" for size in sizes
    }
    statistics = {}
    for column in value_cols:
        lag = partial(lag_expr, column)
        partials |= {f"{column}_lag{k}": lag(k - grid.delay) for k in grid.lags}
        partials |= {f"{column}_diff{k}": f"{lag(0)} - {lag(k)}" for k in grid.diffs}
        partials |= {
            f"{column}_ewm{span}": f"{column}_ewm{span}" for span in grid.spans
        }
        partials[f"_{column}_newest"] = lag(0)
        for start, size in zip([0, *sizes], sizes):
            partials |= _band_aggregate_exprs(
                column, size, lag(0), [lag(k) for k in range(start, size)]
            )
            statistics |= _window_stat_exprs(
                column, [band for band in sizes if band <= size]
            )

    partials_df = df.selectExpr(
        *keep_cols, *(f"{sql} AS {name}" for name, sql in partials.items())
    )
    features = (
        f"{statistics.get(name, name)} AS {name}" for name in grid.names(*value_cols)
    )
    return partials_df.selectExpr(*keep_cols, *features)


def _band_aggregate_exprs(
    column: str, size: int, latest: str, lag_exprs: list[str]
) -> dict[str, str]:
    """Build partial aggregates for a band: the rows in window ``size`` but in no smaller window.

    Sums are taken over differences from the latest value, which is in every window. This avoids
    catastrophic cancellation in the standard deviation and makes it exactly 0 for equal values.
    """
    deltas = [f"coalesce({expr} - {latest}, 0D)" for expr in lag_exprs]
    return {
        f"_{column}_total{size}": " + ".join(deltas),
        f"_{column}_squares{size}": " + ".join(map(_square_expr, deltas)),
        f"_{column}_high{size}": f"greatest({latest}, {', '.join(lag_exprs)})",
        f"_{column}_low{size}": f"least({latest}, {', '.join(lag_exprs)})",
    }


def _square_expr(sql: str) -> str:
    """Square by multiplication, which is bit-identical to Spark's ``pow`` and much faster."""
    return f"(({sql}) * ({sql}))"


def _window_stat_exprs(column: str, bands: list[int]) -> dict[str, str]:
    """Build a window's rolling statistics by combining the partial aggregates of its ``bands``."""

    def combine_bands(aggregate: str, separator: str) -> str:
        return separator.join(f"_{column}_{aggregate}{band}" for band in bands)

    size = bands[-1]
    n, latest = f"_n{size}", f"_{column}_newest"
    total = combine_bands("total", " + ")
    squares = combine_bands("squares", " + ")
    return {
        f"{column}_rolling{size}": f"{latest} + ({total}) / {n}",
        f"{column}_std{size}": f"sqrt(try_divide({squares} - {_square_expr(total)} / {n}, {n} - 1D))",
        f"{column}_max{size}": f"greatest({latest}, {combine_bands('high', ', ')})",
        f"{column}_min{size}": f"least({latest}, {combine_bands('low', ', ')})",
    }
