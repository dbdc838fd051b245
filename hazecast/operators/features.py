"""Per-row lags, differences, rolling statistics and exponentially weighted means (EWMs).

All features use windows with the same partitioning and ordering, so they share one shuffle and
one sort. Each additional sort would make a task buffer another copy of its rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from hazecast.functions.dates import with_calendar_features
from hazecast.operators.formulas import derive_features
from hazecast.operators.grid import TRAINING_GRID, FeatureGrid, ewm_decay_factor
from hazecast.operators.ordering import ascending
from hazecast.operators.reshape import as_array
from hazecast.operators.series import (
    BLOCK,
    build_blocks_from_numbered,
    drop_overlap_rows,
    build_series_blocks,
)
from hazecast.operators.splits import Split, is_usable
from hazecast.schema import OBSERVATION_COLUMNS, POLLUTANTS, ROW_ORDER

MATRIX_COLUMNS = (*OBSERVATION_COLUMNS, "jour_annee")

# Weights within one segment of rows differ by at most this factor.
_MIN_SEGMENT_WEIGHT = 1e-200
# Equivalent to ordering by ``seq``, but Spark cannot infer that and would re-sort the wider rows.
_SEGMENT_ORDER = "_stretch, seq"


def required_lookback_rows(grid: FeatureGrid) -> int:
    """Return the number of preceding rows that can affect a row's features."""
    return max([*grid.distances, *map(_ewm_lookback_rows, grid.spans)]) + grid.delay


def add_features(
    blocks: DataFrame,
    keys: Sequence[str],
    grid: FeatureGrid,
    value_cols: Sequence[str] = POLLUTANTS,
) -> DataFrame:
    """Add features for ``value_cols``, which must have no missing values, to series blocks.

    The blocks must overlap by ``required_lookback_rows(grid)`` rows.
    """
    block_keys = (*keys, BLOCK)
    window = f"PARTITION BY {', '.join(block_keys)} ORDER BY {_SEGMENT_ORDER if grid.spans else 'seq'}"

    def lag_expr(sql: str, lag: int = 0) -> str:
        offset = lag + grid.delay
        return f"lag({sql}, {offset}) OVER ({window})" if offset else sql

    value_struct = f"struct({', '.join(value_cols)})"
    lagged = _with_exponential_means(
        blocks, block_keys, grid.spans, value_cols
    ).selectExpr(
        *blocks.columns,
        *(f"{lag_expr(value_struct, k)} AS _back{k}" for k in grid.distances),
        *(
            f"{lag_expr(f'_{v}_mean{span}')} AS {v}_ewm{span}"
            for v in value_cols
            for span in grid.spans
        ),
    )
    n_seen = f"seq - {grid.delay}"
    return derive_features(
        lagged, blocks.columns, value_cols, grid, "_back{1}.{0}".format, n_seen
    )


def _ewm_lookback_rows(span: int) -> int:
    """Return the number of rows after which an EWM weight underflows to 0 as a double."""
    return math.ceil(math.log(math.ulp(0.0), ewm_decay_factor(span)))


def _with_exponential_means(
    blocks: DataFrame,
    block_keys: Sequence[str],
    spans: Sequence[int],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``_<column>_mean<span>`` and the segment index ``_stretch``, in constant time per row.

    With decay r, the weighted sum at a row is a running sum of x * r^k divided by that row's r^k,
    where k is the number of remaining rows. This factor would underflow on a long series, so k
    resets in each segment. The last row of a segment combines the final sums of all earlier
    segments that still have nonzero weight, and carries the result into the next segment.
    """
    if not spans:
        return blocks
    # Use the shortest span's segment size for all spans so that they share one sort.
    segment_size = math.floor(
        math.log(_MIN_SEGMENT_WEIGHT, ewm_decay_factor(min(spans)))
    )
    partition = ", ".join(block_keys)
    block_window = f"PARTITION BY {partition} ORDER BY {_SEGMENT_ORDER}"
    segment_window = (
        f"PARTITION BY {partition}, _stretch ORDER BY seq ROWS UNBOUNDED PRECEDING"
    )
    factors, sums, carry_sums, means = [], [], [], []
    sum_cols = []
    n_segments = {span: _ewm_lookback_rows(span) // segment_size + 1 for span in spans}
    for span in spans:
        r = f"{ewm_decay_factor(span)!r}D"
        factor = f"_factor{span}"
        weight = f"_weight{span}"
        factors.append(f"pow({r}, pmod(-seq, {segment_size})) AS {factor}")
        factors.append(f"(1 - pow({r}, seq)) / (1 - {r}) AS {weight}")
        decays = [
            f"{ewm_decay_factor(span) ** (segment_size * i)!r}D"
            for i in range(n_segments[span] + 1)
        ]
        for column in value_cols:
            sum_col = f"_{column}_sum{span}"
            sum_cols.append(sum_col)
            sums.append(
                f"sum({column} * {factor}) OVER ({segment_window}) / {factor} AS {sum_col}"
            )
            terms = (
                f"nvl(_end{i}.{sum_col}, 0D) * {decays[i]}"
                for i in range(n_segments[span])
            )
            carry_sums.append(f"{' + '.join(terms)} AS {sum_col}")
            total = (
                f"{sum_col} + nvl(_carried.{sum_col}, 0D) * ({decays[1]} / {factor})"
            )
            means.append(f"({total}) / {weight} AS _{column}_mean{span}")

    at_segment_end = f"if(seq % {segment_size} = 0, struct({{}}), NULL)".format
    lagged_sums = (
        f"lag(_end0, {segment_size * i}) OVER ({block_window}) AS _end{i}"
        for i in range(1, max(n_segments.values()))
    )
    preceding = f"{block_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry = f"last({at_segment_end(', '.join(carry_sums))}, true) OVER ({preceding}) AS _carried"
    return (
        blocks.selectExpr("*", f"(seq - 1) div {segment_size} AS _stretch")
        # Sort while the rows are narrow; Spark would otherwise add every factor and term first.
        .sortWithinPartitions(*block_keys, "_stretch", "seq")
        .selectExpr("*", *factors)
        .selectExpr("*", *sums)
        .selectExpr("*", f"{at_segment_end(', '.join(sum_cols))} AS _end0")
        .selectExpr("*", *lagged_sums)
        .selectExpr("*", carry)
        .selectExpr(*blocks.columns, "_stretch", *means)
    )


def build_site_blocks(
    observations: DataFrame, grid: FeatureGrid, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Split each site's observations into blocks that include the lookback ``grid`` requires."""
    columns = [*ROW_ORDER, *extra_cols]
    df = observations.select(*columns)
    return build_series_blocks(
        df, ["site_code"], ascending(columns), required_lookback_rows(grid)
    )


def build_site_features(
    observations: DataFrame,
    grid: FeatureGrid = TRAINING_GRID,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return observations that have a site code, with ``seq``, features and ``extra_cols``."""
    return drop_overlap_rows(
        add_features(
            build_site_blocks(observations, grid, extra_cols), ["site_code"], grid
        )
    )


def build_feature_matrix(
    observations: DataFrame, grid: FeatureGrid = TRAINING_GRID
) -> DataFrame:
    """Build calendar and time series feature columns, keeping only rows without nulls."""
    usable = build_site_features(observations, grid).filter(is_usable(grid.warmup))
    return with_calendar_features(usable).selectExpr(
        "seq", *MATRIX_COLUMNS, *grid.names(*POLLUTANTS)
    )


def build_split_feature_matrix(
    split: Split, grid: FeatureGrid = TRAINING_GRID
) -> DataFrame:
    """Build the feature matrix for an existing split, keeping the split and fold assignments."""
    blocks = build_blocks_from_numbered(
        split.rows, ["site_code"], required_lookback_rows(grid)
    )
    usable = drop_overlap_rows(add_features(blocks, ["site_code"], grid)).filter(
        "row_no IS NOT NULL"
    )
    return with_calendar_features(usable).selectExpr(
        "row_no", "split", "fold", *MATRIX_COLUMNS, *grid.names(*POLLUTANTS)
    )


def feature_arrays(
    grid: FeatureGrid, value_cols: Sequence[str] = POLLUTANTS
) -> list[Column]:
    """Build one ``<column>_features`` array per value column, in model input order."""
    return [
        as_array(grid.names(column)).alias(f"{column}_features")
        for column in value_cols
    ]
