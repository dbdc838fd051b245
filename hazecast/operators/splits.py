"""Chronological train/test split and contiguous cross-validation folds."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from hazecast.operators.ordering import ascending, number_rows
from hazecast.operators.series import number_series
from hazecast.operators.skew import HotKeys, find_hot_keys
from hazecast.schema import ROW_ORDER

_CUTOFF_ACCURACY = 10_000


@dataclass(frozen=True)
class SplitRule:
    """Split settings: hold out the latest ``test_share`` of rows, divide the rest into ``n_folds``."""

    test_share: Fraction = Fraction(1, 5)
    n_folds: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1 or self.n_folds < 2:
            raise ValueError(
                "a split needs a test share between 0 and 1 and two or more folds"
            )

    def n_train(self, n_rows: int) -> int:
        """Return the training set size for ``n_rows`` rows, rounding the test set size up."""
        return n_rows - math.ceil(n_rows * self.test_share)

    def fold_ends(self, n_train: int) -> list[int]:
        """Return each fold's last row number. The first folds take one remainder row each."""
        fold_size, remainder = divmod(n_train, self.n_folds)
        return [fold_size * k + min(k, remainder) for k in range(1, self.n_folds + 1)]


DEFAULT_SPLIT = SplitRule()


class Split(NamedTuple):
    """Observations with ``seq``, ``row_no``, ``split`` and ``fold``, plus train and test counts."""

    rows: DataFrame
    n_train: int
    n_test: int

    @property
    def usable(self) -> DataFrame:
        """The rows assigned to the training or test set."""
        return self.rows.filter(col("row_no").isNotNull())


def is_usable(warmup: int) -> Column:
    """Return whether a numbered observation has no nulls and follows its series' ``warmup`` rows."""
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in ROW_ORDER)
    return expr(f"seq > {warmup} AND {is_complete}")


def split_observations(
    observations: DataFrame, warmup: int, rule: SplitRule = DEFAULT_SPLIT
) -> Split:
    """Number the usable rows of all sites chronologically, and assign each a split and fold.

    Unusable rows are retained with null assignments because later rows' features depend on them.
    Splitting before feature engineering limits the global sort to a dozen columns.
    """
    hot_keys = find_hot_keys(
        observations.filter("site_code IS NOT NULL"), ["site_code"], is_sorted=True
    )
    order_by = ascending([*ROW_ORDER, "seq"])
    numbered_df, n_usable = number_rows(
        _number_rows_by_site(observations, hot_keys),
        order_by,
        "row_no",
        is_usable(warmup),
        hot_keys.n_rows,
    )
    n_train = rule.n_train(n_usable)
    fold_cases = " ".join(
        f"WHEN row_no <= {end} THEN {fold}"
        for fold, end in enumerate(rule.fold_ends(n_train))
    )
    is_train = col("row_no") <= n_train
    split_columns = {
        "split": when(is_train, "train").when(~is_train, "test"),
        "fold": expr(f"CASE {fold_cases} END"),
    }
    return Split(numbered_df.withColumns(split_columns), n_train, n_usable - n_train)


def estimate_cutoffs(
    observations: DataFrame, warmup: int, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Estimate each fold's end timestamp with approximate quantiles, avoiding a global sort."""
    quantiles = [
        float((1 - rule.test_share) * k / rule.n_folds)
        for k in range(1, rule.n_folds + 1)
    ]
    cutoffs_df = (
        _number_rows_by_site(observations)
        .filter(is_usable(warmup))
        .agg(
            count("*").alias("n_usable"),
            percentile_approx("date_start", quantiles, _CUTOFF_ACCURACY).alias(
                "cutoffs"
            ),
        )
    )
    folds_df = cutoffs_df.select(
        "n_usable", posexplode("cutoffs").alias("fold", "ends_at")
    )
    target_share = lit(quantiles)[col("fold")]
    return folds_df.select(
        "fold", target_share.alias("target_share"), "n_usable", "ends_at"
    )


def _number_rows_by_site(
    observations: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    df = observations.select(*ROW_ORDER)
    return number_series(df, ["site_code"], ascending(ROW_ORDER), hot_keys).drop(
        "series_length"
    )
