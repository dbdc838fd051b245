"""Numeric expressions and aggregates that safely handle constant and empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

# Rounding error can shift the mean of identical values, so ignore exceedances this small.
MEAN_TOLERANCE = 1e-9


def is_finite(col_name: str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); nulls propagate."""
    return (col(col_name) > float("-inf")) & (col(col_name) < float("inf"))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def exceeds(value_col: str, threshold_col: str = "threshold") -> Column:
    """Check whether a single value is strictly above the threshold."""
    return col(value_col) > col(threshold_col)


def mean_exceeds(mean_col: str, threshold_col: str = "threshold") -> Column:
    """Check whether a computed mean exceeds the threshold by more than floating-point error."""
    return col(mean_col) - col(threshold_col) > MEAN_TOLERANCE


def all_equal(values: Column | str) -> Column:
    """Check whether all non-null values in a group are equal."""
    return F.min(values) == F.max(values)


def variance(values: Column | str) -> Column:
    """Return the population variance of a group, or exactly 0 if all values are equal."""
    return when(all_equal(values), 0.0).otherwise(var_pop(values))


def correlation(left_col: str, right_col: str) -> Column:
    """Return a group's Pearson correlation over non-null pairs; null if either side is constant."""
    x = when(col(right_col).isNotNull(), col(left_col))
    y = when(col(left_col).isNotNull(), col(right_col))
    pearson_r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(~all_equal(x) & ~all_equal(y), pearson_r)


def bias(actual: str = "actual", predicted: str = "predicted") -> Column:
    """Return the mean error (predicted minus actual) of a group."""
    return avg(col(predicted) - col(actual))


def mean_squared_error(actual: str = "actual", predicted: str = "predicted") -> Column:
    """Return the mean squared error of a group."""
    error = col(predicted) - col(actual)
    return avg(error * error)


def rmse(actual: str = "actual", predicted: str = "predicted") -> Column:
    """Return the root mean squared error of a group."""
    return sqrt(mean_squared_error(actual, predicted))


def r2(actual: str = "actual", predicted: str = "predicted") -> Column:
    """Return the coefficient of determination of a group, which may be negative.

    Constant actuals have zero variance, so the score is 1 for exact predictions and 0 otherwise.
    """
    is_perfect_fit = bool_and(col(predicted) == col(actual))
    unexplained_ratio = try_divide(
        mean_squared_error(actual, predicted), var_pop(actual)
    )
    return when(all_equal(actual), is_perfect_fit.cast("double")).otherwise(
        1 - unexplained_ratio
    )
