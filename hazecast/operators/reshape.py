"""Helpers for unpivoting DataFrames and conforming them to an expected schema."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from hazecast.schema import POLLUTANTS


def stack(
    df: DataFrame, keep: Sequence[str], projections: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per input row and projection, with the ``keep`` and projected columns.

    Unlike a union of projections, this evaluates ``df`` only once.
    """
    structs = [
        struct(*(value.alias(name) for name, value in projection.items()))
        for projection in projections
    ]
    return df.select(*keep, inline(array(*structs)))


def stack_pollutants(
    df: DataFrame,
    keep: Sequence[str],
    get_columns: Callable[[str], Mapping[str, Column]],
    pollutants: Iterable[str] = POLLUTANTS,
) -> DataFrame:
    """Unpivot to one row per input row and ``pollutant``, projecting ``get_columns(pollutant)``."""
    return stack(
        df, keep, ({"pollutant": lit(p), **get_columns(p)} for p in pollutants)
    )


def conform_features(
    df: DataFrame,
    expected_columns: Sequence[str],
    keep: Sequence[str] = (),
    fill_value: float = 0.0,
) -> DataFrame:
    """Select ``keep`` followed by ``expected_columns``, filling missing features with ``fill_value``.

    Nulls in existing columns are preserved.
    """
    existing_columns = set(df.columns)
    features = (
        name if name in existing_columns else f"double({fill_value!r}) AS {name}"
        for name in expected_columns
    )
    return df.selectExpr(*keep, *features)


def as_array(columns: Sequence[str]) -> Column:
    """Combine numeric ``columns`` into an array, promoted to double if any column is a double."""
    return expr(f"array({', '.join(columns)})")
