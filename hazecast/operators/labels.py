"""Label encoding and decoding between string columns and dense integer ids.

A mapping is a table of ``<column>`` and ``<column>_id`` rather than an in-memory list, so the
number of labels is not limited.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazecast.operators.ordering import ascending, number_rows
from hazecast.operators.skew import find_hot_keys, skew_aware_join


def fit_labels(df: DataFrame, column: str) -> DataFrame:
    """Map the distinct non-null values of ``column`` to zero-based ids, in code point order."""
    labels = df.select(column).dropna().distinct()
    numbered = number_rows(labels, ascending([column]), "position").rows
    return numbered.select(column, (col("position") - 1).alias(f"{column}_id"))


def fit_and_save_labels(df: DataFrame, column: str, path: str) -> DataFrame:
    """Fit a mapping, write it to the new directory ``path`` for later decoding, and return it."""
    mapping = fit_labels(df, column)
    mapping.write.parquet(path)
    return df.sparkSession.read.schema(mapping.schema).parquet(path)


def encode_labels(df: DataFrame, mappings: Sequence[DataFrame]) -> DataFrame:
    """Replace each mapping's label column with its id; null and unknown labels map to null."""
    mappings_by_col = {mapping.columns[0]: mapping for mapping in mappings}
    return _apply_label_mappings(df, mappings_by_col).drop(*mappings_by_col)


def decode_labels(df: DataFrame, mappings: Sequence[DataFrame]) -> DataFrame:
    """Add each mapping's label column by joining on its id column."""
    return _apply_label_mappings(
        df, {mapping.columns[1]: mapping for mapping in mappings}
    )


def _apply_label_mappings(df: DataFrame, mappings: dict[str, DataFrame]) -> DataFrame:
    joined = df
    for join_key, mapping in mappings.items():
        joined = skew_aware_join(
            joined, mapping, [join_key], "left", find_hot_keys(df, [join_key])
        )
    return joined
