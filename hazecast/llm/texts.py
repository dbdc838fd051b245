"""The corpus schema and word splitting shared by all operators."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from hazecast.llm.batches import sizes_to_offsets, sum_runs

ROW_KEY_FIELD = "row_key struct<doc_id: long, text_hash: long>"


def column_named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def comparable_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the named columns that Spark can hash and sort, which excludes maps and variants."""
    dtypes = dict(df.dtypes)
    return [
        column_named(name)
        for name in names
        if not re.search(r"map<|variant\b", dtypes[name])
    ]


def _text_or_empty(text_col: str) -> Column:
    return coalesce(column_named(text_col).cast("string"), lit("")).alias("text")


def select_text(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Select only ``text``, replacing nulls with empty strings."""
    return docs_df.select(_text_or_empty(text_col))


def select_id_and_text(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *extra_cols: Column
) -> DataFrame:
    """Select only ``doc_id``, ``text`` (empty if null) and ``extra_cols`` to avoid name collisions."""
    return docs_df.select(
        column_named(id_col).cast("long").alias("doc_id"),
        _text_or_empty(text_col),
        *extra_cols
    )


def with_row_key(texts_df: DataFrame) -> DataFrame:
    """Add ``row_key``, which identifies a row even if its ID is null or shared with other texts."""
    return texts_df.withColumn(
        "row_key", struct("doc_id", xxhash64("text").alias("text_hash"))
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct word, over the words of each text."""
        return sum_runs(values.take(self.codes, axis=0), self.bounds)


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace, deduplicating words so each is processed once."""
    parts = pc.ascii_split_whitespace(texts)
    flat_parts = parts.flatten()
    is_word = pc.binary_length(flat_parts).to_numpy() > 0
    encoded = flat_parts.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
