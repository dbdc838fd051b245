"""Joins between large rows, such as document texts, and tables that match few of their keys.

Most documents have no duplicate, shared passage or repeated line. A Bloom filter on the join keys
lets them bypass the join without a shuffle. The filter is a table of at most ``2**20`` 64-bit
words, so it is safe to broadcast. If the key count exceeds its capacity, the filter is skipped
and all rows are shuffled. Join results are the same either way.

The side that supplies the keys is read multiple times, so it should be materialized.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from hazecast.operators.skew import HotKeys, find_hot_keys, skew_aware_join

_WORD_BITS = 20
_BITS_PER_KEY = 3
_MAX_SCREENED_KEYS = 16 << _WORD_BITS

# A document is about 100 times the size of a sensor reading, so salting pays off on smaller groups.
_MIN_HOT_DOCUMENTS = 200


def hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> HotKeys:
    """Find skewed keys that have too many documents for a single task."""
    return find_hot_keys(rows, keys, weight, _MIN_HOT_DOCUMENTS)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a table with few rows per key, salting the hot keys."""
    return skew_aware_join(rows, table, keys, how, hot_keys(rows, keys))


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible ``build_side`` matches and non-matches, without a shuffle."""
    if build_side.count() > _MAX_SCREENED_KEYS:
        return rows, rows.limit(0)
    key_hash = xxhash64(*keys)
    word_idx = shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    bit_positions = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    one = lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = build_side.groupBy(word_idx.alias("_filter_word")).agg(
        bit_or(mask).alias("_filter_bits")
    )
    # Qualify columns by DataFrame, since the caller's column names may collide with the filter's.
    probed = rows.join(
        broadcast(bloom_filter), word_idx == bloom_filter["_filter_word"], "left"
    )
    might_match = bloom_filter["_filter_bits"].bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(rows["*"]), probed.filter(
        ~might_match
    ).select(rows["*"])


def lookup_join(requests: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each request to the large row with its key. Many requests may reference the same row."""
    return salted_join(requests, split_by_bloom_filter(rows, requests, keys)[0], keys)


def annotate(
    rows: DataFrame,
    annotations: DataFrame,
    keys: Sequence[str],
    annotation_keys: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``annotations`` to large rows. ``annotation_keys`` may be a cheaper key source."""
    candidates, unmatched = split_by_bloom_filter(
        rows, annotations if annotation_keys is None else annotation_keys, keys
    )
    return candidates.join(annotations, list(keys), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def anti_join(rows: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the large rows whose key is not in ``excluded``, with their columns unchanged."""
    candidates, unmatched = split_by_bloom_filter(rows, excluded, keys)
    return unmatched.unionByName(
        candidates.join(excluded.select(*keys), list(keys), "left_anti")
    )
