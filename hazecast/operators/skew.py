"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from hazecast.operators.partitions import rows_per_task

# Session config: keys with at most this many rows are not worth splitting.
MIN_HOT_ROWS_SETTING = "spark.hazecast.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 20_000

_MIN_BUCKETS = 4096
_BUCKETS_PER_TASK = 4
# Key splits are assigned to tasks by hash, so keep them small enough to tolerate a few collisions.
_PARTITIONS_PER_TASK = 4

_MAX_BROADCAST_ROWS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets with more than ``row_limit`` rows. Falsy if there are none.

    Every key above the limit falls in one of these buckets. Non-skewed keys that share a bucket
    are split too, which affects only how work is distributed and never the result.
    """

    bucket: Column
    row_limit: int
    rows_by_bucket: Mapping[int, int]
    n_rows: int

    def __bool__(self) -> bool:
        return bool(self.rows_by_bucket)

    @property
    def n_hot_rows(self) -> int:
        """The number of rows in hot buckets, out of ``n_rows``."""
        return sum(self.rows_by_bucket.values())

    @property
    def matches(self) -> Column:
        """Whether a row's key hashes to a hot bucket."""
        return self.bucket.isin(list(self.rows_by_bucket)) if self else lit(False)

    @property
    def pieces(self) -> Column:
        """The number of splits (salt values) for a row's key; 1 unless the key is hot."""
        if not self:
            return lit(1)
        entries = ", ".join(
            f"{bucket_id}, {math.ceil(_PARTITIONS_PER_TASK * row_count / self.row_limit)}"
            for bucket_id, row_count in self.rows_by_bucket.items()
        )
        return when(self.matches, expr(f"map({entries})")[self.bucket]).otherwise(1)


def min_hot_rows(spark: SparkSession) -> int:
    """Return the configured row count that a key must exceed to be considered hot."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column | str | None = None,
    min_rows: int | None = None,
    is_sorted: bool = False,
) -> HotKeys:
    """Find keys with more rows than an evenly balanced shuffle partition of ``df`` would hold.

    This scans the key columns once. Rows are counted per hash bucket rather than per key, so the
    volume shuffled and collected depends on the number of partitions, not on the data.

    Each row counts as ``weight`` rows (default 1). ``min_rows`` lowers the minimum skew threshold,
    for rows that are more expensive than readings. The threshold grows with the table; set
    ``is_sorted`` if each key is sorted by a single task, to cap it below the target task size.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(_MIN_BUCKETS, _BUCKETS_PER_TASK * n_partitions)
    bucket = pmod(xxhash64(*keys), lit(n_buckets)).cast("int")
    size_expr = count("*") if weight is None else F.sum(weight)
    bucket_sizes = dict(df.groupBy(bucket).agg(size_expr).collect())
    target_size = math.ceil(_BUCKETS_PER_TASK * sum(bucket_sizes.values()) / n_buckets)
    if is_sorted:
        target_size = min(
            target_size, math.ceil(rows_per_task(spark) / _PARTITIONS_PER_TASK)
        )
    row_limit = max(min(min_hot_rows(spark), min_rows or math.inf), target_size)
    hot_buckets = {
        bucket_id: size
        for bucket_id, size in sorted(bucket_sizes.items())
        if size > row_limit
    }
    return HotKeys(bucket, row_limit, hot_buckets, sum(bucket_sizes.values()))


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    The lookup table may be of any size, so Spark decides whether to broadcast it. In case it does
    not, hot keys are salted and their lookup rows are replicated once per salt value.
    Pass ``hot`` if the hot keys are already known or cheaper to detect on an upstream DataFrame.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if df.select(*join_keys).dtypes != lookup_df.select(*join_keys).dtypes:
        raise TypeError(
            "the keys must have the same types on both sides, in order to hash alike"
        )
    if hot is None:
        hot = find_hot_keys(df, join_keys)
    if not hot:
        return df.join(lookup_df, list(join_keys), how)
    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), hot.pieces)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), hot.pieces - 1))
    )
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def join_small_table(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join a narrow ``lookup_df``, falling back to a skew-aware join if it is too large."""
    if lookup_df.offset(_MAX_BROADCAST_ROWS).isEmpty():
        return df.join(broadcast(lookup_df), list(join_keys))
    return skew_aware_join(df, lookup_df, join_keys)
