"""Uniform random shuffle into equally sized shards.

Based on Gustedt, "Efficient sampling of random permutations" (2008). Rows start in source
partitions of known sizes. The number of rows each partition sends to each shard is sampled from the
multivariate hypergeometric distribution, matching a uniform permutation of all rows. Each partition
is permuted and sliced according to its row of that matrix, the slices are sent to their shards, and
each shard is permuted again.

Rows are processed with built-in Spark functions only.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from hazecast.llm.joins import split_by_bloom_filter
from hazecast.llm.numbering import count_at_most, assign_group_positions
from hazecast.llm.texts import column_named, comparable_columns
from hazecast.sources.scratch import store

# The matrix is sampled on the driver and broadcast, so the partition count is capped to fit this.
MAX_MATRIX_CELLS = 1 << 20

# NumPy's hypergeometric sampler requires a population smaller than this.
_SAMPLER_LIMIT = 10**9


def shuffle_into_shards(
    df: DataFrame, n_shards: int, keys: Sequence[str] | None = None, seed: int = 0
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot`` (a contiguous index within the shard).

    Shard sizes differ by at most one; with fewer rows than shards, the last shards stay empty.
    All randomness derives from ``seed`` and the ``keys`` that identify a row (default: all columns).
    The result is therefore independent of the cluster and the input order, and deterministic across
    task retries. Null keys are treated as ordinary values. Duplicate keys and fully duplicate rows
    are shuffled independently, like any other rows. Empty input produces an empty result.
    """
    if not 0 < n_shards <= MAX_MATRIX_CELLS:
        raise ValueError(
            f"the number of shards must lie between 1 and {MAX_MATRIX_CELLS}"
        )
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    key_cols, content_cols = (
        comparable_columns(df, names) for names in (keys or data_cols, data_cols)
    )
    keyed_df = df.select(
        xxhash64(lit(seed), *key_cols).alias("key"),
        xxhash64(lit("content"), *content_cols).alias("content"),
        struct(*map(column_named, data_cols)).alias("row"),
    )
    n_rows = df.count()
    n_sources = min(math.isqrt(n_rows) + 1, MAX_MATRIX_CELLS // n_shards)
    source = pmod(xxhash64(lit("source"), "key"), n_sources)
    source_df = _rekey_duplicates(keyed_df).withColumn("source", source)

    source_sizes = np.zeros(n_sources, np.int64)
    for source_id, size in source_df.groupBy("source").count().collect():
        source_sizes[source_id] = size
    shard_sizes = n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards)
    matrix = sample_communication_matrix(
        source_sizes, shard_sizes, np.random.default_rng(seed)
    )

    source_window = Window.partitionBy("source").orderBy("key", "content")
    shard = count_at_most(col("cuts"), col("rank"), n_shards)
    sharded_df = (
        source_df.withColumn("rank", row_number().over(source_window) - 1)
        .join(broadcast(_compute_shard_boundaries(df.sparkSession, matrix)), "source")
        .select("row", "source", "rank", shard.alias("shard"))
    )
    sort_key = xxhash64(lit(seed), "source", "rank")
    max_shard_size = lit(n_rows // n_shards + 1)
    numbered_df = assign_group_positions(
        sharded_df, "shard", max_shard_size, sort_key, "source", "rank"
    )
    return numbered_df.select("row.*", "shard", col("position").alias("slot"))


def _rekey_duplicates(keyed_df: DataFrame) -> DataFrame:
    """Rehash each duplicate ``key`` with the row's ``content`` and its index among identical rows.

    Identical rows are interchangeable, so it does not matter which one gets which index.
    """
    duplicate_keys_df = store(
        keyed_df.groupBy("key").count().filter("count > 1"), "repeated-keys"
    )
    max_key_count = duplicate_keys_df.agg(F.max("count")).first()[0]
    if max_key_count is None:
        return keyed_df
    candidates_df, unique_df = split_by_bloom_filter(
        keyed_df, duplicate_keys_df, ["key"]
    )
    tiebreaker = xxhash64(monotonically_increasing_id())
    tagged_df = store(
        candidates_df.withColumns(
            {"key": xxhash64("key", "content"), "mark": tiebreaker}
        )
    )
    numbered_df = assign_group_positions(
        tagged_df, "key", lit(max_key_count), col("mark")
    )
    rekeyed_df = numbered_df.withColumn("key", xxhash64("key", "position"))
    return unique_df.unionByName(rekeyed_df.select(*keyed_df.columns))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write one Parquet directory per shard. Reading its files in name order yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def sample_communication_matrix(
    source_sizes: np.ndarray, shard_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each source sends to each shard under a uniform random permutation."""
    remaining_capacity = np.array(shard_sizes, np.int64)
    matrix = np.zeros((len(source_sizes), len(remaining_capacity)), np.int64)
    for source_id, size in enumerate(source_sizes):
        matrix[source_id] = _draw_without_replacement(
            remaining_capacity, int(size), rng
        )
        remaining_capacity -= matrix[source_id]
    return matrix


def _draw_without_replacement(
    population: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample from a population of any size.

    Bernoulli sampling with p=0.5 gives a uniform subset. Uniformly removing or adding items to
    reach ``n`` keeps it uniform, and only requires sampling from about half of the population.
    """
    if population.sum() < _SAMPLER_LIMIT:
        return rng.multivariate_hypergeometric(population, n)
    subset = rng.binomial(population, 0.5)
    if subset.sum() >= n:
        return _draw_without_replacement(subset, n, rng)
    return subset + _draw_without_replacement(
        population - subset, n - int(subset.sum()), rng
    )


def _compute_shard_boundaries(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return one row per ``source``, with ``cuts`` holding the local rank where each shard ends."""
    boundaries = from_json(
        lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<long>>"
    )
    return spark.range(1, numPartitions=1).select(
        posexplode(boundaries).alias("source", "cuts")
    )
