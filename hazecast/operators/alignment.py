"""Align pollutant readings by key into a wide table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hazecast.operators.partitions import deal_by_key
from hazecast.operators.skew import find_hot_keys, skew_aware_join, min_hot_rows
from hazecast.schema import KEYS, POLLUTANTS
from hazecast.sources.scratch import truncate_lineage


def align_pollutants(
    df: DataFrame, keys: Sequence[str] = KEYS, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Pivot to one column per pollutant, with one row per key and combination of readings.

    Equivalent to a null-safe full outer join across pollutants: two pm10 and three no2 readings
    for a key produce six rows, and a missing pollutant is null. Collecting and exploding each
    key's values takes one shuffle, whereas the joins would take four.

    Keys with too many readings are salted before aggregation. Keys with too many combinations are
    repartitioned across all tasks before being exploded.
    """
    readings = df.select(*keys, "pollutant", "valeur")
    readings = readings.filter(col("pollutant").isin(*pollutants))
    # The key hash is cheaper to shuffle, and its counts are upper bounds on the per-key counts.
    factors = (greatest(count_if(col("pollutant") == p), lit(1.0)) for p in pollutants)
    counts = readings.groupBy(xxhash64(*keys)).agg(
        count("*").alias("readings"), math.prod(factors).alias("combinations")
    )
    stats = counts.agg(
        F.sum("readings"), F.max("readings"), F.max("combinations")
    ).first()
    n_readings, max_readings, max_combinations = (stat or 0 for stat in stats)
    row_limit = min_hot_rows(df.sparkSession)

    def collect_by_key(input_df: DataFrame) -> DataFrame:
        # Shuffle first: map-side list aggregation saves nothing, and sorts and spills whole files.
        return (
            deal_by_key(input_df, keys, n_readings)
            .groupBy(*keys)
            .agg(*_collect_value_lists(pollutants))
        )

    if hot_keys := max_readings > row_limit and find_hot_keys(readings, keys[:2]):
        skewed = _collect_skewed_keys(
            readings.filter(hot_keys.matches), keys, pollutants, hot_keys.row_limit
        )
        grouped = collect_by_key(readings.filter(~hot_keys.matches)).unionByName(skewed)
    else:
        grouped = collect_by_key(readings)

    if max_combinations > row_limit:
        oversized = (
            expr(" * ".join(f"greatest(size({p}), 1D)" for p in pollutants)) > row_limit
        )
        sliced = _split_value_lists(
            grouped.filter(oversized), keys, pollutants, row_limit
        )
        grouped = grouped.filter(~oversized).unionByName(sliced)
    for pollutant in pollutants:
        grouped = grouped.withColumn(pollutant, explode_outer(pollutant))
    return grouped.withColumns({p: nanvl(col(p), lit(None)) for p in pollutants})


def _collect_value_lists(pollutants: Sequence[str]) -> list[Column]:
    """Build a ``collect_list`` per pollutant, encoding nulls as NaN so they are not dropped."""
    value = coalesce("valeur", lit(math.nan))
    return [
        collect_list(when(col("pollutant") == p, value)).alias(p) for p in pollutants
    ]


def _split_value_lists(
    grouped: DataFrame, keys: Sequence[str], pollutants: Sequence[str], row_limit: int
) -> DataFrame:
    """Slice each key's lists so that no row explodes into more than ``row_limit`` combinations.

    The lists are sorted first to keep the slices deterministic across task retries.
    """
    capacity, steps = str(row_limit), []
    for p in pollutants:
        steps.append(f"int(greatest(least(size({p}), {capacity}), 1)) AS _{p}_step")
        capacity += f" DIV _{p}_step"
    df = grouped.selectExpr(
        *keys, *(f"sort_array({p}) AS _{p}" for p in pollutants), *steps
    )
    for p in pollutants:
        starts = f"sequence(1, greatest(size(_{p}), 1), _{p}_step)"
        df = df.selectExpr("*", f"explode({starts}) AS _{p}_start")
    starts = [f"_{p}_start" for p in pollutants]
    slices = (f"slice(_{p}, _{p}_start, _{p}_step) AS {p}" for p in pollutants)
    # An explicit partition count stops AQE from coalescing these small rows back into one task.
    n_partitions = int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.selectExpr(*keys, *starts, *slices)
    return sliced.repartition(n_partitions, *keys, *starts).drop(*starts)


def _collect_skewed_keys(
    readings: DataFrame, keys: Sequence[str], pollutants: Sequence[str], row_limit: int
) -> DataFrame:
    """Collect values in salted buckets for keys that have too many readings for one list.

    Each key's most frequent pollutant is salted and its other readings are replicated to every
    bucket, so each combination appears in exactly one bucket.
    """
    indexed = truncate_lineage(
        readings.select(
            struct(*keys).alias("key"),
            "pollutant",
            "valeur",
            monotonically_increasing_id().alias("ticket"),
        )
    )
    counts = indexed.groupBy("key", "pollutant").count()
    salt_plan = counts.groupBy("key").agg(
        F.max(struct("count", "pollutant"))["pollutant"].alias("dealt"),
        ceil(F.max("count") / row_limit).alias("pieces"),
    )
    is_salted = col("pollutant") == col("dealt")
    buckets = when(is_salted, array(pmod(xxhash64("ticket"), "pieces"))).otherwise(
        sequence(lit(0), col("pieces") - 1)
    )
    return (
        skew_aware_join(indexed, salt_plan, ["key"])
        .withColumn("piece", explode(buckets))
        .groupBy("key", "piece")
        .agg(*_collect_value_lists(pollutants), bool_or(is_salted).alias("was_dealt"))
        .filter("was_dealt")
        .select("key.*", *pollutants)
    )


def compute_key_multiplicities(
    df: DataFrame, keys: Sequence[str] = KEYS, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Compute per-key alignment statistics without materialising the aligned rows.

    ``n_<pollutant>`` counts the readings, ``n_aligned_rows`` counts their combinations, and
    ``conflicting`` flags keys where any pollutant has more than one distinct value.
    """
    counts, conflicts = [], []
    n_aligned_rows = lit(1)
    for pollutant in pollutants:
        matches = col("pollutant") == pollutant
        value = when(matches, col("valeur"))
        counts.append(count_if(matches).alias(f"n_{pollutant}"))
        conflicts.append(F.min(value) < F.max(value))
        n_aligned_rows *= greatest(count_if(matches), lit(1))
    return df.groupBy(*keys).agg(
        *counts,
        n_aligned_rows.alias("n_aligned_rows"),
        greatest(lit(False), *conflicts).alias("conflicting"),
    )
