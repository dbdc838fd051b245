"""Global ordering operations that avoid moving all rows to a single partition."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from hazecast.functions.dates import period_start, second_of_day
from hazecast.operators.partitions import repartition_by_range
from hazecast.sources.scratch import truncate_lineage
from hazecast.sources.tables import small_table


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return the project's standard sort order: ascending, nulls last, strings by code point."""
    return [asc_nulls_last(name) for name in columns]


def descending(columns: Sequence[str]) -> list[Column]:
    """Return the exact reverse of ``ascending``: descending, nulls first."""
    return [desc_nulls_first(name) for name in columns]


class NumberedRows(NamedTuple):
    """A DataFrame with global row numbers, and the count of rows that were assigned one."""

    rows: DataFrame
    total: int


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column],
    name: str,
    condition: Column | None = None,
    n_rows: int = 0,
) -> NumberedRows:
    """Add a 1-based global row number as ``name``. Rows that fail ``condition`` get null.

    Rows are range-partitioned by ``order_by``, numbered within each partition, and offset by the
    counts of the preceding partitions. Ties may span partitions, so repeated values cause no skew.
    Pass an estimated row count as ``n_rows``, if available, to keep the partitions small.
    """
    is_included = lit(True) if condition is None else coalesce(condition, lit(False))
    flagged_df = rows.withColumns(
        {"_skipped": ~is_included, "_origin": spark_partition_id()}
    )
    sorted_df = truncate_lineage(
        repartition_by_range(flagged_df, [*order_by, "_origin"], n_rows)
        .drop("_origin")
        .sortWithinPartitions("_skipped", *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.min("_slot"), count_if(~col("_skipped"))
    )

    total, offsets = 0, []
    for partition_id, first_id, row_count in sorted(partition_stats.collect()):
        offsets.append({"_range": partition_id, "_shift": total + 1 - first_id})
        total += row_count

    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets_df = broadcast(
        small_table(rows.sparkSession, offsets, "_range int, _shift long")
    )
    row_number = when(~col("_skipped"), col("_slot") + col("_shift"))
    return NumberedRows(
        sorted_df.join(offsets_df, "_range").select(
            *rows.columns, row_number.alias(name)
        ),
        total,
    )


def find_nth_timestamp(
    rows: DataFrame, timestamp_col: str, position: int
) -> datetime | None:
    """Return the timestamp at 1-based ``position`` in time order, or None if there are too few.

    Avoids sorting the table by narrowing the search with row counts per day, then per second,
    then per timestamp. The data collected is bounded by the number of time buckets, not rows.
    """
    rows = rows.select(timestamp_col).dropna()
    for time_bucket in (
        period_start(timestamp_col, "day"),
        second_of_day(timestamp_col),
        col(timestamp_col),
    ):
        bucket_stats = rows.groupBy(time_bucket).agg(
            count("*"), F.min(timestamp_col), F.max(timestamp_col)
        )
        for bucket_value, row_count, earliest, latest in sorted(bucket_stats.collect()):
            if position <= row_count:
                if earliest == latest:
                    return earliest
                rows = rows.filter(time_bucket == bucket_value)
                break
            position -= row_count
        else:
            break
    return None
