"""Repartitioning helpers that keep partition sizes stable as a table grows.

Spark sizes partitions by compressed bytes and caps their number at the shuffle partition setting.
Readings compress well and window functions add columns, so a task could end up sorting gigabytes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

# Session config: target number of rows per sort or aggregation task.
ROWS_PER_TASK_SETTING = "spark.hazecast.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or aggregation task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def deal_by_key(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition by ``keys``, sizing partitions from the estimated row count ``n_rows``."""
    n_partitions = _estimate_num_partitions(df.sparkSession, n_rows)
    return (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )


def repartition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Range-partition by ``order_by``, sizing partitions from the estimated row count ``n_rows``."""
    n_partitions = _estimate_num_partitions(df.sparkSession, n_rows)
    return (
        df.repartitionByRange(n_partitions, *order_by)
        if n_partitions
        else df.repartitionByRange(*order_by)
    )


def _estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count, or None to let Spark decide if the rows fit in one task."""
    n_partitions = math.ceil(n_rows / rows_per_task(spark))
    return (
        max(n_partitions, spark.sparkContext.defaultParallelism)
        if n_partitions > 1
        else None
    )
