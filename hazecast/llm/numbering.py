"""Row numbering for groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    get,
    lit,
    pmod,
    row_number,
    sqrt,
    when,
)


def assign_group_positions(
    df: DataFrame,
    group_col: str,
    group_size: Column,
    row_hash: Column,
    *tiebreakers: Column | str
) -> DataFrame:
    """Add a consecutive 0-based ``position`` within each group, in an order set by ``row_hash``.

    A group of about ``group_size`` rows is hashed into ``sqrt(group_size)`` buckets. Rows are
    numbered within their bucket and offset by the sizes of the preceding buckets, so no window
    partition holds more than about ``sqrt(group_size)`` rows. ``tiebreakers`` order rows with equal
    hashes. ``df`` is read twice.
    """
    bucketed = df.withColumn("_pile", pmod(row_hash, ceil(sqrt(group_size))))
    cumulative_window = Window.partitionBy(group_col).orderBy("_pile")
    bucket_offsets = (
        bucketed.groupBy(group_col, "_pile")
        .count()
        .select(
            group_col,
            "_pile",
            (F.sum("count").over(cumulative_window) - col("count")).alias("_start"),
        )
    )
    position_in_bucket = (
        row_number().over(
            Window.partitionBy(group_col, "_pile").orderBy(row_hash, *tiebreakers)
        )
        - 1
    )
    return (
        bucketed.join(bucket_offsets, [group_col, "_pile"])
        .withColumn("position", col("_start") + position_in_bucket)
        .drop("_pile", "_start")
    )


def count_at_most(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count elements <= ``value`` in an ascending array of up to ``max_size``, by binary search."""

    def advance(acc: Column, step: Column) -> Column:
        return when(get(sorted_array, acc + step - 1) <= value, acc + step).otherwise(
            acc
        )

    steps = [1 << power for power in reversed(range(max_size.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
