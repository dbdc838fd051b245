"""Row-based windows over series of any length.

A window partitioned by site sends all rows of the largest site to a single task. To avoid this
skew, long series are split into blocks of consecutive rows. Each block overlaps the preceding
rows, so a window with a fixed lookback gives the same values as on the full series::

    blocks = build_series_blocks(rows, ["site_code"], ascending(["date_start"]), history=1)
    previous = F.lag("valeur").over(block_window(["site_code"]))
    result = drop_overlap_rows(blocks.withColumn("previous", previous))

A non-skewed series forms a single block and is shuffled once. Rows with a null key belong to no
series and are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sequence,
)

from hazecast.operators.ordering import ascending, number_rows
from hazecast.operators.partitions import deal_by_key
from hazecast.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_aware_join,
    min_hot_rows,
)

BLOCK = "_block"
IS_OVERLAP = "_borrowed"


def build_series_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    history: int,
    one_per: str | None = None,
) -> DataFrame:
    """Add a 1-based ``seq`` to each series and split it into blocks overlapping by ``history`` rows.

    To deduplicate, set ``one_per`` to the first ``order_by`` column, which must be non-null. Each
    series then keeps its first row per value, with no extra shuffle for non-skewed series.
    """
    rows = _drop_null_keys(rows, keys)
    hot_keys = find_hot_keys(rows, keys, is_sorted=True)
    blocks = rows.filter(~hot_keys.matches).withColumns(
        {
            "seq": lit(None).cast("long"),
            BLOCK: lit(0).cast("long"),
            IS_OVERLAP: lit(False),
        }
    )
    if hot_keys:
        hot_series = rows.filter(hot_keys.matches)
        if one_per:
            # Unlike ``first_rows``, this keeps the size of each sort task bounded.
            ranked_df = number_series(hot_series, [*keys, one_per], order_by)
            hot_series = ranked_df.filter("seq = 1").select(*rows.columns)
        numbered_df = _number_hot_series(
            hot_series, keys, order_by, hot_keys.n_hot_rows
        )
        blocks = blocks.unionByName(
            _split_into_blocks(numbered_df.drop("series_length"), history)
        )
    n_overlap_rows = (
        hot_keys.n_hot_rows * history // _rows_per_block(rows.sparkSession, history)
    )
    # Omit a constant block ID: Spark removes it from window specs and would then shuffle again.
    blocks = deal_by_key(
        blocks, [*keys, BLOCK] if hot_keys else keys, hot_keys.n_rows + n_overlap_rows
    )

    # Number non-skewed series last, to reuse the shuffle that the caller's windows also need.
    window = Window.partitionBy(*keys, BLOCK).orderBy(*order_by)
    if one_per:
        is_duplicate = lag(one_per).over(window).eqNullSafe(col(one_per))
        blocks = (
            blocks.withColumn("_repeat", is_duplicate)
            .filter("NOT _repeat")
            .drop("_repeat")
        )
    return blocks.withColumn("seq", coalesce("seq", row_number().over(window)))


def build_blocks_from_numbered(
    numbered_df: DataFrame, keys: Sequence[str], history: int
) -> DataFrame:
    """Build blocks as in ``build_series_blocks`` for stored series that already have ``seq``."""
    return deal_by_key(
        _split_into_blocks(numbered_df, history), [*keys, BLOCK], numbered_df.count()
    )


def block_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and block, ordered by ``seq``."""
    return Window.partitionBy(*keys, BLOCK).orderBy("seq")


def drop_overlap_rows(blocks: DataFrame) -> DataFrame:
    """Drop the overlap rows and block helper columns once the windows are computed."""
    return blocks.filter(~col(IS_OVERLAP)).drop(BLOCK, IS_OVERLAP)


def is_run_end(value: Column, keys: Sequence[str]) -> Column:
    """Return whether ``value`` differs from the next row's; also true at the end of a block."""
    return ~lead(value).over(block_window(keys)).eqNullSafe(value)


def is_last_in_block(column: str, keys: Sequence[str]) -> Column:
    """Return whether a row is the last in its block with its value of ``column``."""
    return (
        lead("seq")
        .over(Window.partitionBy(*keys, BLOCK, column).orderBy("seq"))
        .isNull()
    )


def number_series(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``seq``, the 1-based row number within each series, and ``series_length``.

    Pass ``hot_keys`` if they are already known or cheaper to detect on an upstream DataFrame.
    """
    rows = _drop_null_keys(rows, keys)
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, keys, is_sorted=True)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = deal_by_key(
        rows.filter(~hot_keys.matches), keys, hot_keys.n_rows - hot_keys.n_hot_rows
    ).withColumns(
        {
            "seq": row_number().over(window).cast("long"),
            "series_length": count("*").over(unbounded_window),
        }
    )
    if hot_keys:
        hot_series = _number_hot_series(
            rows.filter(hot_keys.matches), keys, order_by, hot_keys.n_hot_rows
        )
        numbered_df = numbered_df.unionByName(hot_series)
    return numbered_df


def first_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per series with their ``seq``. Reverse the order for the last."""
    # Up to this threshold Spark applies the group limit before the shuffle, which mitigates skew.
    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return (
            number_series(rows, keys, order_by)
            .filter(col("seq") <= n)
            .drop("series_length")
        )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked_df = (
        _drop_null_keys(rows, keys).withColumn("seq", rank).filter(col("seq") <= n)
    )
    return ranked_df.withColumn("seq", col("seq").cast("long"))


def _drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def _number_hot_series(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n_rows: int
) -> DataFrame:
    """Assign global row numbers, then derive ``seq`` from the offset to each series' first row."""
    numbered_df = number_rows(
        rows, [*ascending(keys), *order_by], "_position", n_rows=n_rows
    ).rows
    series_stats = numbered_df.groupBy(*keys).agg(
        F.min("_position").alias("_first"), count("*").alias("series_length")
    )
    seq = col("_position") - col("_first") + 1
    return (
        skew_aware_join(numbered_df, series_stats, keys)
        .withColumn("seq", seq)
        .drop("_position", "_first")
    )


def _rows_per_block(spark: SparkSession, history: int) -> int:
    return max(min_hot_rows(spark) // 2, 4 * history, 1)


def _split_into_blocks(numbered_df: DataFrame, history: int) -> DataFrame:
    """Assign each row to a block and copy it to any block starting in the next ``history`` rows."""
    block_size = _rows_per_block(numbered_df.sparkSession, history)
    primary_block = expr(f"(seq - 1) div {block_size}")
    last_block = expr(f"(seq - 1 + {history}) div {block_size}")
    blocks = numbered_df.withColumn(BLOCK, explode(sequence(primary_block, last_block)))
    return blocks.withColumn(IS_OVERLAP, col(BLOCK) != primary_block)
