"""An incrementally updated snapshot of the latest features for each series."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import ArrayType, DoubleType, LongType

from hazecast.operators.grid import SERVING_GRID, WINDOW_STATISTICS, FeatureGrid
from hazecast.operators.readings import latest_deliveries, filter_measured_readings
from hazecast.operators.skew import find_hot_keys, skew_aware_join
from hazecast.operators.summaries import (
    extend_summaries,
    summarise_series,
    summary_columns,
    with_latest_features,
)
from hazecast.schema import SERIES_KEYS, build_schema
from hazecast.sources.scratch import truncate_lineage
from hazecast.sources.stored_table import StoredTable, by_hash, latest_batch_wins
from hazecast.streaming.base import BatchedTable

_VALUE_COLUMNS = ["valeur"]
_HISTORY_SCHEMA = build_schema(*SERIES_KEYS, "date_start", "received_at", "valeur")


class LiveFeatures(BatchedTable):
    """Maintains exact serving features per site and pollutant, regardless of arrival order.

    In-order readings update a series' stored summary incrementally. Only series with late or
    corrected readings are recomputed, from a history table retained for that purpose.
    Both tables are hash-partitioned by site into ``site_buckets`` buckets, so a late reading
    requires scanning only its site's bucket. Each batch writes only the summaries it changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site_buckets: int = 32,
        grid: FeatureGrid = SERVING_GRID,
    ):
        super().__init__(spark, folder)
        summary_schema = build_schema(
            *SERIES_KEYS,
            "date_start",
            batch=LongType(),
            n_rows=LongType(),
            valeur_recent=ArrayType(DoubleType()),
            **{f"valeur_decayed{span}": DoubleType() for span in grid.spans},
        )
        partitioning = by_hash("site_code", site_buckets)
        keep_latest = latest_batch_wins(*SERIES_KEYS)
        self._grid = grid
        self._history = StoredTable(
            spark, f"{folder}/history", _HISTORY_SCHEMA, partitioning, latest_deliveries
        )
        self._summaries = StoredTable(
            spark, f"{folder}/summaries", summary_schema, partitioning, keep_latest
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_readings = truncate_lineage(
            latest_deliveries(filter_measured_readings(batch_df))
        )
        self._history.merge(new_readings, batch_id)
        if not self._summaries.has_applied(batch_id):
            updates = self._advance(new_readings).withColumn(
                "batch", lit(batch_id).cast("long")
            )
            self._summaries.merge(updates, batch_id)

    def _advance(self, new_readings: DataFrame) -> DataFrame:
        """Return updated summaries for the series present in ``new_readings``."""
        batch_summaries = self._summarise(new_readings)
        if self._summaries.is_empty:
            return batch_summaries
        columns = summary_columns(_VALUE_COLUMNS, self._grid)
        batch_summaries = batch_summaries.select(
            *SERIES_KEYS, "since", struct(*columns).alias("later")
        )
        stored_summaries = self._summaries.matching(new_readings, SERIES_KEYS)
        joined = truncate_lineage(
            batch_summaries.join(stored_summaries, [*SERIES_KEYS], "left")
        )

        new_series = joined.filter("n_rows IS NULL").select(*SERIES_KEYS, "later.*")
        extended_series = extend_summaries(
            joined.filter("since > date_start"),
            col("later"),
            _VALUE_COLUMNS,
            self._grid,
        )
        updates = [new_series, extended_series]
        stale_series = joined.filter("since <= date_start")
        if buckets := self._history.partitions_of(stale_series):
            # Detect skew from the summaries' row counts to avoid scanning the history.
            hot_keys = find_hot_keys(stale_series, SERIES_KEYS, "n_rows")
            bucket_history = self._history.read_unreduced(buckets)
            history = skew_aware_join(
                bucket_history,
                stale_series.select(*SERIES_KEYS),
                SERIES_KEYS,
                "left_semi",
                hot_keys,
            )
            updates.append(
                self._summarise(truncate_lineage(latest_deliveries(history)))
            )
        return reduce(
            DataFrame.union, (df.select(*SERIES_KEYS, *columns) for df in updates)
        )

    def _summarise(self, readings: DataFrame) -> DataFrame:
        min_start = F.min("date_start").alias("since")
        return summarise_series(
            readings,
            SERIES_KEYS,
            ["date_start"],
            _VALUE_COLUMNS,
            self._grid,
            [min_start],
        )

    def read(self) -> DataFrame:
        grid = self._grid
        feature_names = [
            *(f"lag{size}" for size in grid.lags),
            *(
                f"{statistic}{size}"
                for size in grid.windows
                for statistic in WINDOW_STATISTICS
            ),
            *(f"diff{size}" for size in grid.diffs),
            *(f"ewm{span}" for span in grid.spans),
        ]
        return with_latest_features(
            self._summaries.read(), _VALUE_COLUMNS, grid
        ).selectExpr(
            *SERIES_KEYS,
            "date_start AS latest_at",
            "valeur AS latest",
            *(f"valeur_{name} AS {name}" for name in feature_names),
        )
