"""Live views of pollution levels: readings pivoted by pollutant and daily threshold exceedances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from hazecast.functions.dates import period_start
from hazecast.functions.statistics import mean_exceeds
from hazecast.operators.readings import filter_measured_readings, with_threshold
from hazecast.schema import POLLUTANTS, SERIES_KEYS, build_schema
from hazecast.sources.scratch import truncate_lineage
from hazecast.sources.stored_table import StoredTable, by_period, latest_batch_wins
from hazecast.streaming.base import BatchedTable

_SITE_TIME_KEYS = ("site_code", "date_start")
_ALIGNED_SCHEMA = build_schema(
    *_SITE_TIME_KEYS,
    *POLLUTANTS,
    **{f"{pollutant}_received_at": TimestampNTZType() for pollutant in POLLUTANTS},
)

_DAY_KEYS = (*SERIES_KEYS, "reading_day")
_DAY_TOTALS_SCHEMA = build_schema(
    *_DAY_KEYS, n_readings=LongType(), total=DoubleType(), day_max=DoubleType()
)
_ALERTS_SCHEMA = build_schema(
    *_DAY_KEYS,
    n_readings=LongType(),
    day_mean=DoubleType(),
    day_max=DoubleType(),
    threshold=DoubleType(),
    batch=LongType(),
)


class LiveAlignment(BatchedTable):
    """Upserts readings into one row per site and timestamp, with a column for each pollutant.

    Each value is stored with its arrival time, so a stale reading never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        super().__init__(spark, folder)
        partitioning = by_period("date_start", period)
        self._table = StoredTable(
            spark,
            f"{folder}/aligned",
            _ALIGNED_SCHEMA,
            partitioning,
            _get_latest_pollutant_values,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pivot_columns = {}
        for pollutant in POLLUTANTS:
            is_pollutant = col("pollutant") == pollutant
            pivot_columns[pollutant] = when(is_pollutant, col("valeur"))
            pivot_columns[f"{pollutant}_received_at"] = when(
                is_pollutant, col("received_at")
            )
        readings = filter_measured_readings(batch_df).filter(
            col("pollutant").isin(*POLLUTANTS)
        )
        self._table.merge(readings.withColumns(pivot_columns), batch_id)

    def read(self) -> DataFrame:
        n_pollutants = sum(
            col(pollutant).isNotNull().cast("int") for pollutant in POLLUTANTS
        )
        return self._table.read().select(
            *_SITE_TIME_KEYS,
            *POLLUTANTS,
            n_pollutants.alias("n_pollutants"),
            greatest(*(f"{p}_received_at" for p in POLLUTANTS)).alias("updated_at"),
        )


def _get_latest_pollutant_values(rows: DataFrame) -> DataFrame:
    aggregations = []
    for pollutant in POLLUTANTS:
        received_at_col = f"{pollutant}_received_at"
        aggregations.append(
            F.max(struct(received_at_col, pollutant))[pollutant].alias(pollutant)
        )
        aggregations.append(F.max(received_at_col).alias(received_at_col))
    return rows.groupBy(*_SITE_TIME_KEYS).agg(*aggregations)


class LiveExceedances(BatchedTable):
    """Maintains alerts for daily means that exceed the threshold, per site and pollutant.

    Totals are retained for all days so that late readings can raise or retract an alert. Each
    batch writes only the affected days. A newer row below the threshold retracts an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: DataFrame,
        period: str = "month",
    ):
        super().__init__(spark, folder)
        partitioning = by_period("reading_day", period)
        self._thresholds = thresholds
        self._totals = StoredTable(
            spark,
            f"{folder}/totals",
            _DAY_TOTALS_SCHEMA,
            partitioning,
            _merge_daily_totals,
        )
        keep_latest = latest_batch_wins(*_DAY_KEYS)
        self._alerts = StoredTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, partitioning, keep_latest
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._alerts.has_applied(batch_id):
            return
        readings = filter_measured_readings(batch_df).select(
            *SERIES_KEYS,
            period_start("date_start", "day").alias("reading_day"),
            lit(1).alias("n_readings"),
            col("valeur").alias("total"),
            col("valeur").alias("day_max"),
        )
        batch_totals = truncate_lineage(_merge_daily_totals(readings))
        self._totals.merge(batch_totals, batch_id)

        batch_counts = batch_totals.select(
            *_DAY_KEYS, col("n_readings").alias("n_arrived")
        )
        daily_totals = self._totals.matching(batch_totals, _DAY_KEYS).join(
            batch_counts, [*_DAY_KEYS]
        )
        daily_means = with_threshold(daily_totals, self._thresholds).withColumns(
            {"day_mean": col("total") / col("n_readings"), "batch": lit(batch_id)}
        )
        may_have_had_alert = col("n_readings") > col("n_arrived")
        self._alerts.merge(
            daily_means.filter(mean_exceeds("day_mean") | may_have_had_alert), batch_id
        )

    def read(self) -> DataFrame:
        return self._alerts.read().filter(mean_exceeds("day_mean")).drop("batch")


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_DAY_KEYS).agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("total").alias("total"),
        F.max("day_max").alias("day_max"),
    )
