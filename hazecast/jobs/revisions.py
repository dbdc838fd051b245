"""Persistent table of current readings, maintained by upserting corrections and withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from hazecast.functions.statistics import finite_or_null
from hazecast.operators.ordering import ascending
from hazecast.operators.series import first_rows
from hazecast.schema import build_schema
from hazecast.sources.stored_table import StoredTable, by_period

_KEY_COLUMNS = ("pollutant", "site_code", "date_start")
_VALUE_COLUMNS = ("valeur", "code_quality", "unit_measure")
_STORAGE_SCHEMA = build_schema(
    *_KEY_COLUMNS,
    *_VALUE_COLUMNS,
    "received_at",
    "revision_id",
    "revised_at",
    "withdrawn"
)
_INITIAL_REVISION_ID = 0


class CurrentReadings:
    """One reading per pollutant, site code and event time, partitioned by event-time ``period``.

    Each row records its source delivery or revision, and withdrawn keys are retained as
    tombstones. A stale revision therefore never overwrites a newer one, and the result is the
    same regardless of how revisions are batched, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        self._table = StoredTable(
            spark,
            folder,
            _STORAGE_SCHEMA,
            by_period("date_start", period),
            _get_latest_records,
        )

    def load(self, readings: DataFrame) -> None:
        """Run the initial load from the raw feed. Once it has completed, this is a no-op."""
        self._table.merge(_to_storage_schema(readings), _INITIAL_REVISION_ID)

    def revise(self, revisions: DataFrame) -> None:
        """Upsert a batch of corrections, backfills and withdrawals."""
        self._table.merge(_to_storage_schema(revisions))

    def read(self) -> DataFrame:
        """Return the current readings; ``revision_id`` is null for readings never revised."""
        current_df = self._table.read().filter("withdrawn IS NOT TRUE")
        return current_df.select(*_KEY_COLUMNS, *_VALUE_COLUMNS, "revision_id")


def _to_storage_schema(rows: DataFrame) -> DataFrame:
    return rows.withColumn("valeur", finite_or_null("valeur")).to(_STORAGE_SCHEMA)


def _get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the latest revision per key, falling back to the latest delivery. Nulls sort last."""
    desc_order = map(
        desc_nulls_last, ("revised_at", "revision_id", "received_at", "valeur")
    )
    return first_rows(
        rows,
        _KEY_COLUMNS,
        [*desc_order, *ascending(["code_quality", "unit_measure"])],
        1,
    )
