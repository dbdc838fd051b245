"""Helpers for building small test inputs. All sites and values are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hazecast.schema import POLLUTANTS, TABLE_SCHEMAS
from hazecast.sources import versions
from hazecast.sources.tables import small_table

BASE_TIMESTAMP = datetime(2025, 1, 1)

_SITE_DEFAULTS = {
    "site_code": "S1",
    "site_name": "Pont",
    "unit_measure": "µg/m³",
    "code_quality": "A",
    "latitude": 48.5,
    "longitude": 2.25,
}


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after the start of 2025."""
    return BASE_TIMESTAMP + timedelta(hours=hours)


def make_reading(
    pollutant: str, valeur: float | None, at: float = 0, **overrides
) -> dict:
    """Build a reading at hour ``at`` with an accepted quality code and no arrival delay."""
    timestamps = {
        "date_start": timestamp_at_hour(at),
        "received_at": timestamp_at_hour(at),
    }
    return {
        **_SITE_DEFAULTS,
        **timestamps,
        "pollutant": pollutant,
        "valeur": valeur,
        **overrides,
    }


def make_observation(value: float, at: float = 0, **overrides) -> dict:
    """Build an observation at hour ``at`` with every pollutant set to ``value``."""
    return {
        **_SITE_DEFAULTS,
        "date_start": timestamp_at_hour(at),
        **dict.fromkeys(POLLUTANTS, value),
        **overrides,
    }


def table(spark, table_name: str, records):
    """Create a DataFrame from records using the schema of ``table_name``."""
    return small_table(spark, records, TABLE_SCHEMAS[table_name])


def make_network_readings(spark):
    """Build two days of hourly no2 readings above the threshold for 30 sites."""
    records = (
        make_reading("no2", 50.0, hour, site_code=f"S{n}")
        for n in range(30)
        for hour in range(48)
    )
    return table(spark, "readings", records)


def get_table_row_counts(spark, base_dir: Path) -> dict[str, int]:
    """Return the row count of the current version of each table in ``base_dir``."""
    current_paths = {
        table_dir.name: Path(versions.get_current_version(spark, str(table_dir)).path())
        for table_dir in base_dir.iterdir()
    }
    return {
        name: sum(pq.read_metadata(file).num_rows for file in path.rglob("*.parquet"))
        for name, path in current_paths.items()
    }


def collect_column(df, column: str, order_by: str | None = None) -> list:
    """Collect a column's values into a list, optionally sorted by the ``order_by`` column."""
    ordered_df = df.orderBy(order_by) if order_by else df
    return ordered_df.select(column).toArrow()[column].to_pylist()
