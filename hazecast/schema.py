"""Column names, data types and table schemas shared across jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POLLUTANTS = ("pm2_5", "pm10", "no2", "o3", "co")
ACCEPTED_QUALITY = "A"

# Join keys that align readings of different pollutants into one observation.
KEYS = (
    "date_start",
    "site_code",
    "site_name",
    "unit_measure",
    "code_quality",
    "latitude",
    "longitude",
)

# Deterministic sort order for observations. Only identical rows can tie.
ROW_ORDER = KEYS + POLLUTANTS

# Keys that identify a time series in the raw feed: one pollutant at one site.
SERIES_KEYS = ("site_code", "pollutant")

_NAMES_BY_TYPE = {
    TimestampNTZType(): ("date_start", "received_at", "revised_at"),
    DateType(): ("forecast_date", "reading_day"),
    StringType(): (
        "pollutant",
        "site_code",
        "site_name",
        "unit_measure",
        "code_quality",
        "folder",
        "file_name",
        "file_text",
    ),
    DoubleType(): (
        "latitude",
        "longitude",
        "valeur",
        "actual",
        "predicted",
        "threshold",
        *POLLUTANTS,
    ),
    LongType(): ("revision_id", "file_id", "request_id", "prediction_id", "run_id"),
    IntegerType(): ("jour_semaine", "mois", "saison"),
    BooleanType(): ("withdrawn",),
}
_TYPES_BY_NAME = {
    name: data_type for data_type, names in _NAMES_BY_TYPE.items() for name in names
}


def build_schema(*names: str, **extra_fields: DataType) -> StructType:
    """Build a schema from known column names, followed by the explicitly typed ``extra_fields``."""
    fields = [(name, _TYPES_BY_NAME[name]) for name in names] + list(
        extra_fields.items()
    )
    return StructType([StructField(name, data_type) for name, data_type in fields])


READING_COLUMNS = ("pollutant", *KEYS, "valeur")
READINGS_SCHEMA = build_schema(*READING_COLUMNS)

OBSERVATION_COLUMNS = (
    "date_start",
    "site_code",
    "site_name",
    "pm2_5",
    "unit_measure",
    "code_quality",
    "latitude",
    "longitude",
    "pm10",
    "no2",
    "o3",
    "co",
    "jour_semaine",
    "mois",
    "saison",
)
OBSERVATIONS_SCHEMA = build_schema(*OBSERVATION_COLUMNS)

# Required columns for each input table. Extra columns are allowed but never read.
TABLE_SCHEMAS = {
    "readings": build_schema(*READING_COLUMNS, "received_at"),
    "reading_revisions": build_schema(
        "revision_id", *READING_COLUMNS, "withdrawn", "revised_at"
    ),
    "export_files": build_schema("file_id", "folder", "file_name", "file_text"),
    "observation_archive": build_schema(*ROW_ORDER),
    "forecast_requests": build_schema("request_id", "site_name", "forecast_date"),
    "prediction_log": build_schema(
        "prediction_id",
        "run_id",
        "pollutant",
        "date_start",
        "site_code",
        "actual",
        "predicted",
    ),
    "thresholds": build_schema("pollutant", "threshold", "unit_measure"),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{source_name} lacks the column(s) {', '.join(missing_cols)}"
        )
