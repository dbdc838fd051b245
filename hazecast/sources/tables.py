"""Read typed Parquet inputs and build small DataFrames from driver-side records."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.schema import TABLE_SCHEMAS, require_columns

# Recommended limits and their units, used when no threshold table is provided.
DEFAULT_THRESHOLDS = {
    "pm2_5": (10.0, "µg/m³"),
    "pm10": (50.0, "µg/m³"),
    "no2": (40.0, "µg/m³"),
    "o3": (100.0, "µg/m³"),
    "co": (10.0, "mg/m³"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read and cast the ``schema`` columns by name. Missing ones raise instead of becoming null."""
    df = spark.read.parquet(path)
    require_columns(df, schema.names, path)
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        )
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def small_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers on executors."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def read_thresholds(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the threshold table at ``path``, or return the defaults if no path is given."""
    if path is not None:
        return read_parquet(spark, path, TABLE_SCHEMAS["thresholds"])
    records = (
        {"pollutant": pollutant, "threshold": threshold, "unit_measure": unit}
        for pollutant, (threshold, unit) in DEFAULT_THRESHOLDS.items()
    )
    return small_table(spark, records, TABLE_SCHEMAS["thresholds"])
