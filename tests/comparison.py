"""Helpers for order-insensitive table comparison and computing expected results with DuckDB."""

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazecast.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                source = f"{path}/*.parquet" if os.path.isdir(path) else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, in any row order and within float tolerance."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"{name} has nulls elsewhere"
            np.testing.assert_allclose(
                left.fill_null(0),
                right.fill_null(0),
                rtol=1e-9,
                atol=1e-7,
                err_msg=name,
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(table: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float scalar columns, then by floats cast to float32 to mask rounding error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    exact_keys, float_keys = {}, {}
    for field in table.schema:
        if pa.types.is_floating(field.type):
            float_keys[field.name] = pc.cast(
                table[field.name], pa.float32(), safe=False
            )
        elif not pa.types.is_list(field.type):
            exact_keys[field.name] = table[field.name]
    keys = pa.table({**exact_keys, **float_keys})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
