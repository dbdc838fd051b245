"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name in ``hazecast.schema.TABLE_SCHEMAS``. Any data a query
writes goes to its optional ``output`` directory, or under ``spark.checkpoint.dir`` by default.

The ``*_sql`` modules contain DuckDB SQL reference implementations, which the tests use to verify
the query results.
"""
