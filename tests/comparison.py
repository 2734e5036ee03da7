"""Helpers for comparing job output with a reference SQL query run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, order and types match and that the rows are equal as multisets."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in result.dtypes
    ]
    assert actual_schema == [
        (n, str(t).lower()) for n, t in zip(expected.columns, expected.types)
    ]

    actual_rows = Counter(map(tuple, result.collect()))
    expected_rows = Counter(expected.fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus: {extra[:3]}, missing: {missing[:3]}"
