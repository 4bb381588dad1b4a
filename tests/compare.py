"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern), hive_partitioning=False).create_view(
            path.stem
        )
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert dict(zip(actual.schema.names, actual.schema.types)) == dict(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                TOLERANCE,
                TOLERANCE,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[field.name] != b[field.name]
            )
            raise AssertionError(
                f"{field.name} differs: got {actual_row}, expected {expected_row}"
            )


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect a small DataFrame into a dict indexed by ``keys``, which must be unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, Future]:
    """Run small Spark jobs concurrently, since a single job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}
