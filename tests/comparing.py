"""Helpers for comparing Spark results with their reference SQL, run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from forumweave.definitions import definition


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return pa.table(connection.sql(query))


def reference_rows(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, definition(name)).to_pylist()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by value for a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: pa.Table, *, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _schema_signature(actual_table) == _schema_signature(expected)
    actual_rows, expected_rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual_table, expected)
    )
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_struct(data_type):
        return str([(field.name, _type_name(field.type)) for field in data_type])
    if pa.types.is_nested(data_type):
        return f"array<{_type_name(data_type.value_type)}>"
    return str(data_type).replace("large_", "").replace("_view", "")


def _sort_key(row: tuple) -> list:
    exact_values = [value for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return [
        (0, value, "") if isinstance(value, int | float) else (1, 0, str(value))
        for value in exact_values + float_values
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
