"""Helpers for comparing DataFrames with SQL results and hand-computed expected rows."""

import csv
import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        return pa.table(connection.sql(sql).arrow())


def read_json(export_dir: Path) -> list[dict]:
    """Read the records of a JSON Lines export in file order."""
    return [
        json.loads(line)
        for part in sorted(export_dir.glob("part-*"))
        for line in part.read_bytes().splitlines()
    ]


def read_csv(export_dir: Path) -> list[dict]:
    """Read the records of a CSV export in file order. Each file must start with a byte-order mark."""
    records = []
    for part in sorted(export_dir.glob("part-*")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            assert csv_file.read(1) == "\N{BYTE ORDER MARK}"
            records += csv.DictReader(csv_file)
    return records


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 3e-8
) -> None:
    """Assert that rows match in any order. Floats may differ by ``tolerance`` (absolute) or 1e-12 (relative)."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            matches = len(row) == len(expected_row) and all(
                _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
            )
            assert matches, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the output of a DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"found {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows(actual, to_sorted_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return actual == expected
