"""Compare a job's output with the result of a DuckDB query over the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, source_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, source_dir: str | Path) -> int:
    """Assert that columns, types and rows match the query in any row order; return the row count."""
    found = df.toArrow()
    expected = run_sql(query, source_dir)
    assert _column_types(found) == _column_types(expected)
    found_rows = _sorted_rows(found)
    expected_rows = _sorted_rows(expected)
    for found_row, expected_row in zip(found_rows, expected_rows):
        if not all(map(_values_equal, found_row, expected_row)):
            raise AssertionError(f"found    {found_row}\nexpected {expected_row}")
    assert len(found_rows) == len(expected_rows)
    return len(found_rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sorted_rows(df.select(*(columns or df.columns)).toArrow())


def collect_by_nid(df: DataFrame, *columns: str) -> dict:
    """Map each card number (``nid``), which must be unique, to its value or tuple of values."""
    rows = collect_sorted_rows(df, "nid", *columns)
    values_by_nid = {
        nid: tuple(values) if len(values) > 1 else values[0] for nid, *values in rows
    }
    assert len(values_by_nid) == len(rows)
    return values_by_nid


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        rounded = (
            round(value, 7) if isinstance(value, float) else value for value in row
        )
        return [() if value is None else (value,) for value in rounded]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
