"""Helpers for comparing Spark results with DuckDB and pure-Python reference implementations."""

from __future__ import annotations

import hashlib
import math
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chattergauge.queries.statements import load_statements


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        return conn.sql(statement).to_arrow_table()


def _sort_key(value: object) -> str:
    """Return a sort key that ignores floats, so rounding errors cannot affect row order."""
    if isinstance(value, (list, tuple)):
        return repr([_sort_key(item) for item in value])
    return "" if isinstance(value, float) else ascii(str(value))


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    sorted_tables = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables, strict=True):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


@cache
def stated_result(name: str, data_dir: str) -> pa.Table:
    """Return the result of running the named reference `.sql` file on the tables in `data_dir`."""
    return run_duckdb_query(load_statements()[name], data_dir)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall("[a-z0-9_]+", (text or "").lower())


def first_hash_byte(text: str) -> int:
    return hashlib.sha256(text.encode()).digest()[0]


def assert_matches_reference(actual: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(actual.toArrow(), stated_result(name, data_dir))
