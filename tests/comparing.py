"""Compare results regardless of row order, allowing for floating-point summation order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.sources.datasets import TABLES, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data folder."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(table_path(data_dir, name)).create(name)
        return conn.sql(statement).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps converted to naive UTC."""
    rows = _to_arrow_table(result).to_pylist()
    return [
        {name: _strip_timezone(value) for name, value in row.items()} for row in rows
    ]


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, selecting only ``columns`` if given."""
    return _sort_rows(
        tuple(row[name] for name in columns or row) for row in records(result)
    )


def data_files(folder: Path) -> set[Path]:
    """Find a folder's Parquet files recursively. Spark gives every file it writes a unique name."""
    return set(folder.rglob("*.parquet"))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    left = _to_arrow_table(actual)
    right = _to_arrow_table(expected)
    assert _get_column_types(left) == _get_column_types(
        right
    ), f"{_get_column_types(left)} is not {_get_column_types(right)}"
    assert_same_rows(to_sorted_tuples(left), to_sorted_tuples(right))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _strip_timezone(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None or value != value:
            return (1, value is None)
        if isinstance(value, list):
            return (0, [sort_key(item) for item in value])
        return (0, float(f"{value:.9g}") if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
