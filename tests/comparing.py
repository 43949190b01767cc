"""Helpers for comparing Spark results with reference SQL and plain Python values."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return connection.sql(sql).to_arrow_table()


def to_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows of a table as tuples, with timezone-aware timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: pa.Table | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual_rows = sorted(to_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, wanted {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, wanted {_get_column_types(expected)}"
    assert_rows_equal(actual, to_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot misalign rows."""
    exact_key = [
        "float" if isinstance(value, float) else _to_sort_string(value) for value in row
    ]
    float_key = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact_key, float_key


def _to_sort_string(value) -> str:
    return repr(value.timestamp() if hasattr(value, "timestamp") else value)
