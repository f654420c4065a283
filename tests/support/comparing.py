"""Helpers for comparing Spark output with DuckDB query results."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.statements import prepend_shared_ctes

# String columns whose formatting may vary, so they are parsed before comparison.
_COLUMN_PARSERS = {"message": json.loads, "request": json.loads, "ignore_field": float}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, cte_names: str, statement: str) -> list[dict]:
    """Run a statement with the shared CTEs in ``cte_names`` prepended and return its rows."""
    return run_sql(
        data_dir, prepend_shared_ctes(f"-- uses: {cte_names}\n{statement}")
    ).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in sorted order. Timestamps are in UTC regardless of the process time zone."""
    table = _sort_table((df.select(*columns) if columns else df).toArrow())
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names, actual.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for i, values in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(
                    name, *values
                ), f"{name}: {values} in {actual.take([i]).to_pylist()}"


def list_data_files(directory: str | Path) -> set[Path]:
    """Return all Parquet files under ``directory``. A rewritten file gets a new name."""
    return set(Path(directory).rglob("*.parquet"))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort ``table`` by its comparable columns, with floats last as rounding can affect them."""
    sort_keys = [
        field
        for field in table.schema
        if field.name not in _COLUMN_PARSERS and not pa.types.is_nested(field.type)
    ]
    sort_keys.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _values_match(column: str, actual: object, expected: object) -> bool:
    if (
        isinstance(actual, str)
        and isinstance(expected, str)
        and column in _COLUMN_PARSERS
    ):
        actual = _COLUMN_PARSERS[column](actual)
        expected = _COLUMN_PARSERS[column](expected)
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
