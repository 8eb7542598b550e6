"""Compare Spark results with each other and with their SQL definitions."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lapforge.definitions import render_definition
from lapforge.sources.inputs import INPUT_SCHEMAS

Result = DataFrame | pa.Table


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in a data directory."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.sql(statement).to_arrow_table()


@cache
def defined(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against a data directory and cache the result."""
    return run_sql(render_definition(name), data_dir)


def to_arrow(result: Result) -> pa.Table:
    """Convert the result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return pa.table(columns, names=table.column_names)


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_dicts(result: Result) -> list[dict]:
    """Collect the rows as dictionaries."""
    return to_arrow(result).to_pylist()


def collect_tuples(result: Result, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = to_arrow(result)
    return _sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_single_row(result: Result) -> dict:
    """Collect a result that must have exactly one row and return that row as a dictionary."""
    (row,) = collect_dicts(result)
    return row


def assert_results_equal(actual: Result, expected: Result) -> None:
    """Assert that columns, types and rows match, ignoring order and floating-point rounding."""
    actual, expected = to_arrow(actual), to_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        collect_tuples(actual, *names), collect_tuples(expected, *names)
    ):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(names, actual_row, expected_row)
            if not _values_equal(a, b)
        }
        assert not mismatches, f"{mismatches} in {dict(zip(names, actual_row))}"


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: "list" if pa.types.is_list(field.type) else str(field.type)
        for field in table.schema
    }


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sorted(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
