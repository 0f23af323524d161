"""Helpers for comparing Spark results with each other and with their SQL specification."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tiffin.sources.schemas import SCHEMAS_BY_TABLE
from tiffin.specification import Specification

SPECIFICATION = Specification()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting the given SQL expressions or all columns if none."""
    return sort_rows((frame.selectExpr(*columns) if columns else frame).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by value, nulls first. Float values are ignored when ordering."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def run_sql(statement: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB against a landing folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS_BY_TABLE:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def run_spec_query(name: str, folder: str) -> list[tuple]:
    """Run the named query from the SQL specification and return its sorted rows."""
    return sort_rows(run_sql(SPECIFICATION.statement(name), folder)[1])


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a 1e-9 tolerance for floats only."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def get_final_plan(frame: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
