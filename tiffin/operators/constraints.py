"""Row and key constraints, which Parquet does not enforce."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A single-column constraint. ``broken_when`` is the SQL predicate that matches violations."""

    column: str
    name: str
    broken_when: str


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(column, "not_null", f"{column} IS NULL")


def non_negative(column: str) -> Rule:
    """Require the column's non-null values to be at least 0."""
    return Rule(column, "non_negative", f"{column} < 0")


def max_length(column: str, max_chars: int) -> Rule:
    """Require the column's non-null values to have at most ``max_chars`` characters."""
    return Rule(column, "max_length", f"length({column}) > {max_chars}")


def any_violation_condition(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate matching rows that violate at least one rule."""
    return " OR ".join(rule.broken_when for rule in rules)


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return ``column:rule`` for the first rule a row violates, or null if the row is valid."""
    return F.coalesce(
        *[
            F.when(F.expr(rule.broken_when), f"{rule.column}:{rule.name}")
            for rule in rules
        ]
    )


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per rule it violates, adding ``column_name`` and ``rule``."""
    violations_sql = ", ".join(
        f"if({condition}, struct('{column}' AS column_name, '{name}' AS rule), NULL)"
        for column, name, condition in rules
    )
    return df.filter(any_violation_condition(rules)).selectExpr(
        "*", f"inline(array_compact(array({violations_sql})))"
    )


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that violate a unique key, as ``key_value`` and ``row_count``."""
    return _count_by_key(df, column).filter("row_count > 1")


def find_orphan_keys(df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that violate a foreign key, as ``key_value`` and ``row_count``."""
    parent_keys_df = parent_df.selectExpr(f"{column} AS key_value")
    return _count_by_key(df, column).join(parent_keys_df, "key_value", "left_anti")


def _count_by_key(df: DataFrame, column: str) -> DataFrame:
    keys_df = df.selectExpr(f"{column} AS key_value").filter("key_value IS NOT NULL")
    return keys_df.groupBy("key_value").agg(F.count("*").alias("row_count"))
