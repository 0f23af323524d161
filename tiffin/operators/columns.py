"""Projections and unions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, such as parsed JSON, evaluating each only once per row.

    With ``withColumns``, predicate pushdown copies an expression into every filter on its result.
    Spark does not push such filters below a generator, so a single-row generator is used instead.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(columns_struct)))


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly.

    Decimals are rounded to the declared scale. Only columns listed in ``defaults`` may be missing.
    """
    missing_cols = {
        name: F.lit(value)
        for name, value in (defaults or {}).items()
        if name not in df.columns
    }
    filled_df = df.withColumns(missing_cols) if missing_cols else df
    return filled_df.selectExpr(
        *[
            f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
