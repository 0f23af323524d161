"""Check stored tables for the key constraints that a database would enforce on write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.operators.columns import union_all
from tiffin.storage import tables
from tiffin.storage.warehouse import Table, Warehouse


def check_integrity(
    warehouse: Warehouse, checked: Sequence[Table] = tables.ALL_LAYER_TABLES
) -> DataFrame:
    """Count the rows that violate each business key, surrogate key and foreign key constraint.

    The loads satisfy these constraints by construction. A violation means that a table had
    concurrent writers, or that files were lost or manually restored.
    """
    results = []
    for table in checked:
        df = warehouse.read(table)
        unique_keys = {"unique_key": table.key} | (
            {"unique_id": ("id",)} if table.surrogate else {}
        )
        for rule, columns in unique_keys.items():
            is_invalid = " OR ".join(
                ["count > 1", *[f"{name} IS NULL" for name in columns]]
            )
            results.append(
                _summarise_check(table, rule, df.groupBy(*columns).count(), is_invalid)
            )
    for child, column, parent in tables.FOREIGN_KEYS:
        if child in checked:
            parent_ids = (
                warehouse.read(parent)
                .selectExpr(f"id AS {column}", "true AS known")
                .distinct()
            )
            fk_counts = (
                warehouse.read(child)
                .groupBy(column)
                .count()
                .join(parent_ids, column, "left")
            )
            results.append(
                _summarise_check(child, f"known_{column}", fk_counts, "known IS NULL")
            )
    return union_all(results)


def _summarise_check(
    table: Table, rule: str, key_counts: DataFrame, is_invalid: str
) -> DataFrame:
    return key_counts.selectExpr(
        f"'{table.short_name}' AS table_name",
        f"'{rule}' AS rule",
        "coalesce(sum(count), 0) AS rows_checked",
        f"coalesce(sum(count) FILTER (WHERE {is_invalid}), 0) AS violations",
    )
