"""Change detection for upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_TYPE_COL = "_change"
INSERTED = "inserted"
UPDATED = "updated"
REMOVED = "removed"


def build_merge_source(
    batch_df: DataFrame,
    key_cols: Sequence[str],
    retractions_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key in ``batch_df`` or ``retractions_df``, flagged with its origin."""
    upserts_df = batch_df.selectExpr("*", "true AS _offered")
    if retractions_df is None:
        return upserts_df.selectExpr("*", "cast(NULL AS boolean) AS _retracted")
    retracted_keys_df = (
        retractions_df.select(*key_cols)
        .distinct()
        .selectExpr("*", "true AS _retracted")
    )
    return upserts_df.join(retracted_keys_df, list(key_cols), "full")


def find_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``source_df`` that insert, update or delete a row in ``target_df``.

    ``source_df`` comes from ``build_merge_source``; both inputs have one row per non-null key.
    Column ``_change`` holds the change type and struct ``_stored`` holds the replaced row. A
    source row overwrites the target row if it differs or, given ``version_cols``, if its version
    is higher; in that case no other target column is read. Retracting a key invalidates its target
    row: a batch row of any version replaces it, and if there is none it is deleted.
    """
    key_cols = list(key_cols)
    excluded_cols = {*key_cols, "_offered", "_retracted"}
    compare_cols = [
        f"`{name}`"
        for name in version_cols or source_df.columns
        if name not in excluded_cols
    ]
    is_unchanged = (
        " AND ".join(f"{name} <=> _stored.{name}" for name in compare_cols) or "true"
    )
    target_version = ", ".join(f"_stored.{name}" for name in version_cols)
    is_stale = (
        f"struct({', '.join(version_cols)}) < struct({target_version})"
        if version_cols
        else "false"
    )

    change_type_sql = f"""CASE
        WHEN _stored.{key_cols[0]} IS NULL THEN if(_offered, '{INSERTED}', NULL)
        WHEN _offered IS NULL THEN '{REMOVED}'
        WHEN _retracted IS NULL AND {is_stale} THEN NULL
        WHEN NOT ({is_unchanged}) THEN '{UPDATED}'
    END"""
    return (
        source_df.join(
            target_df.select(*key_cols, F.struct("*").alias("_stored")),
            key_cols,
            "left",
        )
        .withColumn(CHANGE_TYPE_COL, F.expr(change_type_sql))
        .filter(f"{CHANGE_TYPE_COL} IS NOT NULL")
        .drop("_offered", "_retracted")
    )
