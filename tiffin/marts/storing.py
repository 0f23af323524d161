"""Helpers for writing marts to the warehouse."""

import logging

from pyspark.sql import DataFrame

from tiffin.storage.warehouse import Table, Warehouse, WriteResult

log = logging.getLogger(__name__)


def upsert_mart(
    warehouse: Warehouse,
    mart: Table,
    df: DataFrame,
    retractions_df: DataFrame | None = None,
) -> WriteResult:
    """Upsert a mart at its grain. Empty input logs a warning, as it may mean a stalled source."""
    result = warehouse.upsert(mart, df, retractions_df)
    if result.offered:
        log.info(
            "%s: %d new or changed rows loaded",
            mart.name,
            result.inserted + result.updated,
        )
    else:
        log.warning("%s: no rows were loaded", mart.name)
    return result
