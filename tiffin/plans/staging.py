"""Staging jobs for the source systems. Each returns one report row per table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tiffin.session import create_local_df
from tiffin.sources import schemas
from tiffin.sources.landing import Sources
from tiffin.staging import documents, feeds, loyalty
from tiffin.staging.loads import stage_and_report
from tiffin.storage.warehouse import Warehouse


def run_bonus_staging(
    sources: Sources,
    warehouse: Warehouse,
    names: Iterable[str] = schemas.LOYALTY_TABLES,
    batch_size: int | None = None,
) -> DataFrame:
    """Incrementally stage ranks, accounts and events, or only the tables in ``names``."""
    report_rows = stage_and_report(sources, warehouse, names, batch_size)
    return create_local_df(warehouse.spark, report_rows, loyalty.REPORT_COLUMNS)


def run_order_staging(
    sources: Sources,
    warehouse: Warehouse,
    names: Iterable[str] = schemas.DOCUMENT_TABLES,
    batch_size: int | None = None,
) -> DataFrame:
    """Incrementally stage restaurant, user and order documents, or only the tables in ``names``."""
    report_rows = stage_and_report(sources, warehouse, names, batch_size)
    return create_local_df(warehouse.spark, report_rows, documents.REPORT_SCHEMA)


def run_delivery_staging(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Stage the restaurant and courier lists, then the deliveries that reference them."""
    parent_sources = [feeds.FEED_RESTAURANTS.source, feeds.COURIERS.source]
    report_rows = stage_and_report(sources, warehouse, parent_sources)
    report_rows += stage_and_report(sources, warehouse, [feeds.DELIVERIES.source])
    return create_local_df(warehouse.spark, report_rows, feeds.REPORT_COLUMNS)
