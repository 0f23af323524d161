"""Trial runs of the entry points, each loading a landing directory into a temporary warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.marts.payout_journal import PAYOUT_JOURNAL
from tiffin.plans.detail import load_detail_layer, run_delivery_detail, run_detail_layer
from tiffin.plans.refresh import (
    DETAIL_SOURCES,
    close_courier_month,
    pay_couriers,
    refresh_warehouse,
)
from tiffin.plans.staging import (
    run_bonus_staging,
    run_delivery_staging,
    run_order_staging,
)
from tiffin.quality.integrity import check_integrity
from tiffin.sources.landing import Sources
from tiffin.staging.loads import stage_sources
from tiffin.storage import tables
from tiffin.storage.cursors import import_cursors
from tiffin.storage.warehouse import Warehouse

MONTHLY_CLOSES = (
    datetime(2024, 1, 2),
    datetime(2024, 2, 2),
    datetime(2024, 3, 2),
    None,
)


def bonus_staging_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume the loyalty loads from the landed cursors; report rows read, rejected and stored."""
    sources = Sources(spark, source_dir)
    return run_bonus_staging(sources, _create_warehouse_with_cursors(sources))


def order_staging_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume the document loads from the landed cursors; report rows read and stored."""
    sources = Sources(spark, source_dir)
    return run_order_staging(sources, _create_warehouse_with_cursors(sources))


def delivery_staging_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the staging outcomes for all pages and records of the three feeds."""
    return run_delivery_staging(Sources(spark, source_dir), Warehouse.scratch(spark))


def delivery_detail_report(
    spark: SparkSession,
    source_dir: str,
    previous_run_ts: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Report courier and delivery table changes from pages fetched since ``previous_run_ts``."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    for snapshot in (sources.before(previous_run_ts), sources):
        stage_sources(snapshot, warehouse, ["courier_pages", "delivery_pages"])
        report_df = run_delivery_detail(warehouse)
    return report_df


def detail_layer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the rows an initial load accepts and stores in the dimension and fact tables."""
    warehouse = Warehouse.scratch(spark)
    stage_sources(Sources(spark, source_dir), warehouse, DETAIL_SOURCES)
    return run_detail_layer(warehouse)


def twice_refreshed_settlement(
    spark: SparkSession,
    source_dir: str,
    previous_run_ts: datetime = datetime(2024, 3, 2),
) -> DataFrame:
    """Return the settlement mart after refreshing as of ``previous_run_ts``, then with all data."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_warehouse(sources.before(previous_run_ts), warehouse)
    refresh_warehouse(sources, warehouse)
    return warehouse.read(tables.SETTLEMENT_REPORT)


def month_close_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the control totals of the courier payout files."""
    return close_courier_month(Sources(spark, source_dir), Warehouse.scratch(spark))


def payout_journal(
    spark: SparkSession,
    source_dir: str,
    closes: Sequence[datetime | None] = MONTHLY_CLOSES,
) -> DataFrame:
    """Return each close's payouts and clawbacks per courier and month as late data arrives."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    for close_number, as_of in enumerate(closes, start=1):
        pay_couriers(sources, warehouse, close_number, as_of)
    return warehouse.read(PAYOUT_JOURNAL)


def integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the unique and foreign key constraints of a freshly loaded detail layer."""
    warehouse = Warehouse.scratch(spark)
    stage_sources(Sources(spark, source_dir), warehouse, DETAIL_SOURCES)
    load_detail_layer(warehouse)
    return check_integrity(warehouse, tables.DETAIL_TABLES)


def _create_warehouse_with_cursors(sources: Sources) -> Warehouse:
    warehouse = Warehouse.scratch(sources.spark)
    import_cursors(warehouse, sources.read("load_cursors"))
    return warehouse
