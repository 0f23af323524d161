"""End-to-end jobs from raw sources to marts.

Every step is an idempotent upsert, so a job that fails in any layer can safely be rerun.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.detail.star import SourceStar, StoredStarSchema
from tiffin.functions.money import sum_money
from tiffin.marts import payout_files
from tiffin.marts.courier_ledger import courier_ledger, refresh_ledger
from tiffin.marts.payout_journal import PAYOUT_JOURNAL, record_period_close
from tiffin.marts.settlement import refresh_settlement
from tiffin.plans.detail import load_detail_layer
from tiffin.session import Scratch, run_concurrently, create_local_df
from tiffin.sources import schemas
from tiffin.sources.landing import Sources
from tiffin.staging.loads import stage_sources
from tiffin.storage import tables
from tiffin.storage.warehouse import Warehouse

# Raw source tables that feed the detail layer.
DETAIL_SOURCES = (
    *schemas.DOCUMENT_TABLES,
    "courier_pages",
    "delivery_pages",
    "bonus_outbox",
)


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing tables in all three layers so they can be read before the first load."""
    table_defs = (tables.LOAD_CURSORS, *tables.ALL_LAYER_TABLES)
    run_concurrently(
        warehouse.spark, *[partial(warehouse.create, table) for table in table_defs]
    )


def compact_tables(warehouse: Warehouse) -> DataFrame:
    """Compact each modified partition and return the directories eligible for cleanup."""
    table_defs = (tables.ORDER_HEADERS, *tables.ALL_LAYER_TABLES)
    run_concurrently(
        warehouse.spark, *[partial(warehouse.compact, table) for table in table_defs]
    )
    expired_dirs = warehouse.expired_folders() + payout_files.list_expired_exports(
        warehouse
    )
    return create_local_df(warehouse.spark, zip(expired_dirs), "expired_folder string")


def settle_restaurants(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Refresh the settlement mart. ``rebuild`` also recomputes days that are already settled."""
    refresh_settlement(warehouse, StoredStarSchema(warehouse), rebuild)


def settle_couriers(warehouse: Warehouse) -> None:
    """Recompute the courier ledger from the detail layer, for all months."""
    refresh_ledger(warehouse, StoredStarSchema(warehouse))


def refresh_warehouse(sources: Sources, warehouse: Warehouse) -> None:
    """Incrementally stage all nine sources, then load the detail layer and refresh the marts."""
    with Scratch():
        stage_sources(sources, warehouse)
        load_detail_layer(warehouse)
        mart_tasks = (
            partial(settle_restaurants, warehouse),
            partial(settle_couriers, warehouse),
        )
        run_concurrently(warehouse.spark, *mart_tasks)


def close_courier_month(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Refresh and export the courier ledger, and return the payout files' control totals."""
    with Scratch():
        stage_sources(sources, warehouse, DETAIL_SOURCES)
        load_detail_layer(warehouse)
        settle_couriers(warehouse)
    exports = payout_files.write_payout_files(warehouse)
    return payout_files.compute_control_totals(
        payout_files.read_payout_files(warehouse.spark, exports)
    )


def pay_couriers(
    sources: Sources, warehouse: Warehouse, number: int, as_of: datetime | None = None
) -> DataFrame:
    """Record period close ``number`` in the payout journal and return its monthly transfer totals.

    The close reads rows dated before ``as_of`` and covers the months that have ended by then.
    Without ``as_of``, it includes all rows and months.
    """
    with Scratch():
        record_period_close(
            warehouse,
            courier_ledger(SourceStar.known_at(sources, as_of)),
            number,
            as_of,
        )
    entries_df = warehouse.read(PAYOUT_JOURNAL, partitions=[number])
    return entries_df.groupBy("settlement_year", "settlement_month").agg(
        F.count("*").alias("couriers"), sum_money("transfer")
    )
