"""Jobs that load the detail layer from populated staging tables."""

from functools import partial

from pyspark.sql import DataFrame

from tiffin.detail import loads
from tiffin.detail.loads import Loaded
from tiffin.session import run_concurrently, create_local_df
from tiffin.storage import tables
from tiffin.storage.progress import ProgressTracker
from tiffin.storage.warehouse import Warehouse

_DELIVERY_TABLES = (tables.DM_COURIERS, tables.DM_DELIVERIES)

_DETAIL_REPORT_SCHEMA = "table_name string, upserts bigint, rows_stored bigint"
_DELIVERY_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_inserted bigint, rows_changed bigint, "
    "rows_rejected bigint, rows_after bigint"
)


def load_dimensions(warehouse: Warehouse, strict: bool = False) -> list[Loaded]:
    """Incrementally load all detail tables except the fact table, parents before children.

    Only staging rows written since the last successful run are parsed. The watermark is committed
    last, so a run that fails between tables can be rerun and will assign the same ids.
    """
    progress = ProgressTracker(warehouse, "dimensions")
    # Read menus first so that every restaurant they reference is included in the load below.
    menus_df = progress.unread(tables.STG_RESTAURANTS)
    results = loads.load_order_parents(warehouse, progress.unread, strict)
    pending_orders = loads.orders_due(warehouse, progress.unread)
    results += run_concurrently(
        warehouse.spark,
        lambda: loads.load_products(warehouse, menus_df),
        lambda: loads.load_orders(warehouse, pending_orders),
    )
    progress.finish()
    return results


def load_detail_layer(warehouse: Warehouse, strict: bool = False) -> list[Loaded]:
    """Run ``load_dimensions``, then load the fact table from new events and pending items."""
    progress = ProgressTracker(warehouse, "sales")
    results, payment_items = run_concurrently(
        warehouse.spark,
        lambda: load_dimensions(warehouse, strict),
        lambda: loads.parse_payments(progress.unread(tables.STG_EVENTS)),
    )
    pending_items = loads.items_due(warehouse, progress.unread)
    results.append(loads.load_items(warehouse, payment_items, pending_items, strict))
    progress.finish()
    return results


def run_detail_layer(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Load the detail layer and report accepted and stored row counts for order system tables."""

    def build_report_row(result: Loaded) -> tuple:
        return (
            result.table.short_name,
            result.accepted.count(),
            warehouse.read(result.table).count(),
        )

    results = load_detail_layer(warehouse, strict)
    order_results = [
        result for result in results if result.table not in _DELIVERY_TABLES
    ]
    report_rows = run_concurrently(
        warehouse.spark,
        *[partial(build_report_row, result) for result in order_results]
    )
    return create_local_df(warehouse.spark, report_rows, _DETAIL_REPORT_SCHEMA)


def run_delivery_detail(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Merge all staged couriers and then all staged deliveries, and report what changed."""

    def build_report_row(result: Loaded) -> tuple:
        rows_after = warehouse.read(result.table).count()
        inserted = result.written.inserted
        updated = result.written.updated
        rejected = 0 if result.rejected is None else result.rejected.count()
        return (
            result.table.short_name,
            rows_after - inserted,
            inserted,
            updated,
            rejected,
            rows_after,
        )

    results = (
        loads.load_couriers(warehouse, warehouse.read(tables.STG_COURIERS)),
        loads.load_deliveries(warehouse, warehouse.read(tables.STG_DELIVERIES), strict),
    )
    report_rows = run_concurrently(
        warehouse.spark, *[partial(build_report_row, result) for result in results]
    )
    return create_local_df(warehouse.spark, report_rows, _DELIVERY_REPORT_SCHEMA)
