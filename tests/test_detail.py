"""Test initial and incremental loads of the detail layer. Malformed input is synthetic."""

from decimal import Decimal

import pytest

from tests.support import landings
from tests.support.landings import (
    delivery,
    make_menu_item,
    event,
    minutes_after_base,
    order,
    make_api_page,
    version,
)
from tests.support.results import rows_of
from tiffin import Sources, Warehouse
from tiffin.detail import order_intake
from tiffin.detail.queries import order_surrogates
from tiffin.detail.star import SourceStar, StoredStarSchema
from tiffin.plans.detail import load_detail_layer
from tiffin.plans.refresh import DETAIL_SOURCES
from tiffin.quality.integrity import check_integrity
from tiffin.staging.loads import stage_sources
from tiffin.storage import tables

CHECKED_TABLES = (
    *tables.DETAIL_TABLES,
    tables.ORDER_REJECTS,
    tables.SALES_ORPHANS,
    tables.REJECTED_DELIVERIES,
)


def make_next_day_dataset():
    """Build the small dataset plus late-arriving parent records and updates to existing rows."""
    raw_tables = landings.make_small_dataset()
    next_day_ts = minutes_after_base(24 * 60)
    raw_tables["user_docs"].append(version(3, "uX", next_day_ts))
    raw_tables["restaurant_docs"].append(
        version(4, "r1", next_day_ts, name="Basta", menu=[make_menu_item("pX", "1")])
    )
    raw_tables["order_docs"].append(
        order(10, "o5", "CLOSED", "2022-11-06 12:00:00", update_ts=next_day_ts)
    )
    records = [
        delivery("d5", "o5"),
        delivery("d8", "o8"),
        delivery("d1", "o9", "c3"),
        delivery("d0", "o1", "c2"),
        delivery("d2", "o2", "c3", bill="n/a"),
    ]
    raw_tables["delivery_pages"].append(make_api_page(2, records))
    return raw_tables


@pytest.fixture(scope="module")
def two_loads(spark, small_sources, tmp_path_factory):
    """Run an initial load followed by an incremental load.

    Return the warehouse, table snapshots from the initial load, and the incremental load's results
    by table.
    """
    root = tmp_path_factory.mktemp("two-loads")
    warehouse = Warehouse(spark, str(root / "warehouse"))
    stage_sources(small_sources, warehouse, DETAIL_SOURCES)
    load_detail_layer(warehouse)
    initial_snapshots = {table: warehouse.read(table) for table in CHECKED_TABLES}
    next_day_sources = Sources(
        spark, landings.write_landing(root / "later", make_next_day_dataset())
    )
    stage_sources(next_day_sources, warehouse, DETAIL_SOURCES)
    return (
        warehouse,
        initial_snapshots,
        {load.table: load for load in load_detail_layer(warehouse)},
    )


def test_rejected_orders_report_first_failed_check(two_loads):
    _, initial_snapshots, _ = two_loads
    assert rows_of(initial_snapshots[tables.DM_ORDERS], "order_key") == [
        ("o1",),
        ("o2",),
        ("o3",),
        ("o4",),
    ]
    assert rows_of(initial_snapshots[tables.ORDER_REJECTS]) == [
        ("o5", "no_status", "OPEN", None),
        ("o6", "no_restaurant", "rX", None),
        ("o7", "no_timestamp", "", None),
        ("o8", "no_user", "uX", None),
        ("o9", "no_courier", "", None),
    ]


def test_corrections_overwrite_and_orphans_are_reported(two_loads):
    _, initial_snapshots, _ = two_loads
    assert rows_of(
        initial_snapshots[tables.FCT_PRODUCT_SALES], "event_id", "total_sum"
    ) == [
        (1, 200),
        (1, 250),
        (3, 100),
        (4, 250),
        (5, Decimal("2999.94")),
    ]
    orphans = rows_of(initial_snapshots[tables.SALES_ORPHANS], "event_id", "reason")
    assert orphans == [(5, "unknown_product"), (6, "unknown_order")]


def test_pending_orders_and_sales_load_after_parent_records_arrive(two_loads):
    warehouse, _, _ = two_loads
    assert rows_of(warehouse.read(tables.ORDER_REJECTS), "order_key") == [
        ("o6",),
        ("o7",),
    ]
    assert warehouse.read(tables.SALES_ORPHANS).isEmpty()
    assert warehouse.read(tables.FCT_PRODUCT_SALES).count() == 7


def test_delivery_changes_update_courier_of_unchanged_order(two_loads):
    warehouse, _, _ = two_loads
    courier_by_order = dict(
        rows_of(StoredStarSchema(warehouse).orders, "order_key", "courier_id")
    )
    assert (courier_by_order["o1"], courier_by_order["o9"]) == ("c2", "c3")


def test_incremental_load_does_not_delete_rows(two_loads):
    warehouse, _, _ = two_loads
    prices = dict(
        rows_of(warehouse.read(tables.DM_PRODUCTS), "product_id", "product_price")
    )
    assert prices == {"p1": 100, "p2": 250, "p3": 999, "pX": 1}
    courier_by_delivery = dict(
        rows_of(warehouse.read(tables.DM_DELIVERIES), "delivery_id", "courier_id")
    )
    assert courier_by_delivery["d2"] == "c1"
    rejected = rows_of(
        warehouse.read(tables.REJECTED_DELIVERIES), "delivery_id", "reason"
    )
    assert rejected == [("d2", "sum:not_null")]


@pytest.mark.parametrize(
    "table",
    [table for table in tables.DETAIL_TABLES if table.surrogate],
    ids=lambda table: table.name,
)
def test_surrogate_keys_are_stable_across_loads(two_loads, table):
    warehouse, initial_snapshots, _ = two_loads
    initial_keys = set(rows_of(initial_snapshots[table], "id", *table.key))
    assert initial_keys
    assert initial_keys <= set(rows_of(warehouse.read(table), "id", *table.key))


def test_order_surrogate_keys_increase_across_loads(spark, messy_sources):
    keys = order_surrogates(spark, messy_sources.folder).collect()
    first_load_keys = [key for key in keys if key.first_load == 1]
    second_load_keys = [key for key in keys if key.first_load == 2]

    assert len({key.id for key in keys}) == len(keys)
    assert all(key.id == key.first_id >= 1 for key in first_load_keys)
    assert all(key.first_id is None for key in second_load_keys)
    assert min(key.id for key in second_load_keys) > max(
        key.id for key in first_load_keys
    )


def test_reload_is_idempotent(two_loads):
    warehouse, _, _ = two_loads
    previous_loads = [warehouse.last_load(table) for table in tables.DETAIL_TABLES]
    load_detail_layer(warehouse)
    assert [
        warehouse.last_load(table) for table in tables.DETAIL_TABLES
    ] == previous_loads


def test_incremental_load_processes_only_potentially_changed_rows(two_loads):
    _, _, incremental_results = two_loads
    orders_result = incremental_results[tables.DM_ORDERS]
    assert rows_of(orders_result.accepted, "order_key") == [
        ("o1",),
        ("o5",),
        ("o8",),
        ("o9",),
    ]
    assert orders_result.rejected.isEmpty()
    assert rows_of(incremental_results[tables.DM_PRODUCTS].accepted, "product_id") == [
        ("pX",)
    ]
    assert rows_of(
        incremental_results[tables.FCT_PRODUCT_SALES].accepted, "event_id"
    ) == [(5,), (6,)]


def test_integrity_check_detects_duplicate_keys_and_dangling_foreign_keys(
    two_loads, warehouse
):
    _, initial_snapshots, _ = two_loads
    products_df = initial_snapshots[tables.DM_PRODUCTS].drop("id")
    warehouse.replace(
        tables.DM_PRODUCTS, products_df.union(products_df.filter("product_id = 'p1'"))
    )

    assert rows_of(check_integrity(warehouse, [tables.DM_PRODUCTS])) == [
        ("dm_products", "known_restaurant_sk", 4, 4),
        ("dm_products", "unique_id", 4, 0),
        ("dm_products", "unique_key", 4, 2),
    ]


def test_intake_history_recovers_from_failure_between_table_writes(
    land, small_sources, warehouse, stopping_at
):
    order_intake.replay_runs(small_sources, warehouse, [None])
    next_day_orders_df = (
        SourceStar(land(**make_next_day_dataset()))
        .computing_once("screened_orders")
        .screened_orders
    )
    with stopping_at(order_intake.PENDING_ORDERS.name):
        order_intake.record_run(warehouse, next_day_orders_df, run=2)
    order_intake.record_run(warehouse, next_day_orders_df, run=2)

    history = rows_of(order_intake.get_intake_history(warehouse))
    assert len(history) == 9
    assert ("o2", 1, None, 1) in history
    assert ("o7", 1, "no_timestamp", None) in history
    assert ("o8", 1, "no_user", 2) in history
    assert rows_of(warehouse.read(order_intake.PENDING_ORDERS), "order_key") == [
        ("o6",),
        ("o7",),
    ]
