"""Table definitions for the staging, detail and mart layers, and their quarantine tables."""

from tiffin.sources import schemas
from tiffin.storage.warehouse import (
    Partitioning,
    Table,
    partition_by_month,
    partition_by_value,
)

LOAD_CURSORS = Table("stg.srv_wf_settings", schemas.LOAD_CURSORS, key=("workflow_key",))

BY_SETTLEMENT_MONTH = Partitioning(
    "settlement_year * 100 + settlement_month", ("settlement_year", "settlement_month")
)


def _document_table(name: str, partitioning: Partitioning | None = None) -> Table:
    return Table(
        name,
        "object_id string, object_value string, update_ts timestamp_ntz, change_id bigint",
        key=("object_id",),
        surrogate=True,
        version=("update_ts", "change_id"),
        partitioning=partitioning,
    )


def _feed_table(
    name: str, key: str, columns: str, partitioning: Partitioning | None = None
) -> Table:
    return Table(
        name,
        f"{key} string, {columns}, update_ts timestamp_ntz, page_id bigint, position int",
        key=(key,),
        surrogate=True,
        version=("page_id", "position"),
        partitioning=partitioning,
    )


def _ledger_table(name: str, money_type: str) -> Table:
    measures = {
        "orders_count": "bigint",
        "orders_total_sum": money_type,
        "rate_avg": "double",
        "order_processing_fee": money_type,
        "courier_order_sum": money_type,
        "courier_tips_sum": money_type,
        "courier_reward_sum": money_type,
    }
    return Table(
        name,
        "courier_id string, courier_name string, settlement_year int, settlement_month int, "
        + ", ".join(f"{column} {data_type}" for column, data_type in measures.items()),
        key=("courier_id", "settlement_year", "settlement_month"),
        surrogate=True,
        defaults=dict.fromkeys(measures, 0),
        partitioning=BY_SETTLEMENT_MONTH,
        keeps_removals=True,
    )


STG_RANKS = Table("stg.bonussystem_ranks", schemas.BONUS_RANKS, key=("id",))
STG_ACCOUNTS = Table("stg.bonussystem_users", schemas.BONUS_USERS, key=("id",))
STG_EVENTS = Table(
    "stg.bonussystem_events",
    schemas.BONUS_OUTBOX,
    key=("id",),
    partitioning=partition_by_month("event_ts"),
)
STG_RESTAURANTS = _document_table("stg.ordersystem_restaurants")
STG_USERS = _document_table("stg.ordersystem_users")
STG_ORDERS = _document_table("stg.ordersystem_orders", partition_by_month("update_ts"))
STG_FEED_RESTAURANTS = _feed_table(
    "stg.deliverysystem_restaurants", "restaurant_id", "restaurant_data string"
)
STG_COURIERS = _feed_table(
    "stg.deliverysystem_couriers", "courier_id", "courier_data string"
)
STG_DELIVERIES = _feed_table(
    "stg.deliverysystem_deliveries",
    "delivery_id",
    "restaurant_id string, delivery_data string",
    partition_by_month("update_ts"),
)

DM_USERS = Table(
    "dds.dm_users",
    "user_id string, user_name string, user_login string",
    key=("user_id",),
    surrogate=True,
)
DM_RESTAURANTS = Table(
    "dds.dm_restaurants",
    "restaurant_id string, restaurant_name string, "
    "active_from timestamp_ntz, active_to timestamp_ntz",
    key=("restaurant_id",),
    surrogate=True,
)
DM_TIMESTAMPS = Table(
    "dds.dm_timestamps",
    "ts timestamp_ntz, year int, month int, day int, time string, date date",
    key=("ts",),
    surrogate=True,
    partitioning=partition_by_month("ts"),
)
DM_COURIERS = Table(
    "dds.dm_couriers",
    "courier_id string, courier_name string",
    key=("courier_id",),
    surrogate=True,
)
DM_DELIVERIES = Table(
    "dds.dm_deliveries",
    "delivery_id string, order_key string, order_ts timestamp_ntz, courier_id string, "
    "order_sum decimal(14,2), courier_tips_sum decimal(14,2), courier_rate double",
    key=("delivery_id",),
    defaults={"order_sum": 0, "courier_tips_sum": 0, "courier_rate": 0},
    partitioning=partition_by_month("order_ts"),
)

# Columns ending in _sk are foreign keys to the parent table's surrogate key.
DM_PRODUCTS = Table(
    "dds.dm_products",
    "product_id string, restaurant_sk bigint, product_name string, product_price decimal(14,2), "
    "active_from timestamp_ntz, active_to timestamp_ntz",
    key=("product_id",),
    surrogate=True,
)
# An order and its sales stay in their original ``order_month`` partition, even if the order
# date is corrected later.
DM_ORDERS = Table(
    "dds.dm_orders",
    "order_key string, order_status string, restaurant_sk bigint, timestamp_sk bigint, "
    "user_sk bigint, courier_sk bigint, delivery_id string, order_ts timestamp_ntz, "
    "order_date date",
    key=("order_key",),
    surrogate=True,
    partitioning=partition_by_month("order_date", shown_as="order_month"),
)
FCT_PRODUCT_SALES = Table(
    "dds.fct_product_sales",
    "order_sk bigint, product_sk bigint, count int, price decimal(14,2), total_sum decimal(14,2), "
    "bonus_payment decimal(14,2), bonus_grant decimal(14,2), event_id bigint, position int, "
    "order_month bigint",
    key=("order_month", "order_sk", "product_sk"),
    version=("event_id", "position"),
    partitioning=partition_by_value("order_month"),
)

# The fields needed to accept or reject an order, stored so retries need not reparse its document.
ORDER_HEADERS = Table(
    "dds.order_headers",
    "order_key string, final_status string, date string, restaurant_id string, user_id string",
    key=("order_key",),
    partitioning=partition_by_month("date"),
)

# Current menu items, stored so a product dropped from one menu can be reassigned to another.
MENU_ENTRIES = Table(
    "dds.menu_entries",
    "restaurant_id string, product_id string, position int, product_name string, "
    "price decimal(19,5), update_ts timestamp_ntz",
    key=("restaurant_id", "product_id"),
)

SETTLEMENT_REPORT = Table(
    "cdm.dm_settlement_report",
    "restaurant_id string, restaurant_name string, settlement_date date, orders_count bigint, "
    "orders_total_sum decimal(14,2), orders_bonus_payment_sum decimal(14,2), "
    "orders_bonus_granted_sum decimal(14,2), order_processing_fee decimal(14,2), "
    "restaurant_reward_sum decimal(14,2)",
    key=("settlement_date", "restaurant_id"),
    partitioning=partition_by_month("settlement_date"),
    keeps_removals=True,
)
COURIER_LEDGER = _ledger_table("cdm.dm_courier_ledger", "decimal(14,2)")
LEGACY_COURIER_LEDGER = _ledger_table("cdm.dm_courier_ledger_legacy", "decimal(24,2)")

REJECTED_DELIVERIES = Table(
    "quarantine.deliveries",
    "delivery_id string, reason string, delivery_data string",
    key=("delivery_id",),
)
UNREADABLE_DATES = Table(
    "quarantine.order_dates", "order_key string, date string", key=("order_key", "date")
)
INVALID_PAYLOADS = Table(
    "quarantine.payment_payloads",
    "event_id bigint, event_value string",
    key=("event_id",),
)

# These two tables also act as retry queues: a row is retried once its missing data arrives.
ORDER_REJECTS = Table(
    "quarantine.order_rejects",
    "order_key string, reject_reason string, failed_value string, delivery_id string",
    key=("order_key",),
)
SALES_ORPHANS = Table(
    "quarantine.sales_orphans",
    "event_id bigint, position int, order_key string, product_id string, quantity int, "
    "price decimal(14,2), total_sum decimal(14,2), bonus_payment decimal(14,2), "
    "bonus_grant decimal(14,2), reason string",
    key=("event_id", "position"),
)

STAGING_TABLES = (
    STG_RANKS,
    STG_ACCOUNTS,
    STG_EVENTS,
    STG_RESTAURANTS,
    STG_USERS,
    STG_ORDERS,
    STG_FEED_RESTAURANTS,
    STG_COURIERS,
    STG_DELIVERIES,
)
DETAIL_TABLES = (
    DM_USERS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_COURIERS,
    DM_DELIVERIES,
    DM_PRODUCTS,
    DM_ORDERS,
    FCT_PRODUCT_SALES,
)
MART_TABLES = (SETTLEMENT_REPORT, COURIER_LEDGER)
ALL_LAYER_TABLES = (*STAGING_TABLES, *DETAIL_TABLES, *MART_TABLES)

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    (DM_PRODUCTS, "restaurant_sk", DM_RESTAURANTS),
    (DM_ORDERS, "restaurant_sk", DM_RESTAURANTS),
    (DM_ORDERS, "timestamp_sk", DM_TIMESTAMPS),
    (DM_ORDERS, "user_sk", DM_USERS),
    (DM_ORDERS, "courier_sk", DM_COURIERS),
    (FCT_PRODUCT_SALES, "order_sk", DM_ORDERS),
    (FCT_PRODUCT_SALES, "product_sk", DM_PRODUCTS),
)
