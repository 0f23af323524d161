"""Explicit schemas for the raw tables, as DDL strings. Schema inference is never used."""

BONUS_RANKS = "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)"
BONUS_USERS = "id bigint, order_user_id string"
BONUS_OUTBOX = (
    "id bigint, event_ts timestamp_ntz, event_type string, event_value string"
)

_VERSION_COLUMNS = "change_id bigint, _id string, update_ts timestamp_ntz"
USER_DOCS = f"{_VERSION_COLUMNS}, name string, login string, phone string"
RESTAURANT_DOCS = (
    f"{_VERSION_COLUMNS}, name string, "
    "menu array<struct<_id: string, name: string, price: decimal(19,5), category: string>>"
)
ORDER_DOCS = (
    f"{_VERSION_COLUMNS}, final_status string, date string, "
    "restaurant struct<id: string>, user struct<id: string>, cost decimal(19,5), "
    "order_items array<struct<id: string, name: string, price: decimal(19,5), quantity: int>>, "
    "statuses array<struct<status: string, dttm: timestamp_ntz>>"
)

_RESPONSE_COLUMNS = (
    "page_offset int, fetched_at timestamp_ntz, http_status int, body string"
)
LIST_PAGES = f"page_id bigint, sweep_id bigint, {_RESPONSE_COLUMNS}"
DELIVERY_PAGES = (
    "page_id bigint, sweep_id bigint, restaurant_id string, "
    f"window_from timestamp_ntz, window_to timestamp_ntz, {_RESPONSE_COLUMNS}"
)

# JSON payloads of pages and payment events. Extra fields may appear and are preserved in staging.
LIST_RECORD = "_id string, name string"
DELIVERY_RECORD = (
    "delivery_id string, order_id string, courier_id string, order_ts timestamp_ntz, "
    "delivery_ts timestamp_ntz, rate double, sum decimal(19,5), tip_sum decimal(19,5)"
)
PAYMENT = "user_id bigint, order_id string, product_payments array<variant>"
PAYMENT_ITEM = (
    "product_id string, price decimal(19,5), quantity int, bonus_payment decimal(19,5), "
    "bonus_grant decimal(19,5)"
)

LOAD_CURSORS = "id bigint, workflow_key string, workflow_settings string"

SCHEMAS_BY_TABLE = {
    "bonus_ranks": BONUS_RANKS,
    "bonus_users": BONUS_USERS,
    "bonus_outbox": BONUS_OUTBOX,
    "restaurant_docs": RESTAURANT_DOCS,
    "user_docs": USER_DOCS,
    "order_docs": ORDER_DOCS,
    "restaurant_pages": LIST_PAGES,
    "courier_pages": LIST_PAGES,
    "delivery_pages": DELIVERY_PAGES,
    "load_cursors": LOAD_CURSORS,
}

LOYALTY_TABLES = ("bonus_ranks", "bonus_users", "bonus_outbox")
DOCUMENT_TABLES = ("restaurant_docs", "user_docs", "order_docs")
PAGE_TABLES = ("restaurant_pages", "courier_pages", "delivery_pages")
