"""Build the sales fact table from the loyalty system's payment events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.detail.dimensions import build_key_lookup
from tiffin.functions.money import MONEY_TYPE
from tiffin.functions.payloads import json_fields, parse_container
from tiffin.operators.columns import with_columns_once
from tiffin.operators.lookup import lookup_join
from tiffin.operators.ranking import latest_per_key
from tiffin.sources import schemas

IS_PAYMENT = "event_type = 'bonus_transaction'"

SALE_KEY = ("order_key", "product_id")
ITEM_ORDER_COLUMNS = ("event_id", "position")


def parse_payments(events_df: DataFrame) -> DataFrame:
    """Return one row per staged payment event, with its payload parsed into columns.

    If the payload is not a valid JSON object, those columns are null and the raw text is kept
    in ``invalid_payload``.
    """
    payload_col = parse_container("event_value", "{")
    parsed_df = with_columns_once(
        events_df.filter(IS_PAYMENT), {"payload": payload_col}
    )
    return with_columns_once(
        parsed_df, json_fields("payload", schemas.PAYMENT)
    ).selectExpr(
        "id AS event_id",
        "event_ts",
        "user_id AS account_id",
        "order_id",
        "product_payments",
        "if(payload IS NULL, event_value, NULL) AS invalid_payload",
    )


def explode_payments(events_df: DataFrame) -> DataFrame:
    """Like ``payment_items``, but keep payments without items as rows with a null ``position``."""
    exploded_df = parse_payments(events_df).selectExpr(
        "* EXCEPT (product_payments)",
        "posexplode_outer(product_payments) AS (position, item)",
    )
    return exploded_df.withColumns(
        json_fields("item", schemas.PAYMENT_ITEM)
    ).selectExpr(
        "event_id",
        "position",
        "event_ts",
        "account_id",
        "coalesce(order_id, '') AS order_key",
        "coalesce(product_id, '') AS product_id",
        "coalesce(quantity, 0) AS quantity",
        f"cast(coalesce(price, 0) AS {MONEY_TYPE}) AS price",
        f"cast(coalesce(quantity * price, 0) AS {MONEY_TYPE}) AS total_sum",
        f"cast(coalesce(bonus_payment, 0) AS {MONEY_TYPE}) AS bonus_payment",
        f"cast(coalesce(bonus_grant, 0) AS {MONEY_TYPE}) AS bonus_grant",
        "invalid_payload",
    )


def payment_items(events_df: DataFrame) -> DataFrame:
    """Return one typed row per line item of the staged payment events, including duplicates.

    Missing keys default to '' and missing numbers to 0. The total uses the unrounded price.
    """
    return (
        explode_payments(events_df)
        .filter("position IS NOT NULL")
        .drop("invalid_payload")
    )


def get_latest_items(items_df: DataFrame) -> DataFrame:
    """Return the latest item per order and product, so resends and corrections count once."""
    return latest_per_key(items_df, SALE_KEY, ITEM_ORDER_COLUMNS)


def resolve_item_keys(
    items_df: DataFrame, products_df: DataFrame, orders_df: DataFrame, *order_cols: str
) -> DataFrame:
    """Add each item's product and order surrogate keys, and a ``reason`` if a lookup fails."""
    order_lookup_df = build_key_lookup(orders_df, "order_key", "order_sk", *order_cols)
    items_df = lookup_join(
        items_df,
        build_key_lookup(products_df, "product_id", "product_sk"),
        "product_id",
        "left",
    )
    items_df = lookup_join(items_df, order_lookup_df, "order_key", "left")
    return items_df.selectExpr(
        "*",
        """CASE WHEN product_sk IS NULL THEN 'unknown_product'
                WHEN order_sk IS NULL THEN 'unknown_order' END AS reason""",
    )


def aggregate_sales_by_order(sales_df: DataFrame, order_key_col: str) -> DataFrame:
    """Count sales rows and sum their amounts per order. Used as the input to the data marts."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("total_sum", "bonus_payment", "bonus_grant")
    ]
    return sales_df.groupBy(order_key_col).agg(
        F.count("*").alias("sales_rows"), *sum_exprs
    )
