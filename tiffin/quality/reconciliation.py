"""Reconcile orders and restaurants across source systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.detail.deliveries import select_delivery_per_order
from tiffin.detail.orders import IS_CLOSED
from tiffin.detail.sales import get_latest_items
from tiffin.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, sum_money
from tiffin.operators.lookup import shuffled


def reconcile_amounts(
    documents: DataFrame, items: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compare each order's document, payment and delivery amounts and classify the result."""
    order_amounts = documents.selectExpr(
        "_id AS order_key",
        f"cast(cost AS {MONEY_TOTAL_TYPE}) AS order_cost",
        "upper(final_status) <=> 'CLOSED' AS closed",
    )
    paid_amounts = (
        get_latest_items(items)
        .groupBy("order_key")
        .agg(sum_money("total_sum", "paid_sum"))
    )
    delivery_amounts = select_delivery_per_order(deliveries).selectExpr(
        "order_key", f"cast(order_sum AS {MONEY_TOTAL_TYPE}) AS delivery_sum"
    )
    verdict_expr = """CASE
        WHEN closed IS NULL THEN 'no_order'
        WHEN NOT closed THEN 'not_closed'
        WHEN paid_sum IS NULL THEN 'no_payment'
        WHEN delivery_sum IS NULL THEN 'no_delivery'
        WHEN order_cost = paid_sum AND paid_sum = delivery_sum THEN 'match'
        ELSE 'mismatch'
    END AS verdict"""
    return (
        order_amounts.join(paid_amounts, "order_key", "full")
        .join(delivery_amounts, "order_key", "full")
        .filter("order_key != ''")
        .selectExpr("order_key", "order_cost", "paid_sum", "delivery_sum", verdict_expr)
    )


def find_unsettled_orders(
    documents: DataFrame, validated_orders: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Return the count and billed total of unsettled closed orders per restaurant and cause.

    ``order_totals`` holds the totals that the mart is built from. The cause is the order's reject
    reason, or 'no_sales' if the order is loaded but none of its payment items are.
    """
    settled_keys = shuffled(order_totals.select("order_key"))
    unsettled = validated_orders.filter(IS_CLOSED).join(
        settled_keys, "order_key", "left_anti"
    )
    bills = documents.selectExpr(
        "_id AS order_key", f"cast(coalesce(cost, 0) AS {MONEY_TYPE}) AS bill"
    )
    return (
        unsettled.join(shuffled(bills), "order_key")
        .groupBy(
            "restaurant_id", F.expr("coalesce(reject_reason, 'no_sales') AS cause")
        )
        .agg(F.count("*").alias("orders_count"), sum_money("bill", "billed_sum"))
    )


def reconcile_restaurant_names(
    restaurants: DataFrame, feed_records: DataFrame
) -> DataFrame:
    """Compare restaurant names in the order system and delivery feed and classify the result."""
    order_names = restaurants.selectExpr(
        "restaurant_id", "restaurant_name AS order_name"
    )
    feed_names = feed_records.selectExpr(
        "record_key AS restaurant_id", "coalesce(name, '') AS feed_name"
    )
    verdict_expr = """CASE
        WHEN feed_name IS NULL THEN 'orders_only'
        WHEN order_name IS NULL THEN 'feed_only'
        WHEN order_name = feed_name THEN 'same'
        WHEN lower(trim(order_name)) = lower(trim(feed_name)) THEN 'spelling'
        ELSE 'different'
    END AS verdict"""
    return order_names.join(feed_names, "restaurant_id", "full").selectExpr(
        "*", verdict_expr
    )
