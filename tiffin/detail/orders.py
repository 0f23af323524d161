"""Validate finished orders and resolve their restaurant, time, user and courier dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.detail.deliveries import select_delivery_per_order
from tiffin.detail.dimensions import build_key_lookup
from tiffin.functions.times import calendar_fields, read_time
from tiffin.operators.columns import with_columns_once
from tiffin.operators.lookup import lookup_join

HEADER_FIELDS = "final_status string, date string, restaurant struct<id: string>, user struct<id: string>"

IS_CLOSED = "order_status = 'CLOSED'"
IS_FINISHED = "order_status IN ('CLOSED', 'CANCELLED')"

# Rules in evaluation order: (reject reason, required condition, column reported on failure).
_VALIDATION_RULES = (
    ("no_status", IS_FINISHED, "final_status"),
    ("no_restaurant", "restaurant_sk IS NOT NULL", "restaurant_id"),
    ("no_timestamp", "order_ts IS NOT NULL", "date"),
    ("no_user", "user_sk IS NOT NULL", "user_id"),
    ("no_courier", "courier_sk IS NOT NULL", "courier_id"),
)
REJECT_REASONS = tuple(reason for reason, _, _ in _VALIDATION_RULES)


def order_headers(documents_df: DataFrame) -> DataFrame:
    """Select the order fields used in validation. Missing foreign keys default to ''."""
    return documents_df.selectExpr(
        "_id AS order_key",
        "final_status",
        "date",
        "coalesce(restaurant.id, '') AS restaurant_id",
        "coalesce(`user`.id, '') AS user_id",
    )


def with_status_and_time(orders_df: DataFrame) -> DataFrame:
    """Add ``order_status`` (upper-cased, not trimmed) and ``order_ts`` (null if unparseable)."""
    return with_columns_once(
        orders_df,
        {"order_status": F.upper("final_status"), "order_ts": read_time("date")},
    )


def filter_dated_finished_orders(orders_df: DataFrame) -> DataFrame:
    """Return closed and cancelled orders with a parseable date. Accepts documents or headers."""
    return with_status_and_time(orders_df).filter(
        f"{IS_FINISHED} AND order_ts IS NOT NULL"
    )


def filter_unparseable_dates(headers_df: DataFrame) -> DataFrame:
    """Return finished orders whose date is non-empty but cannot be parsed as a timestamp."""
    return with_status_and_time(headers_df).filter(
        f"{IS_FINISHED} AND order_ts IS NULL AND date != ''"
    )


def build_timestamp_dimension(dated_orders_df: DataFrame) -> DataFrame:
    """Return one row per distinct order timestamp, with its calendar fields."""
    timestamps_df = dated_orders_df.selectExpr("order_ts AS ts").distinct()
    return timestamps_df.withColumns(calendar_fields(F.col("ts")))


def validate_orders(
    headers_df: DataFrame,
    restaurants_df: DataFrame,
    users_df: DataFrame,
    couriers_df: DataFrame,
    deliveries_df: DataFrame,
) -> DataFrame:
    """Return every order with its dimension keys, delivery and first failed rule, if any.

    Order documents have no courier field, so the courier comes from the order's delivery.
    """
    orders_df = with_status_and_time(headers_df)
    orders_df = orders_df.join(
        select_delivery_per_order(deliveries_df), "order_key", "left"
    )
    for dimension_df, join_key, surrogate_key in (
        (restaurants_df, "restaurant_id", "restaurant_sk"),
        (couriers_df, "courier_id", "courier_sk"),
        (users_df, "user_id", "user_sk"),
    ):
        orders_df = lookup_join(
            orders_df,
            build_key_lookup(dimension_df, join_key, surrogate_key),
            join_key,
            "left",
        )
    failure_cases = [
        (f"WHEN ({condition}) IS NOT TRUE THEN", reason, column)
        for reason, condition, column in _VALIDATION_RULES
    ]
    reason_clauses = " ".join(f"{when} '{reason}'" for when, reason, _ in failure_cases)
    value_clauses = " ".join(
        f"{when} coalesce({column}, '')" for when, _, column in failure_cases
    )
    return orders_df.selectExpr(
        "*",
        f"CASE {reason_clauses} END AS reject_reason",
        f"CASE {value_clauses} END AS failed_value",
    )


def filter_accepted_orders(validated_df: DataFrame) -> DataFrame:
    """Return the orders that pass every validation rule."""
    # Filtering on the rule conditions instead of a null reject_reason lets Spark push down
    # the predicates and convert the left joins to inner joins.
    return validated_df.filter(
        " AND ".join(condition for _, condition, _ in _VALIDATION_RULES)
    )


def filter_rejected_orders(validated_df: DataFrame) -> DataFrame:
    """Return the rejected orders, each with its first failed rule and the failing value."""
    rejected_df = validated_df.filter("reject_reason IS NOT NULL")
    return rejected_df.select(
        "order_key", "reject_reason", "failed_value", "delivery_id"
    )
