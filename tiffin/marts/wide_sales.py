"""Denormalized table of closed sales that dashboards can query without joins."""

from pyspark.sql import DataFrame

from tiffin.detail.orders import IS_CLOSED
from tiffin.detail.star import StarSchema
from tiffin.operators.lookup import lookup_join, shuffled
from tiffin.storage.warehouse import Table

WIDE_SALES = Table(
    "cdm.wide_sales",
    "order_key string, product_id string, settlement_date date, restaurant_id string, "
    "restaurant_name string, user_id string, user_login string, courier_id string, "
    "courier_name string, product_name string, count int, total_sum decimal(14,2), "
    "bonus_payment decimal(14,2), bonus_grant decimal(14,2)",
    key=("order_key", "product_id"),
)


def build_wide_sales(star: StarSchema) -> DataFrame:
    """Return one row per closed sale, with the order's restaurant and current dimension names."""
    sales_df = star.sales.filter(IS_CLOSED).selectExpr(
        "*", "cast(order_ts AS date) AS settlement_date"
    )
    for dim_df, join_key, name_col in (
        (star.restaurants, "restaurant_id", "restaurant_name"),
        (star.couriers, "courier_id", "courier_name"),
        (shuffled(star.users), "user_id", "user_login"),
        (shuffled(star.products), "product_id", "product_name"),
    ):
        sales_df = lookup_join(sales_df, dim_df.select(join_key, name_col), join_key)
    return sales_df.select(WIDE_SALES.schema.names)
