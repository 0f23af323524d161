"""Build the user, restaurant and product dimensions from the latest document versions.

Attributes are overwritten without history (SCD Type 1). Missing text defaults to '' and a
missing price to 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.money import whole_units
from tiffin.functions.payloads import null_to_empty
from tiffin.functions.times import (
    END_OF_TIME,
    timestamp_ntz_literal,
    truncate_to_seconds,
)
from tiffin.operators.ranking import latest_per_key

# Schemas of the payload fields that each dimension needs.
USER_FIELDS = "name string, login string"
RESTAURANT_FIELDS = "name string"
MENU_FIELDS = "menu array<struct<_id: string, name: string, price: decimal(19,5)>>"


def users(documents_df: DataFrame) -> DataFrame:
    """Return one row per user. Users with the same login are not merged."""
    return documents_df.selectExpr(
        "_id AS user_id",
        "coalesce(name, '') AS user_name",
        "coalesce(login, '') AS user_login",
    )


def restaurants(documents_df: DataFrame) -> DataFrame:
    """Return one row per restaurant, active from its payload timestamp (second precision)."""
    return documents_df.select(
        F.col("_id").alias("restaurant_id"),
        null_to_empty("name").alias("restaurant_name"),
        truncate_to_seconds(F.col("update_ts")).alias("active_from"),
        timestamp_ntz_literal(END_OF_TIME).alias("active_to"),
    )


def explode_menu_items(documents_df: DataFrame) -> DataFrame:
    """Explode each document's menu into one row per item."""
    exploded_df = documents_df.selectExpr(
        "_id", "update_ts", "posexplode(menu) AS (position, item)"
    )
    return exploded_df.selectExpr(
        "_id AS restaurant_id",
        "update_ts",
        "position",
        "coalesce(item._id, '') AS product_id",
        "coalesce(item.name, '') AS product_name",
        "coalesce(item.price, 0) AS price",
    )


def get_valid_menu_items(documents_df: DataFrame) -> DataFrame:
    """Return the menu items eligible as products: those with a non-empty restaurant key."""
    return explode_menu_items(documents_df.filter("_id != ''"))


def products(items_df: DataFrame) -> DataFrame:
    """Return one row per product from ``get_valid_menu_items``, priced in whole currency units.

    A product on several menus is assigned to the highest restaurant key. Duplicates within a
    menu resolve to the last entry.
    """
    return latest_per_key(
        items_df, ["product_id"], ["restaurant_id", "position"]
    ).select(
        "product_id",
        "restaurant_id",
        "product_name",
        whole_units(F.col("price")).alias("product_price"),
        F.col("update_ts").alias("active_from"),
        timestamp_ntz_literal(END_OF_TIME).alias("active_to"),
    )


def build_key_lookup(
    dimension_df: DataFrame, business_key: str, surrogate_key: str, *attributes: str
) -> DataFrame:
    """Select a dimension's business key, ``id`` aliased as ``surrogate_key``, and attributes."""
    return dimension_df.selectExpr(business_key, f"id AS {surrogate_key}", *attributes)
