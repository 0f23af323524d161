"""Reports on menu price history and product sales."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.detail.dimensions import explode_menu_items
from tiffin.detail.orders import IS_CLOSED
from tiffin.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, sum_money
from tiffin.functions.times import END_OF_TIME, month_start, timestamp_ntz_literal
from tiffin.operators import running
from tiffin.operators.lookup import lookup_join, shuffled
from tiffin.operators.ordered_joins import as_of_join
from tiffin.operators.pairs import find_frequent_pairs
from tiffin.operators.ranking import latest_per_key, top_n_per_key
from tiffin.session import materialize
from tiffin.sources.batches import filter_after_timestamp
from tiffin.storage.cursors import INITIAL_TIME_CURSOR

_MENU_ITEM_KEY = ["restaurant_id", "product_id"]


def build_price_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per restaurant, product and price interval.

    Each menu item emits +1 at its menu's timestamp and -1 at the next menu's. If the next menu
    has the same price, the two events cancel out, leaving only the interval boundaries.
    """
    menus = latest_per_key(
        filter_after_timestamp(versions, INITIAL_TIME_CURSOR),
        ["_id", "update_ts"],
        ["change_id"],
    )
    menu_intervals = running.add_running_aggregates(
        menus.selectExpr("_id AS restaurant_id", "update_ts"),
        ["restaurant_id"],
        [F.desc("update_ts")],
        next_ts=running.running_min("update_ts"),
    )
    items = explode_menu_items(menus).filter("product_id != ''")
    deduped_items = latest_per_key(items, [*_MENU_ITEM_KEY, "update_ts"], ["position"])
    boundaries = (
        lookup_join(
            deduped_items, shuffled(menu_intervals), ["restaurant_id", "update_ts"]
        )
        .selectExpr(
            *_MENU_ITEM_KEY,
            "price",
            "stack(2, update_ts, 1, next_ts, -1) AS (moment, step)",
        )
        .groupBy(*_MENU_ITEM_KEY, "price", "moment")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    intervals = running.add_running_aggregates(
        boundaries,
        [*_MENU_ITEM_KEY, "price"],
        [F.asc_nulls_last("moment")],
        active_from=running.running_max("moment"),
    )
    active_to = F.coalesce("moment", timestamp_ntz_literal(END_OF_TIME)).alias(
        "active_to"
    )
    return intervals.filter("step < 0").select(
        *_MENU_ITEM_KEY, "active_from", active_to, "price"
    )


def find_mispriced_sales(sales: DataFrame, price_history: DataFrame) -> DataFrame:
    """Return sales whose charged price differs from the menu price as of the order time."""
    price_changes = price_history.filter("active_from < active_to").selectExpr(
        *_MENU_ITEM_KEY,
        f"stack(2, active_from, true, cast(price AS {MONEY_TYPE}), active_to, false, NULL) "
        "AS (order_ts, listed, menu_price)",
    )
    charged_prices = sales.selectExpr(
        "order_key", *_MENU_ITEM_KEY, "order_ts", "count", "price AS charged_price"
    )
    return (
        as_of_join(charged_prices, price_changes, _MENU_ITEM_KEY, "order_ts")
        .filter("NOT charged_price <=> menu_price")
        .selectExpr(
            "order_key",
            "product_id",
            "restaurant_id",
            "order_ts",
            "charged_price",
            "menu_price",
            f"cast(count * (charged_price - menu_price) AS {MONEY_TOTAL_TYPE}) AS overcharge",
        )
    )


def find_best_sellers(
    sales: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by closed-order revenue per restaurant and month."""
    group_keys = ["restaurant_id", "sales_month"]
    monthly_sales = (
        sales.filter(IS_CLOSED)
        .withColumn("sales_month", month_start("order_ts"))
        .groupBy(*group_keys, "product_id")
        .agg(F.sum("count").alias("units"), sum_money("total_sum", "revenue"))
    )
    ranked = top_n_per_key(
        monthly_sales, group_keys, [F.desc("revenue"), F.asc("product_id")], top_n
    )
    with_names = lookup_join(
        ranked, shuffled(products.select("product_id", "product_name")), "product_id"
    )
    return with_names.select(
        *group_keys, "place", "product_id", "product_name", "units", "revenue"
    )


def find_product_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs in at least ``min_orders`` closed orders, with confidence and lift."""
    purchases = sales.filter(f"{IS_CLOSED} AND count > 0")
    basket_items = materialize(
        purchases.selectExpr("order_key AS basket", "product_id AS item")
    )
    total_baskets = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    item_counts = shuffled(basket_items.groupBy("item").count())
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "together"
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    return pairs.select(
        "product_a",
        "product_b",
        "together",
        F.expr("together / baskets_a").alias("confidence_a"),
        F.expr("together / baskets_b").alias("confidence_b"),
        (
            F.col("together") * total_baskets / F.expr("double(baskets_a) * baskets_b")
        ).alias("lift"),
    )


def find_frequent_products(
    items: DataFrame, min_share: float = 0.001, mergers: int = 256
) -> DataFrame:
    """Return products with an estimated share of payment items of at least ``min_share``.

    In a single pass, each task builds a fixed-size frequent-items sketch, so product keys are not
    shuffled. The sketches are combined in ``mergers`` tasks before the final merge. Counts are
    never underestimated, and are overestimated by less than half of ``min_share`` times the total.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = 5 * top_k
    sketches = (
        items.filter("product_id != ''")
        .groupBy(F.expr(f"spark_partition_id() % {mergers}"))
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("items"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("items").alias("total_items"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_items"
        )
        .filter(f"count >= total_items * {min_share:f}")
        .toDF("product_id", "items_estimate", "total_items")
    )
