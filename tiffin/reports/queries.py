"""Report queries over a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.detail.star import SourceStar
from tiffin.reports import customers, menus, restaurants
from tiffin.sources.landing import Sources
from tiffin.sources.pages import DELIVERY_FEED, get_latest_records
from tiffin.staging import documents, loyalty


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validity intervals of each price per restaurant and product."""
    return menus.build_price_history(Sources(spark, source_dir).read("restaurant_docs"))


def mispriced_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales whose charged price differs from the menu price as of the order time."""
    sales = SourceStar(Sources(spark, source_dir)).sales
    return menus.find_mispriced_sales(sales, price_history(spark, source_dir))


def best_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five products by revenue per restaurant and month."""
    star = SourceStar(Sources(spark, source_dir))
    return menus.find_best_sellers(star.sales, star.products)


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that are frequently ordered together, as bundle candidates."""
    return menus.find_product_pairs(SourceStar(Sources(spark, source_dir)).sales)


def frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products that account for at least 0.1% of payment items, with estimated counts."""
    return menus.find_frequent_products(
        SourceStar(Sources(spark, source_dir)).payment_items
    )


def stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duration statistics per restaurant and order status transition."""
    return restaurants.compute_stage_durations(
        documents.ORDERS.latest(Sources(spark, source_dir))
    )


def restaurant_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct users who order from each restaurant, per month and overall."""
    return restaurants.estimate_reach(
        documents.ORDERS.latest(Sources(spark, source_dir))
    )


def delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per restaurant and month."""
    pages = Sources(spark, source_dir).read_for_parsing(DELIVERY_FEED.source)
    records = get_latest_records(pages, DELIVERY_FEED, "order_ts", "delivery_ts")
    return restaurants.estimate_delivery_percentiles(records)


def account_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's loyalty rank based on its spend."""
    sources = Sources(spark, source_dir)
    accounts, ranks = (
        load.accepted(sources.read(load.source))
        for load in (loyalty.ACCOUNTS, loyalty.RANKS)
    )
    return customers.assign_ranks(accounts, ranks, SourceStar(sources).sales)


def daily_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loyalty account's daily bonus totals and running balance."""
    return customers.compute_daily_balances(
        SourceStar(Sources(spark, source_dir)).payment_items
    )


def user_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's cluster id and cluster size."""
    return customers.cluster_users(documents.USERS.latest(Sources(spark, source_dir)))
