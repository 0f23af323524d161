"""Job that fetches the delivery service's three feeds into a landing directory."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tiffin.functions.payloads import json_field
from tiffin.session import Scratch, run_concurrently
from tiffin.sources.fetching import FetchPage, land_feed, build_list_request
from tiffin.sources.landing import Sources
from tiffin.sources.pages import (
    COURIER_FEED,
    DELIVERY_FEED,
    RESTAURANT_FEED,
    Feed,
    get_latest_records,
    parse_pages,
)


def fetch_feeds(
    landing: Sources,
    fetchers: Mapping[Feed, FetchPage],
    build_windows: Callable[[DataFrame], DataFrame],
    run_id: str,
    parallelism: int | None = None,
) -> DataFrame:
    """Land the restaurant and courier lists, then each restaurant's deliveries, for staging.

    ``build_windows`` maps the listed ``restaurant_id`` values to requests with a half-open
    interval from ``window_from`` to ``window_to``. To resume after a failure, call again with the
    same ``run_id``; no page is lost or duplicated. Returns one row per landed delivery page, with
    its record count and its first and last key.
    """
    spark = landing.spark

    def fetch_feed(feed: Feed, requests_df: DataFrame) -> DataFrame:
        return land_feed(
            landing, feed, requests_df, fetchers[feed], run_id, parallelism
        )

    with Scratch():
        restaurant_pages_df, _ = run_concurrently(
            spark,
            lambda: fetch_feed(RESTAURANT_FEED, build_list_request(spark)),
            lambda: fetch_feed(COURIER_FEED, build_list_request(spark)),
        )
        restaurants_df = get_latest_records(restaurant_pages_df, RESTAURANT_FEED)
        delivery_pages_df = fetch_feed(
            DELIVERY_FEED,
            build_windows(restaurants_df.selectExpr("record_key AS restaurant_id")),
        )

    first_key, last_key = (
        json_field(
            F.try_element_at("records", F.lit(index)),
            DELIVERY_FEED.key_field,
            StringType(),
        )
        for index in (1, -1)
    )
    return parse_pages(delivery_pages_df).select(
        "restaurant_id",
        "window_from",
        "window_to",
        "page_offset",
        F.col("record_count").alias("records"),
        first_key.alias("first_delivery_id"),
        last_key.alias("last_delivery_id"),
    )
