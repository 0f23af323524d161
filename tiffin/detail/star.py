"""Detail-layer star schema for marts and reports, read from a warehouse or derived from sources."""

from datetime import date, datetime
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.detail import deliveries, dimensions, orders, sales
from tiffin.detail.dimensions import build_key_lookup
from tiffin.functions.times import timestamp_ntz_literal
from tiffin.operators.lookup import lookup_join, shuffled
from tiffin.session import materialize, run_concurrently
from tiffin.sources.landing import Sources
from tiffin.sources.pages import COURIER_FEED, DELIVERY_FEED, get_latest_records
from tiffin.staging import documents, loyalty
from tiffin.storage import tables
from tiffin.storage.warehouse import Warehouse

_SALE_ORDER_COLUMNS = ("order_sk", "order_month")


class StarSchema(Protocol):
    """Dimensions with an ``id`` and a business key, plus sales at three grains.

    ``orders`` references its dimensions by both business key and id. ``sales`` holds the fact rows
    joined to their orders. ``order_totals`` aggregates sales for each order that has any, and
    ``delivered_orders`` also includes the delivery amounts and rating.
    """

    users: DataFrame
    restaurants: DataFrame
    products: DataFrame
    couriers: DataFrame
    deliveries: DataFrame
    orders: DataFrame
    sales: DataFrame
    order_totals: DataFrame
    delivered_orders: DataFrame

    def order_totals_since(self, start_date: date) -> DataFrame:
        """Return ``order_totals`` for orders placed on or after ``start_date``."""


class StoredStarSchema:
    """A ``StarSchema`` backed by the warehouse's detail tables."""

    def __init__(self, warehouse: Warehouse):
        self._read = warehouse.read
        self._read_matching = warehouse.read_matching

    @cached_property
    def users(self) -> DataFrame:
        return self._read(tables.DM_USERS)

    @cached_property
    def restaurants(self) -> DataFrame:
        return self._read(tables.DM_RESTAURANTS)

    @cached_property
    def products(self) -> DataFrame:
        restaurant_lookup = build_key_lookup(
            self.restaurants, "restaurant_id", "restaurant_sk"
        )
        return lookup_join(
            self._read(tables.DM_PRODUCTS), restaurant_lookup, "restaurant_sk"
        )

    @cached_property
    def couriers(self) -> DataFrame:
        return self._read(tables.DM_COURIERS)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._read(tables.DM_DELIVERIES)

    @cached_property
    def orders(self) -> DataFrame:
        df = self._read(tables.DM_ORDERS)
        for dim_df, business_key, surrogate_key in (
            (self.restaurants, "restaurant_id", "restaurant_sk"),
            (self.couriers, "courier_id", "courier_sk"),
            (self.users, "user_id", "user_sk"),
        ):
            df = lookup_join(
                df, build_key_lookup(dim_df, business_key, surrogate_key), surrogate_key
            )
        return df

    @cached_property
    def sales(self) -> DataFrame:
        product_lookup = build_key_lookup(
            self._read(tables.DM_PRODUCTS), "product_id", "product_sk"
        )
        fact_df = lookup_join(
            self._read(tables.FCT_PRODUCT_SALES), product_lookup, "product_sk"
        )
        return lookup_join(
            fact_df,
            self.orders.withColumnRenamed("id", "order_sk"),
            _SALE_ORDER_COLUMNS,
        )

    @cached_property
    def order_totals(self) -> DataFrame:
        return _with_order_totals(
            self._read(tables.DM_ORDERS), self._read(tables.FCT_PRODUCT_SALES)
        )

    @cached_property
    def delivered_orders(self) -> DataFrame:
        order_deliveries_df = deliveries.select_delivery_per_order(self.deliveries)
        return self.order_totals.drop("delivery_id").join(
            order_deliveries_df, "order_key"
        )

    def totals_of(self, orders_df: DataFrame) -> DataFrame:
        """Return ``order_totals`` for the given stored orders, reading only their months of the fact table."""
        materialized_df = materialize(orders_df)
        keys_df = materialized_df.withColumnRenamed("id", "order_sk").select(
            *_SALE_ORDER_COLUMNS
        )
        return _with_order_totals(
            materialized_df, self._read_matching(tables.FCT_PRODUCT_SALES, keys_df)
        )

    def order_totals_since(self, start_date: date) -> DataFrame:
        return self.totals_of(
            self._read(tables.DM_ORDERS).filter(f"order_date >= DATE '{start_date}'")
        )


class SourceStar:
    """A ``StarSchema`` defined as query plans over ``sources``, equivalent to one full load.

    It applies the same rules as the loads, and Spark reads only the document fields that a report
    uses. Business keys are used in place of surrogate keys.

    Feed records, products and sales are materialized before they are joined. Spark severely
    underestimates the size of exploded arrays and would broadcast them regardless of row count.
    Even materialized data is estimated far below its in-memory size, and every dimension grows
    with the business, so all joins use ``shuffled``.
    """

    def __init__(self, sources: Sources, **overrides: DataFrame):
        self.sources = sources
        self._parts = overrides
        vars(self).update(overrides)

    @classmethod
    def known_at(cls, sources: Sources, cutoff: datetime | None) -> "SourceStar":
        """Build the star schema from documents, pages and payments before ``cutoff`` (all if None)."""
        star = cls(sources.before(cutoff))
        if cutoff is None:
            return star
        events_df = loyalty.EVENTS.full_load(sources).filter(
            F.col("event_ts") < timestamp_ntz_literal(cutoff)
        )
        return star.given(payment_items=sales.payment_items(events_df))

    def given(self, **overrides: DataFrame) -> "SourceStar":
        """Return a copy that overrides the named DataFrames and derives the rest from them."""
        return SourceStar(self.sources, **{**self._parts, **overrides})

    def computing_once(self, *names: str) -> "SourceStar":
        """Return a copy with the named DataFrames materialized, for reports that reuse them."""

        def materialize_by_name(name: str) -> DataFrame:
            return materialize(getattr(self, name))

        dfs = run_concurrently(
            self.sources.spark, *[partial(materialize_by_name, name) for name in names]
        )
        return self.given(**dict(zip(names, dfs, strict=True)))

    @cached_property
    def users(self) -> DataFrame:
        return _with_id(
            dimensions.users(documents.USERS.latest(self.sources)), "user_id"
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        restaurants_df = dimensions.restaurants(
            documents.RESTAURANTS.latest(self.sources)
        )
        return _with_id(restaurants_df, "restaurant_id")

    @cached_property
    def products(self) -> DataFrame:
        menu_items_df = dimensions.get_valid_menu_items(
            documents.RESTAURANTS.latest(self.sources)
        )
        return _with_id(materialize(dimensions.products(menu_items_df)), "product_id")

    @cached_property
    def couriers(self) -> DataFrame:
        records_df = get_latest_records(
            self.sources.read(COURIER_FEED.source), COURIER_FEED, "name"
        )
        return _with_id(deliveries.couriers(records_df), "courier_id")

    @cached_property
    def deliveries(self) -> DataFrame:
        pages_df = self.sources.read_for_parsing(DELIVERY_FEED.source)
        records_df = get_latest_records(
            pages_df, DELIVERY_FEED, *deliveries.DELIVERY_FIELDS
        )
        return deliveries.deliveries(records_df, "restaurant_id")

    @cached_property
    def order_headers(self) -> DataFrame:
        """All staged orders, regardless of status."""
        return orders.order_headers(documents.ORDERS.latest(self.sources))

    @cached_property
    def screened_orders(self) -> DataFrame:
        """All staged orders, each with its first failed validation check, if any."""
        headers_df, *dim_dfs = self._together(
            "order_headers", "restaurants", "users", "couriers", "deliveries"
        )
        return orders.validate_orders(headers_df, *map(shuffled, dim_dfs))

    @cached_property
    def orders(self) -> DataFrame:
        return _with_id(
            orders.filter_accepted_orders(self.screened_orders), "order_key"
        )

    @cached_property
    def payment_items(self) -> DataFrame:
        """All payment items, before lookups and deduplication."""
        return sales.payment_items(loyalty.EVENTS.full_load(self.sources))

    @cached_property
    def sales(self) -> DataFrame:
        sales_df, orders_df = self._together("_known_product_sales", "orders")
        return lookup_join(sales_df, shuffled(orders_df), "order_key")

    @cached_property
    def order_totals(self) -> DataFrame:
        sales_df, orders_df = self._together("_known_product_sales", "orders")
        return sales.aggregate_sales_by_order(sales_df, "order_key").join(
            shuffled(orders_df), "order_key"
        )

    @property
    def delivered_orders(self) -> DataFrame:
        return self.order_totals

    def order_totals_since(self, start_date: date) -> DataFrame:
        is_recent = f"order_ts >= TIMESTAMP_NTZ '{start_date}'"
        recent_df = materialize(self.orders.filter(is_recent))
        items_df = lookup_join(
            self.payment_items, recent_df.select("order_key"), "order_key", "left_semi"
        )
        return self.given(orders=recent_df, payment_items=items_df).order_totals.filter(
            is_recent
        )

    @cached_property
    def _known_product_sales(self) -> DataFrame:
        items_df, products_df = self._together("_current_items", "products")
        return lookup_join(
            items_df, shuffled(products_df.select("product_id")), "product_id"
        )

    @cached_property
    def _current_items(self) -> DataFrame:
        latest_df = sales.get_latest_items(self.payment_items).drop(
            "event_ts", "account_id"
        )
        return materialize(latest_df.withColumnRenamed("quantity", "count"))

    def _together(self, *names: str) -> list[DataFrame]:
        """Get the named DataFrames concurrently, since accessing a materialized one computes it."""
        return run_concurrently(
            self.sources.spark, *[partial(getattr, self, name) for name in names]
        )


def _with_id(dim_df: DataFrame, business_key: str) -> DataFrame:
    return dim_df.selectExpr(f"{business_key} AS id", "*")


def _with_order_totals(orders_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    totals_df = sales.aggregate_sales_by_order(fact_df, "order_sk")
    return totals_df.join(orders_df.withColumnRenamed("id", "order_sk"), "order_sk")
