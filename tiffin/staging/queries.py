"""Run each staging load in isolation, from a landing directory into a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.canonical import canonical_json
from tiffin.sources.landing import Sources
from tiffin.staging import documents, feeds, loyalty
from tiffin.staging.loads import stage_sources
from tiffin.storage.warehouse import Warehouse


def staged_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return loyalty ranks, excluding rows with null or negative values."""
    return _load_and_read(spark, source_dir, loyalty.RANKS)


def staged_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mapping from loyalty accounts to order users, excluding rows with no user."""
    return _load_and_read(spark, source_dir, loyalty.ACCOUNTS)


def staged_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return outbox events of all types with their raw payloads, excluding rows with nulls."""
    return _load_and_read(spark, source_dir, loyalty.EVENTS)


def staged_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each restaurant document, including its menu."""
    return _load_and_read(spark, source_dir, documents.RESTAURANTS)


def staged_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each user document."""
    return _load_and_read(spark, source_dir, documents.USERS)


def staged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each order document, regardless of status."""
    return _load_and_read(spark, source_dir, documents.ORDERS)


def staged_feed_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last fetched record for each restaurant seen in the delivery feed."""
    return _load_and_read(spark, source_dir, feeds.FEED_RESTAURANTS)


def staged_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last fetched record for each courier seen in the delivery feed."""
    return _load_and_read(spark, source_dir, feeds.COURIERS)


def staged_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last fetched record for each delivery, with the restaurant it was fetched for."""
    return _load_and_read(spark, source_dir, feeds.DELIVERIES)


def canonical_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each outbox payload as canonical JSON, or null if it is not valid JSON."""
    events_df = Sources(spark, source_dir).read_for_parsing("bonus_outbox")
    return events_df.select(
        "id", canonical_json(F.col("event_value")).alias("canonical")
    )


def _load_and_read(
    spark: SparkSession,
    source_dir: str,
    load: loyalty.LoyaltyLoad | documents.DocumentLoad | feeds.FeedLoad,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    stage_sources(Sources(spark, source_dir), warehouse, [load.source])
    staged_df = warehouse.read(load.table).select(load.table.schema.names)
    return staged_df.drop("change_id", "page_id", "position")
