"""Read-only queries over a landing folder."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import day_bounds, timestamp_ntz_literal
from tiffin.operators.columns import union_all
from tiffin.operators.lookup import lookup_join
from tiffin.sources import batches, pages, schemas
from tiffin.sources.landing import Sources
from tiffin.sources.pages import DELIVERY_FEED, RESTAURANT_FEED
from tiffin.storage.cursors import INITIAL_TIME_CURSOR, Cursors

# Number of rows that one batch reads from each source.
ID_BATCH_SIZES = {"bonus_ranks": 1, "bonus_users": 100, "bonus_outbox": 100_000}
DOCUMENT_BATCH_SIZE = 10_000

_DELIVERY_COLUMNS = (
    "record_key AS delivery_id",
    "restaurant_id",
    "order_id AS order_key",
    "order_ts",
    "courier_id",
)


def next_id_batches(
    spark: SparkSession,
    source_dir: str,
    batch_sizes: Mapping[str, int] = ID_BATCH_SIZES,
) -> DataFrame:
    """Return the ids in each loyalty table's next batch, after its cursor in ``load_cursors``."""
    sources = Sources(spark, source_dir)
    cursors = Cursors(sources.read("load_cursors"))
    return union_all(
        batches.get_next_id_batch(
            sources.read(name), cursors.last_id(name), batch_size
        ).selectExpr(f"'{name}' AS workflow_key", "id", "next_cursor")
        for name, batch_size in batch_sizes.items()
    )


def next_document_batches(
    spark: SparkSession, source_dir: str, batch_size: int = DOCUMENT_BATCH_SIZE
) -> DataFrame:
    """Return the versions in each collection's next batch, including timestamp ties."""
    sources = Sources(spark, source_dir)
    cursors = Cursors(sources.read("load_cursors"))
    return union_all(
        batches.get_next_document_batch(
            sources.version_log([name]), cursors.last_time(name), batch_size
        )
        for name in schemas.DOCUMENT_TABLES
    ).withColumnRenamed("source", "workflow_key")


def backfill_runs(
    spark: SparkSession, source_dir: str, batch_size: int = DOCUMENT_BATCH_SIZE
) -> DataFrame:
    """Plan the batch runs needed to backfill each document collection from the initial cursor."""
    return batches.plan_backfill(
        Sources(spark, source_dir).version_log(), INITIAL_TIME_CURSOR, batch_size
    )


def delivery_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all records on successful delivery pages as canonical JSON, including duplicates.

    Records with invalid keys or past a sweep's end are not filtered out.
    """
    raw_pages = Sources(spark, source_dir).read_for_parsing(DELIVERY_FEED.source)
    return (
        pages.explode_pages_as_json(raw_pages, DELIVERY_FEED)
        .filter(pages.IS_RECORD)
        .selectExpr(
            "page_id", "position", "record_key AS delivery_id", "record_text AS record"
        )
    )


def deliveries_of_day(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = datetime(2024, 3, 15, 13, 45),
) -> DataFrame:
    """Return deliveries ordered on the date of ``as_of`` from restaurants in the restaurant feed."""
    sources = Sources(spark, source_dir)
    raw_pages = sources.read_for_parsing(DELIVERY_FEED.source)
    records = pages.get_latest_records(
        raw_pages, DELIVERY_FEED, "order_id", "order_ts", "courier_id"
    )
    start, end = (timestamp_ntz_literal(bound) for bound in day_bounds(as_of))
    day_records = records.filter(
        (F.col("order_ts") >= start) & (F.col("order_ts") < end)
    )
    restaurant_records = pages.get_latest_records(
        sources.read(RESTAURANT_FEED.source), RESTAURANT_FEED
    )
    restaurants = restaurant_records.selectExpr("record_key AS restaurant_id")
    return lookup_join(day_records, restaurants, "restaurant_id").selectExpr(
        *_DELIVERY_COLUMNS
    )


def recent_deliveries(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = datetime(2024, 3, 2),
    days: int = 7,
) -> DataFrame:
    """Return deliveries ordered in the ``days`` up to ``as_of``, using only pages fetched by then."""
    start = timestamp_ntz_literal(as_of - timedelta(days=days))
    end = timestamp_ntz_literal(as_of)
    raw_pages = Sources(spark, source_dir).read_for_parsing(DELIVERY_FEED.source)
    records = pages.get_latest_records(
        raw_pages.filter(F.col("fetched_at") <= end),
        DELIVERY_FEED,
        "order_id",
        "order_ts",
        "courier_id",
        "rate",
    )
    recent_records = records.filter(F.col("order_ts").between(start, end))
    return recent_records.selectExpr(*_DELIVERY_COLUMNS, "rate")
