"""Data quality queries over a landing directory. Quarantined rows go to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.detail.orders import filter_rejected_orders
from tiffin.detail.sales import resolve_item_keys
from tiffin.detail.star import SourceStar
from tiffin.operators.columns import union_all
from tiffin.quality import (
    completeness,
    constraints,
    load_audits,
    payloads,
    reconciliation,
)
from tiffin.sources.landing import Sources
from tiffin.sources.pages import RESTAURANT_FEED, get_latest_records
from tiffin.staging import documents, loyalty
from tiffin.storage import tables
from tiffin.storage.warehouse import Table, Warehouse


def row_violation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of each row-level constraint and quarantine the invalid rows."""
    checks = constraints.build_row_checks(Sources(spark, source_dir))
    violations = union_all(check.offenders() for check in checks).distinct()
    _write_and_read(constraints.CONSTRAINT_VIOLATIONS, violations)
    return union_all(check.counts() for check in checks)


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate product, delivery and delivered order keys, and orphan courier ids."""
    return constraints.find_key_violations(Sources(spark, source_dir))


def bad_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the events, pages and delivery records that would fail a strict load, with reasons."""
    sources = Sources(spark, source_dir)
    events = payloads.find_invalid_events(sources.read_for_parsing("bonus_outbox"))
    deliveries = payloads.find_invalid_deliveries(
        sources.read_for_parsing("delivery_pages")
    )
    return _write_and_read(payloads.BAD_INPUTS, events.unionByName(deliveries)).drop(
        "raw_text"
    )


def payload_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each event type's payload fields and JSON types, with first and last seen times."""
    return payloads.profile_payload_fields(
        loyalty.EVENTS.full_load(Sources(spark, source_dir))
    )


def late_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return late-arriving document versions that a strict timestamp cursor could miss."""
    return completeness.find_late_versions(Sources(spark, source_dir).version_log())


def sweep_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which pagination sweeps are complete and which must be refetched."""
    return completeness.audit_pagination(Sources(spark, source_dir))


def order_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged orders that cannot be loaded, each with its first failed check."""
    validated = SourceStar(Sources(spark, source_dir)).screened_orders
    return _write_and_read(
        tables.ORDER_REJECTS, filter_rejected_orders(validated)
    ).drop("delivery_id")


def order_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the staged orders that are loaded and those rejected for each reason."""
    return load_audits.summarise_order_outcomes(
        SourceStar(Sources(spark, source_dir)).screened_orders
    )


def sales_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment items excluded from the fact table because of an unknown product or order."""
    star = SourceStar(Sources(spark, source_dir))
    resolved = resolve_item_keys(star.payment_items, star.products, star.orders)
    orphans = _write_and_read(
        tables.SALES_ORPHANS, resolved.filter("reason IS NOT NULL")
    )
    return orphans.select(
        "event_id", "position", "order_key", "product_id", "total_sum", "reason"
    )


def superseded_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment items overwritten by a later item for the same order and product."""
    return load_audits.find_superseded_items(
        SourceStar(Sources(spark, source_dir)).payment_items
    )


def order_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each order's amount across the order store, payments and delivery feed."""
    sources = Sources(spark, source_dir)
    star = SourceStar(sources)
    return reconciliation.reconcile_amounts(
        documents.ORDERS.latest(sources), star.payment_items, star.deliveries
    )


def unsettled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise closed orders excluded from settlement, per restaurant and cause."""
    sources = Sources(spark, source_dir)
    star = SourceStar(sources).computing_once("screened_orders")
    return reconciliation.find_unsettled_orders(
        documents.ORDERS.latest(sources), star.screened_orders, star.order_totals
    )


def restaurant_directories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the order system and delivery feed for missing restaurants and name mismatches."""
    sources = Sources(spark, source_dir)
    feed_records = get_latest_records(
        sources.read(RESTAURANT_FEED.source), RESTAURANT_FEED, "name"
    )
    return reconciliation.reconcile_restaurant_names(
        SourceStar(sources).restaurants, feed_records
    )


def _write_and_read(table: Table, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.replace(table, df)
    return warehouse.read(table)
