"""Incrementally update each courier's monthly rating, pay tier and tips from delivery pages.

Pages can arrive out of order, so an already processed page may turn out to be past its sweep's end
offset. Older records then take precedence, so all fetched records are stored, not just the latest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.detail import deliveries
from tiffin.functions.money import STANDARD_TARIFF, sum_money
from tiffin.marts.courier_ledger import with_settlement_month
from tiffin.quality.payloads import (
    BAD_INPUTS,
    select_delivery_rejects,
    add_reject_reason,
)
from tiffin.session import materialize, run_concurrently
from tiffin.sources import pages as paging
from tiffin.sources.pages import DELIVERY_FEED, HAS_VALID_KEY
from tiffin.storage.summaries import upsert_and_summarise
from tiffin.storage.tables import BY_SETTLEMENT_MONTH
from tiffin.storage.warehouse import Table, Warehouse, partition_by_month
from tiffin.streaming.micro_batches import start_job

FETCHED_RECORDS = Table(
    "live.fetched_deliveries",
    "page_id bigint, position int, sweep_id bigint, page_offset int, record_key string, "
    "order_id string, order_ts timestamp_ntz, courier_id string, sum decimal(19,5), "
    "tip_sum decimal(19,5), rate double",
    key=("page_id", "position"),
    partitioning=partition_by_month("order_ts"),
)
SWEEP_END_OFFSETS = Table(
    "live.sweep_ends", "sweep_id bigint, ending int", key=("sweep_id", "ending")
)
COUNTED_DELIVERIES = Table(
    "live.counted_deliveries",
    "delivery_id string, courier_id string, settlement_year int, settlement_month int, "
    "courier_rate double, courier_tips_sum decimal(14,2)",
    key=("settlement_year", "settlement_month", "delivery_id"),
    partitioning=BY_SETTLEMENT_MONTH,
)
COURIER_TIERS = Table(
    "live.courier_tiers",
    "courier_id string, settlement_year int, settlement_month int, deliveries bigint, "
    "rate_avg double, tips_sum decimal(24,2), share decimal(3,2)",
    key=("courier_id", "settlement_year", "settlement_month"),
    partitioning=BY_SETTLEMENT_MONTH,
)


def track_tiers(
    pages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``COURIER_TIERS``. A refetched delivery fully replaces its previous version."""
    return start_job("courier_tiers", pages, warehouse, apply_pages, interval)


def apply_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Process a micro-batch of delivery pages and recompute the affected courier tiers."""
    unique_pages = pages.dropDuplicates(["page_id"])
    parsed = paging.explode_pages(
        unique_pages, DELIVERY_FEED, *deliveries.DELIVERY_FIELDS
    )
    validated = materialize(add_reject_reason(parsed))
    records = validated.filter(HAS_VALID_KEY)
    new_end_offsets = validated.select(
        "sweep_id", paging.last_page_offset(DELIVERY_FEED).alias("ending")
    )
    new_end_offsets = new_end_offsets.dropna().distinct()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(FETCHED_RECORDS, records),
        lambda: warehouse.upsert(SWEEP_END_OFFSETS, new_end_offsets),
        lambda: warehouse.upsert(BAD_INPUTS, select_delivery_rejects(validated)),
    )

    ended_sweep_records = warehouse.read_matching(
        FETCHED_RECORDS, new_end_offsets.select("sweep_id")
    )
    past_end_records = _flag_past_end(ended_sweep_records, new_end_offsets).filter(
        "past_end"
    )
    affected_keys = records.select("record_key").union(
        past_end_records.select("record_key")
    )
    affected_keys = materialize(affected_keys.distinct())
    candidates, previously_counted = run_concurrently(
        warehouse.spark,
        lambda: materialize(warehouse.read_matching(FETCHED_RECORDS, affected_keys)),
        lambda: warehouse.read_matching(
            COUNTED_DELIVERIES, affected_keys.toDF("delivery_id")
        ),
    )
    end_offsets = warehouse.read_matching(
        SWEEP_END_OFFSETS, candidates.select("sweep_id").distinct()
    )
    counted = deliveries.deliveries(
        paging.deduplicate_records(_flag_past_end(candidates, end_offsets))
    )
    upsert_and_summarise(
        warehouse,
        COUNTED_DELIVERIES,
        with_settlement_month(
            counted.filter("order_ts IS NOT NULL AND courier_id != ''")
        ),
        COURIER_TIERS,
        _compute_tiers,
        retract=previously_counted,
    )


def _flag_past_end(records: DataFrame, end_offsets: DataFrame) -> DataFrame:
    min_end_offsets = end_offsets.groupBy("sweep_id").agg(
        F.min("ending").alias("ending")
    )
    return paging.flag_past_end(records, min_end_offsets)


def _compute_tiers(counted: DataFrame) -> DataFrame:
    avg_rating = F.avg("courier_rate")
    return counted.groupBy(*COURIER_TIERS.key).agg(
        F.count("*").alias("deliveries"),
        avg_rating.alias("rate_avg"),
        sum_money("courier_tips_sum", "tips_sum"),
        STANDARD_TARIFF.share(avg_rating).alias("share"),
    )
