"""Validate and profile JSON payloads from upstream systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.detail.deliveries import HAS_NULL_NUMERIC_FIELD
from tiffin.detail.sales import IS_PAYMENT
from tiffin.functions.payloads import json_type, parse_container
from tiffin.operators.columns import with_columns_once
from tiffin.operators.constraints import first_violation
from tiffin.sources.pages import DELIVERY_FEED, HAS_VALID_KEY, IS_RECORD, explode_pages
from tiffin.staging import loyalty
from tiffin.storage.warehouse import Table

BAD_INPUTS = Table(
    "quarantine.bad_inputs",
    "source string, row_id bigint, position int, reason string, raw_text string",
    key=("source", "row_id", "position"),
)


def find_invalid_events(outbox: DataFrame) -> DataFrame:
    """Return outbox rows with a null column and payments whose payload is not a JSON object."""
    has_null = first_violation(loyalty.EVENTS.rules).isNotNull()
    is_malformed = F.expr(IS_PAYMENT) & parse_container("event_value", "{").isNull()
    reason = F.when(has_null, "null_column").when(is_malformed, "bad_json")
    return (
        with_columns_once(outbox, {"reason": reason})
        .filter("reason IS NOT NULL")
        .selectExpr(
            f"'{loyalty.EVENTS.source}' AS source",
            "id AS row_id",
            "-1 AS position",
            "reason",
            "event_value AS raw_text",
        )
    )


def find_invalid_deliveries(pages: DataFrame) -> DataFrame:
    """Return failed delivery pages and records with an invalid key or a null numeric field."""
    records = explode_pages(pages, DELIVERY_FEED, "sum", "tip_sum", "rate")
    return select_delivery_rejects(add_reject_reason(records))


def add_reject_reason(records: DataFrame) -> DataFrame:
    """Replace ``record`` and ``raw_body`` with ``reason`` and ``raw_text`` (null if valid)."""
    reason = f"""CASE
        WHEN NOT ({IS_RECORD}) THEN failure
        WHEN NOT ({HAS_VALID_KEY}) THEN 'bad_key'
        WHEN {HAS_NULL_NUMERIC_FIELD} THEN 'bad_number'
    END AS reason"""
    raw_text = "nvl2(reason, coalesce(raw_body, to_json(record)), NULL) AS raw_text"
    return records.selectExpr("* EXCEPT (record, raw_body)", reason, raw_text)


def select_delivery_rejects(records: DataFrame) -> DataFrame:
    """Return the rows rejected by ``add_reject_reason``, in the ``BAD_INPUTS`` schema."""
    return records.filter("reason IS NOT NULL").selectExpr(
        f"'{DELIVERY_FEED.source}' AS source",
        "page_id AS row_id",
        "position",
        "reason",
        "raw_text",
    )


def profile_payload_fields(events: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per event type, top-level field and JSON type."""
    fields = parse_container("event_value", "{").cast("map<string, variant>")
    return (
        events.select(
            "event_type", "event_ts", F.explode(fields).alias("field", "value")
        )
        .groupBy("event_type", "field", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("event_count"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )
