"""Validate incoming rows against table constraints before loading."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.detail import deliveries, dimensions
from tiffin.detail.star import SourceStar
from tiffin.operators import constraints
from tiffin.operators.columns import union_all
from tiffin.operators.constraints import (
    Rule,
    any_violation_condition,
    max_length,
    not_null,
)
from tiffin.session import materialize, run_concurrently
from tiffin.sources import pages, schemas
from tiffin.sources.landing import Sources
from tiffin.sources.pages import DELIVERY_FEED, Feed
from tiffin.staging import documents, loyalty
from tiffin.storage.warehouse import Table

CONSTRAINT_VIOLATIONS = Table(
    "quarantine.constraint_violations",
    "table_name string, row_id bigint, position int, column_name string, rule string, "
    "row_text string",
    key=("table_name", "row_id", "position", "column_name", "rule"),
)


class RowCheck(NamedTuple):
    """A table's rows and rules, with SQL expressions for row id, position in page and row text."""

    table_name: str
    rows: DataFrame
    rules: Sequence[Rule]
    row_id: str
    position: str = "-1"
    row_text: str | None = None

    def counts(self) -> DataFrame:
        """Count checked rows and violations per rule in one pass over the constrained columns."""
        rule_structs = ", ".join(
            f"struct('{rule.column}' AS column_name, '{rule.name}' AS rule, "
            f"count(*) AS rows_checked, count_if({rule.broken_when}) AS violations)"
            for rule in self.rules
        )
        rule_counts = self.rows.selectExpr(f"array({rule_structs}) AS rules")
        return rule_counts.selectExpr(
            f"'{self.table_name}' AS table_name", "inline(rules)"
        )

    def offenders(self) -> DataFrame:
        """Return each invalid row once per rule it violates."""
        text_expr = (
            self.row_text or f"to_json(struct(`{'`, `'.join(self.rows.columns)}`))"
        )
        return constraints.find_violations(self.rows, self.rules).selectExpr(
            f"'{self.table_name}' AS table_name",
            f"{self.row_id} AS row_id",
            f"{self.position} AS position",
            "column_name",
            "rule",
            f"{text_expr} AS row_text",
        )


def build_row_checks(sources: Sources) -> list[RowCheck]:
    """Build the not-null, non-negative and key-length checks for all nine raw tables."""
    checks = [
        RowCheck(load.source, sources.read(load.source), load.rules, "id")
        for load in (loyalty.RANKS, loyalty.ACCOUNTS, loyalty.EVENTS)
    ]
    checks += [
        RowCheck(name, sources.read(name), [not_null("update_ts")], "change_id")
        for name in schemas.DOCUMENT_TABLES
    ]
    check_builders = [
        partial(_build_record_key_check, sources, feed) for feed in pages.FEEDS
    ]
    return checks + run_concurrently(sources.spark, *check_builders)


def find_key_violations(sources: Sources) -> DataFrame:
    """Return keys that would violate a unique or foreign key constraint if loaded as is."""
    raw_pages = sources.read_for_parsing(DELIVERY_FEED.source)
    exploded = pages.explode_pages(
        raw_pages, DELIVERY_FEED, *deliveries.DELIVERY_FIELDS
    )
    records = materialize(exploded.drop("record"))
    flagged = pages.flag_past_end(
        records, pages.find_sweep_end_offsets(records, DELIVERY_FEED)
    )
    latest_deliveries = deliveries.deliveries(pages.deduplicate_records(flagged))
    menu_items = dimensions.explode_menu_items(documents.RESTAURANTS.latest(sources))
    couriers = SourceStar(sources).couriers
    violations = {
        "unique_product": constraints.find_duplicate_keys(menu_items, "product_id"),
        "unique_delivery": constraints.find_duplicate_keys(records, "record_key"),
        "unique_order_delivery": constraints.find_duplicate_keys(
            latest_deliveries, "order_key"
        ),
        "known_courier": constraints.find_orphan_keys(
            latest_deliveries, couriers, "courier_id"
        ),
    }
    return union_all(
        keys.selectExpr(f"'{rule}' AS rule", "*") for rule, keys in violations.items()
    )


def _build_record_key_check(sources: Sources, feed: Feed) -> RowCheck:
    rules = [not_null(feed.key_field), max_length(feed.key_field, pages.MAX_KEY_LENGTH)]
    records = (
        pages.explode_pages(sources.read_for_parsing(feed.source), feed)
        .filter(pages.IS_RECORD)
        .withColumnRenamed("record_key", feed.key_field)
        .withColumn(
            "text", F.when(F.expr(any_violation_condition(rules)), F.to_json("record"))
        )
        .select("page_id", "position", feed.key_field, "text")
    )
    return RowCheck(
        feed.source, materialize(records), rules, "page_id", "position", "text"
    )
