"""Stage the last fetched record for each key of a paginated feed as canonical JSON."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tiffin.operators.lookup import lookup_join
from tiffin.session import materialize, run_concurrently
from tiffin.sources import pages as paging
from tiffin.sources.landing import Sources
from tiffin.sources.pages import HAS_VALID_KEY, IS_RECORD, Feed
from tiffin.staging.outcome import LoadOutcome
from tiffin.storage import tables
from tiffin.storage.cursors import Cursors
from tiffin.storage.progress import ProgressTracker
from tiffin.storage.warehouse import Table, Warehouse, partition_by_month

REPORT_COLUMNS = (
    "feed string, pages bigint, pages_failed bigint, pages_ignored bigint, records_read bigint, "
    "records_refused bigint, rows_stored bigint, last_updated timestamp_ntz"
)

_IS_IN_RANGE_RECORD = f"{IS_RECORD} AND NOT past_end"
_IS_REJECTED = f"{_IS_IN_RANGE_RECORD} AND NOT ({HAS_VALID_KEY})"


@dataclass(frozen=True)
class FeedLoad:
    """Staging load for one feed. ``payload`` names the staging column that holds the record."""

    feed: Feed
    table: Table
    payload: str

    @property
    def source(self) -> str:
        """Name of the raw table that holds the feed's pages."""
        return self.feed.source

    @property
    def quarantine(self) -> Table:
        """Quarantine table for failed pages (at position -1) and records without a valid key."""
        columns = "page_id bigint, position int, reason string, raw_text string"
        return Table(f"quarantine.{self.source}", columns, ("page_id", "position"))

    @property
    def staged_pages(self) -> Table:
        """Tracking table with the status and record keys of each processed page."""
        return Table(
            f"stg.staged_{self.source}",
            "page_id bigint, sweep_id bigint, fetched_at timestamp_ntz, failed boolean, "
            "past_end boolean, records_read bigint, records_refused bigint, keys array<string>",
            key=("page_id",),
            partitioning=partition_by_month("fetched_at"),
        )

    def full_load(self, sources: Sources) -> DataFrame:
        """Return the rows that a load of all pages would store."""
        return self._staging_rows(self._parse(sources.read_for_parsing(self.source)))

    def run(
        self,
        sources: Sources,
        warehouse: Warehouse,
        cursors: Cursors,
        batch_size: int | None,
    ) -> LoadOutcome:
        """Load every sweep that has an unstaged page, regardless of when it was fetched or landed.

        ``batch_size`` is ignored. The report covers all pages staged so far. The cursor only
        records the latest fetch; it never determines what is read.
        """
        progress = ProgressTracker(warehouse, "feeds")
        if warehouse.last_load(self.staged_pages):
            # These pages were recorded by a load that may have failed before storing their rows.
            unconfirmed_pages = progress.unread(self.staged_pages)
            records, retractions = self._parse_new_sweeps(
                sources, warehouse, unconfirmed_pages
            )
        else:
            records = self._parse(sources.read_for_parsing(self.source))
            retractions = self._stored_past_end(warehouse, records)
        rejected = records.filter(f"failure IS NOT NULL OR {_IS_REJECTED}").selectExpr(
            "page_id",
            "position",
            "coalesce(failure, 'bad_key') AS reason",
            "coalesce(record_text, raw_body) AS raw_text",
        )
        (rows_stored, cursor), *_ = run_concurrently(
            warehouse.spark,
            lambda: self._store_records(warehouse, records, retractions),
            lambda: self._list_pages(warehouse, records),
            lambda: warehouse.upsert(self.quarantine, rejected),
        )
        progress.finish(self.staged_pages)

        def build_report() -> tuple:
            return (
                self.source,
                *self._count_pages(warehouse),
                rows_stored,
                cursor.get("last_updated"),
            )

        return LoadOutcome(
            build_report, {} if cursors.holds(self.source, cursor) else cursor
        )

    def _parse(self, pages: DataFrame) -> DataFrame:
        return paging.materialize_records(
            paging.explode_pages_as_json(pages, self.feed), self.feed
        )

    def _parse_new_sweeps(
        self, sources: Sources, warehouse: Warehouse, unconfirmed_pages: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        pages = sources.read(self.source)
        staged = warehouse.read(self.staged_pages)

        def parse_affected_sweeps(target_pages: DataFrame) -> DataFrame:
            sweep_ids = materialize(target_pages.select("sweep_id").distinct())
            sweep_pages = lookup_join(pages, sweep_ids, "sweep_id", "left_semi")
            min_page_id = sweep_pages.agg(F.min("page_id")).first()[0]
            # This predicate is pushed down to the scan, which then skips the bodies in older files.
            pruned_pages = sweep_pages.filter(F.col("page_id") >= F.lit(min_page_id))
            return self._parse(pruned_pages.repartition("page_id"))

        new_pages = pages.select("page_id", "sweep_id").join(
            staged, "page_id", "left_anti"
        )
        new_pages = new_pages.union(unconfirmed_pages.select(new_pages.columns))
        records = parse_affected_sweeps(new_pages)
        retractions = self._stored_past_end(warehouse, records)
        if retractions is not None:
            # Replacements for retracted records may come from any earlier sweep.
            key = self.table.key[0]
            keys_by_page = staged.select(
                "page_id", "sweep_id", F.explode("keys").alias(key)
            )
            candidate_pages = lookup_join(
                keys_by_page, retractions.select(key), key, "left_semi"
            ).drop(key)
            records = parse_affected_sweeps(new_pages.unionByName(candidate_pages))
        return records, retractions

    def _list_pages(self, warehouse: Warehouse, records: DataFrame) -> None:
        """Upsert each page's status, counts and keys into ``staged_pages``."""
        page_stats = records.groupBy(
            "page_id", "sweep_id", "fetched_at", "past_end"
        ).agg(
            F.expr("count(failure) > 0 AS failed"),
            F.expr(f"count_if({_IS_IN_RANGE_RECORD}) AS records_read"),
            F.expr(f"count_if({_IS_REJECTED}) AS records_refused"),
            F.expr(
                f"sort_array(collect_list(if({HAS_VALID_KEY}, record_key, NULL))) AS keys"
            ),
        )
        warehouse.upsert(self.staged_pages, page_stats)

    def _count_pages(self, warehouse: Warehouse) -> Row:
        """Aggregate page and record counts over all pages staged so far."""
        totals = warehouse.read(self.staged_pages).selectExpr(
            "count(*)",
            "count_if(failed)",
            "count_if(past_end AND NOT failed)",
            "coalesce(sum(records_read), 0)",
            "coalesce(sum(records_refused), 0)",
        )
        return totals.first()

    def _staging_rows(self, records: DataFrame) -> DataFrame:
        renames = {
            "record_key": self.table.key[0],
            "record_text": self.payload,
            "fetched_at": "update_ts",
        }
        return (
            paging.deduplicate_records(records)
            .withColumnsRenamed(renames)
            .select(self.table.schema.names)
        )

    def _stored_past_end(
        self, warehouse: Warehouse, records: DataFrame
    ) -> DataFrame | None:
        """Return the keys of stored rows that a later retry put past a sweep's end, or None."""
        if not warehouse.last_load(self.table):
            return None
        past_end = records.filter(f"past_end AND {IS_RECORD}").select(
            "page_id", "position"
        )
        retractions = materialize(
            warehouse.read_matching(self.table, past_end).select(*self.table.key)
        )
        return None if retractions.isEmpty() else retractions

    def _store_records(
        self, warehouse: Warehouse, records: DataFrame, retractions: DataFrame | None
    ) -> tuple[int, dict]:
        """Upsert the records, and return the table's row count and the cursor of its latest row."""
        warehouse.upsert(self.table, self._staging_rows(records), retract=retractions)
        cursor_exprs = ["update_ts AS last_updated"]
        if self.feed == paging.DELIVERY_FEED:
            cursor_exprs.append("restaurant_id AS last_restaurant_id")
        stored = warehouse.read(self.table)
        row_count, cursor = stored.selectExpr(
            "count(*)", f"max(struct({', '.join(cursor_exprs)}))"
        ).first()
        return row_count, cursor.asDict() if cursor else {}


FEED_RESTAURANTS = FeedLoad(
    paging.RESTAURANT_FEED, tables.STG_FEED_RESTAURANTS, "restaurant_data"
)
COURIERS = FeedLoad(paging.COURIER_FEED, tables.STG_COURIERS, "courier_data")
DELIVERIES = FeedLoad(paging.DELIVERY_FEED, tables.STG_DELIVERIES, "delivery_data")
