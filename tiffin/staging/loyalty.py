"""Stage the loyalty database's tables by id cursor, quarantining rows that violate a constraint."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.constraints import (
    Rule,
    any_violation_condition,
    first_violation,
    non_negative,
    not_null,
)
from tiffin.session import materialize, run_concurrently
from tiffin.sources.batches import filter_after_id, get_next_id_batch
from tiffin.sources.landing import Sources
from tiffin.staging.outcome import ExtractStats, LoadOutcome
from tiffin.storage import tables
from tiffin.storage.cursors import INITIAL_ID_CURSOR, Cursors
from tiffin.storage.warehouse import Table, Warehouse

REPORT_COLUMNS = (
    "workflow_key string, cursor_before bigint, rows_read bigint, rows_refused bigint, "
    "rows_loaded bigint, cursor_after bigint"
)


@dataclass(frozen=True)
class LoyaltyLoad:
    """Staging load for one relational table. Rows are stored unchanged."""

    source: str
    table: Table
    rules: tuple[Rule, ...]

    @property
    def quarantine(self) -> Table:
        """Quarantine table for rejected rows, with the first rule that each one violates."""
        return Table(
            f"quarantine.{self.source}", f"{self.table.columns}, reason string", ("id",)
        )

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the source rows that satisfy every rule."""
        return df.filter(f"NOT ({any_violation_condition(self.rules)})")

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the valid source rows after the initial cursor."""
        return self.valid(filter_after_id(df, INITIAL_ID_CURSOR))

    def full_load(self, sources: Sources) -> DataFrame:
        """Return the rows that a load from the initial cursor would store."""
        return self.accepted(sources.read_for_parsing(self.source))

    def store(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Upsert source rows, one per id, into the staging table or its quarantine table."""
        rejected = df.withColumn("reason", first_violation(self.rules)).filter(
            "reason IS NOT NULL"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.upsert(self.table, self.valid(df)),
            lambda: warehouse.upsert(self.quarantine, rejected),
        )

    def store_and_count(self, warehouse: Warehouse, df: DataFrame) -> ExtractStats:
        """Store ``df`` and return its stats. It is read more than once, so must be deterministic."""
        stats_df = df.agg(
            F.count("*"), F.count(first_violation(self.rules)), F.max("id")
        )
        stats, _ = run_concurrently(
            warehouse.spark, stats_df.first, lambda: self.store(warehouse, df)
        )
        return ExtractStats(*stats)

    def run(
        self,
        sources: Sources,
        warehouse: Warehouse,
        cursors: Cursors,
        batch_size: int | None,
    ) -> LoadOutcome:
        """Upsert the rows after the cursor. Rejected rows also advance the cursor."""
        cursor_before = cursors.last_id(self.source)
        df = filter_after_id(sources.read(self.source), cursor_before)
        if batch_size:
            df = materialize(get_next_id_batch(df, cursor_before, batch_size))
        rows_read, rows_rejected, max_id = self.store_and_count(warehouse, df)
        report = (
            self.source,
            cursor_before,
            rows_read,
            rows_rejected,
            rows_read - rows_rejected,
            max_id if rows_read else cursor_before,
        )
        return LoadOutcome(
            lambda: report, {"last_loaded_id": max_id} if rows_read else {}
        )


RANKS = LoyaltyLoad(
    "bonus_ranks",
    tables.STG_RANKS,
    (
        not_null("name"),
        not_null("bonus_percent"),
        not_null("min_payment_threshold"),
        non_negative("bonus_percent"),
        non_negative("min_payment_threshold"),
    ),
)
ACCOUNTS = LoyaltyLoad("bonus_users", tables.STG_ACCOUNTS, (not_null("order_user_id"),))
EVENTS = LoyaltyLoad(
    "bonus_outbox",
    tables.STG_EVENTS,
    (not_null("event_ts"), not_null("event_type"), not_null("event_value")),
)
