"""Stage the latest version of each document as canonical JSON, using a timestamp cursor."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.functions.canonical import to_canonical_document
from tiffin.operators.columns import with_columns_once
from tiffin.operators.ranking import latest_per_key
from tiffin.session import materialize, run_concurrently
from tiffin.sources.batches import filter_after_timestamp, get_next_document_batch
from tiffin.sources.landing import Sources
from tiffin.staging.outcome import LoadOutcome
from tiffin.storage import tables
from tiffin.storage.cursors import INITIAL_TIME_CURSOR, Cursors
from tiffin.storage.warehouse import Table, Warehouse

REPORT_SCHEMA = (
    "workflow_key string, cursor_before timestamp_ntz, versions_read bigint, "
    "documents_upserted bigint, cursor_after timestamp_ntz"
)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each document's latest version as typed columns; the highest ``change_id`` breaks ties.

    These are the versions that staging stores. Reports read this instead of the staged JSON to
    benefit from column pruning.
    """
    return latest_per_key(
        filter_after_timestamp(versions, INITIAL_TIME_CURSOR),
        ["_id"],
        ["update_ts", "change_id"],
    )


def encode_documents(documents: DataFrame) -> DataFrame:
    """Serialize documents to staging rows. The payload includes every column but ``change_id``."""
    payload_schema = StructType(
        [field for field in documents.schema if field.name != "change_id"]
    )
    return documents.select(
        F.col("_id").alias("object_id"),
        to_canonical_document(payload_schema).alias("object_value"),
        "update_ts",
        "change_id",
    )


def decode_documents(staged: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse staged payloads with ``schema_ddl``, keeping each row's key and update time."""
    parsed = with_columns_once(
        staged, {"document": F.from_json("object_value", schema_ddl)}
    )
    return parsed.selectExpr("object_id AS _id", "update_ts", "document.*")


@dataclass(frozen=True)
class DocumentLoad:
    """Staging load for one document collection."""

    source: str
    table: Table

    def latest(self, sources: Sources) -> DataFrame:
        """Return the latest version of each document in the collection."""
        return get_latest_versions(sources.read(self.source))

    def full_load(self, sources: Sources) -> DataFrame:
        """Return the rows that a load from the initial cursor would store."""
        return encode_documents(self.latest(sources))

    def store(self, warehouse: Warehouse, versions: DataFrame) -> None:
        """Upsert possibly out-of-order versions. An older one never overwrites a newer one."""
        warehouse.upsert(self.table, encode_documents(get_latest_versions(versions)))

    def run(
        self,
        sources: Sources,
        warehouse: Warehouse,
        cursors: Cursors,
        batch_size: int | None,
    ) -> LoadOutcome:
        """Upsert the versions after the cursor, which is kept at full timestamp precision."""
        cursor_before = cursors.last_time(self.source)
        versions = filter_after_timestamp(sources.read(self.source), cursor_before)
        if batch_size:
            batch = get_next_document_batch(versions, cursor_before, batch_size)
            versions = materialize(batch.drop("next_cursor"))
        stats_df = versions.agg(F.count("change_id"), F.max("update_ts"))
        (rows_read, max_ts), _ = run_concurrently(
            warehouse.spark, stats_df.first, lambda: self.store(warehouse, versions)
        )
        report = partial(self._report, versions, cursor_before, max_ts or cursor_before)
        return LoadOutcome(report, {"last_loaded_ts": max_ts} if rows_read else {})

    def _report(
        self, versions: DataFrame, cursor_before: datetime, cursor_after: datetime
    ) -> tuple:
        version_counts = versions.groupBy("_id").agg(
            F.count_distinct("change_id").alias("versions")
        )
        totals = version_counts.selectExpr(
            "coalesce(sum(versions), 0)", "count(*)"
        ).first()
        return self.source, cursor_before, *totals, cursor_after


RESTAURANTS = DocumentLoad("restaurant_docs", tables.STG_RESTAURANTS)
USERS = DocumentLoad("user_docs", tables.STG_USERS)
ORDERS = DocumentLoad("order_docs", tables.STG_ORDERS)
