"""Incrementally update staging tables from streams of outbox rows and document versions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.sources.batches import filter_after_id
from tiffin.staging import documents, loyalty
from tiffin.storage.cursors import INITIAL_ID_CURSOR
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.micro_batches import start_job


def stage_events(
    outbox: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert events by id and quarantine rejects. Unlike a cursor load, this handles late ids."""
    return start_job("event_staging", outbox, warehouse, _upsert_events, interval)


def stage_documents(
    versions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    collection: documents.DocumentLoad = documents.ORDERS,
) -> StreamingQuery:
    """Upsert each document's latest version, regardless of arrival order."""
    job_name = f"{collection.source}_staging"
    return start_job(job_name, versions, warehouse, collection.store, interval)


def _upsert_events(warehouse: Warehouse, batch: DataFrame) -> None:
    loyalty.EVENTS.store(
        warehouse, filter_after_id(batch, INITIAL_ID_CURSOR).dropDuplicates(["id"])
    )
