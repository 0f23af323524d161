"""Monitor outbox volume and duplicate payloads per event type, in 15-minute event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.storage.summaries import upsert_and_summarise
from tiffin.storage.warehouse import Table, Warehouse, partition_by_month
from tiffin.streaming.micro_batches import start_job

EVENT_DIGESTS = Table(
    "live.event_digests",
    "id bigint, window_start timestamp_ntz, event_type string, digest binary",
    key=("window_start", "id"),
    partitioning=partition_by_month("window_start"),
)
OUTBOX_WINDOWS = Table(
    "live.outbox_windows",
    "window_start timestamp_ntz, event_type string, event_count bigint, "
    "distinct_payloads bigint, max_id bigint",
    key=("window_start", "event_type"),
    partitioning=partition_by_month("window_start"),
)


def monitor_outbox(
    outbox: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``OUTBOX_WINDOWS``. Fewer distinct payloads than events suggests resent events."""
    return start_job("outbox_windows", outbox, warehouse, apply_events, interval)


def apply_events(warehouse: Warehouse, outbox: DataFrame) -> None:
    """Process a micro-batch of outbox rows, storing the SHA-256 digest of each payload."""
    digests = outbox.dropna(subset=["event_ts", "event_type"]).select(
        "id",
        F.window("event_ts", "15 minutes")["start"].alias("window_start"),
        "event_type",
        F.unhex(F.sha2("event_value", 256)).alias("digest"),
    )
    upsert_and_summarise(
        warehouse, EVENT_DIGESTS, digests.distinct(), OUTBOX_WINDOWS, _aggregate_windows
    )


def _aggregate_windows(digests: DataFrame) -> DataFrame:
    return digests.groupBy(*OUTBOX_WINDOWS.key).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("digest").alias("distinct_payloads"),
        F.max("id").alias("max_id"),
    )
