"""Match the order stream with the payment stream to flag unpaid closed orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.detail.sales import parse_payments
from tiffin.operators.ordered_joins import count_events_between
from tiffin.session import materialize
from tiffin.staging import loyalty
from tiffin.storage.warehouse import Table, Warehouse, partition_by_month
from tiffin.streaming.micro_batches import start_job

# Close events are identified by change id and payments by event id. Their timestamps are immutable
# and are included in the keys so that each batch can prune to the monthly partitions it needs.
ORDER_EVENT_TIMES = Table(
    "live.order_moments",
    "is_payment boolean, id bigint, order_key string, moment timestamp_ntz",
    key=("is_payment", "id", "moment"),
    partitioning=partition_by_month("moment"),
)
PAYMENT_MATCHES = Table(
    "live.payment_matches",
    "change_id bigint, order_key string, closed_at timestamp_ntz, payments bigint, "
    "first_paid_at timestamp_ntz",
    key=("change_id", "closed_at"),
    partitioning=partition_by_month("closed_at"),
)

_MATCH_TOLERANCE = "INTERVAL 1 HOUR"


def match_payments(
    versions: DataFrame,
    outbox: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``PAYMENT_MATCHES``, counting payments within an hour of each order close event.

    A close event is written immediately, even with no payments, and is updated as payments
    arrive. A stream-stream outer join would delay unmatched rows until the watermark had passed.
    """
    close_events = versions.filter("upper(final_status) = 'CLOSED'").selectExpr(
        "false AS is_payment",
        "change_id AS id",
        "_id AS order_key",
        "update_ts AS moment",
    )
    payment_events = parse_payments(loyalty.EVENTS.accepted(outbox)).selectExpr(
        "true AS is_payment",
        "event_id AS id",
        "order_id AS order_key",
        "event_ts AS moment",
    )
    order_events = close_events.unionByName(payment_events).dropna()
    return start_job(
        "payment_matches", order_events, warehouse, apply_moments, interval
    )


def apply_moments(warehouse: Warehouse, moments: DataFrame) -> None:
    """Process a micro-batch of close and payment events, and rematch the affected orders."""
    changes = materialize(warehouse.preview(ORDER_EVENT_TIMES, moments.distinct()))
    new_events = changes.select(ORDER_EVENT_TIMES.schema.names)
    stored_events = warehouse.read_matching(
        ORDER_EVENT_TIMES, new_events.select("order_key").distinct()
    )
    all_events = new_events.unionByName(stored_events)
    close_events = all_events.filter("NOT is_payment").selectExpr(
        "id AS change_id", "order_key", "moment AS closed_at"
    )
    matches = count_events_between(
        close_events,
        all_events.filter("is_payment"),
        ["order_key"],
        "moment",
        start=F.expr(f"closed_at - {_MATCH_TOLERANCE}"),
        end=F.expr(f"closed_at + {_MATCH_TOLERANCE}"),
    )
    column_renames = {"events": "payments", "first_at": "first_paid_at"}
    # Write the matches first: once the events are stored, a retried batch detects no changes.
    warehouse.upsert(PAYMENT_MATCHES, matches.withColumnsRenamed(column_renames))
    warehouse.apply(ORDER_EVENT_TIMES, changes)
