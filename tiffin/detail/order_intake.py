"""Track orders across runs to see how long each waited for a late-arriving dimension and why."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tiffin.detail.star import SourceStar
from tiffin.operators.ranking import latest_per_key
from tiffin.session import materialize, run_concurrently
from tiffin.sources.landing import Sources
from tiffin.storage.warehouse import Table, Warehouse

ACCEPTED_ORDERS = Table(
    "intake.accepted_orders",
    "order_key string, order_status string, order_ts timestamp_ntz, restaurant_id string, "
    "user_id string, courier_id string, first_seen_run int, first_reason string, "
    "first_loaded_run int",
    key=("order_key",),
)
PENDING_ORDERS = Table(
    "intake.waiting_orders",
    "order_key string, reject_reason string, failed_value string, first_seen_run int, "
    "first_reason string",
    key=("order_key",),
)

_VALIDATION_COLUMNS = (
    "order_key",
    "order_status",
    "order_ts",
    "restaurant_id",
    "user_id",
    "courier_id",
    "reject_reason",
    "failed_value",
)


def get_intake_history(warehouse: Warehouse) -> DataFrame:
    """Return each order's first-seen run, its reject reason then, and the run that loaded it."""
    orders_df = warehouse.read(ACCEPTED_ORDERS).unionByName(
        warehouse.read(PENDING_ORDERS), allowMissingColumns=True
    )
    history_df = orders_df.select(
        "order_key", "first_seen_run", "first_reason", "first_loaded_run"
    )
    # Deduplicate: a run interrupted between its two writes can leave an order in both tables.
    return latest_per_key(history_df, ["order_key"], ["first_loaded_run"])


def record_run(warehouse: Warehouse, validated_df: DataFrame, run: int) -> None:
    """Upsert a run's accepted orders and overwrite the pending table with those never accepted.

    ``validated_df`` contains every order staged so far. A later rejection does not remove an
    order that was already loaded.
    """
    with_history_df = materialize(
        validated_df.join(
            get_intake_history(warehouse), "order_key", "left"
        ).selectExpr(
            *_VALIDATION_COLUMNS,
            f"coalesce(first_seen_run, {run}) AS first_seen_run",
            "if(first_seen_run IS NULL, reject_reason, first_reason) AS first_reason",
            f"coalesce(first_loaded_run, nvl2(reject_reason, NULL, {run})) AS first_loaded_run",
        )
    )
    warehouse.upsert(ACCEPTED_ORDERS, with_history_df.filter("reject_reason IS NULL"))
    warehouse.replace(
        PENDING_ORDERS, with_history_df.filter("first_loaded_run IS NULL")
    )


def replay_runs(
    sources: Sources, warehouse: Warehouse, run_times: Sequence[datetime | None]
) -> None:
    """Record one run per timestamp, using the source data before it. ``None`` means now."""

    def validate_before(cutoff: datetime | None) -> DataFrame:
        return materialize(
            SourceStar(sources.before(cutoff)).screened_orders.select(
                *_VALIDATION_COLUMNS
            )
        )

    # Validation does not depend on earlier runs; only recording the results must be sequential.
    validated_dfs = run_concurrently(
        sources.spark, *[partial(validate_before, cutoff) for cutoff in run_times]
    )
    for run, validated_df in enumerate(validated_dfs, start=1):
        record_run(warehouse, validated_df, run)
