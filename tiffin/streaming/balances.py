"""Incrementally update each loyalty account's bonus balance from the payment stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.detail.sales import (
    ITEM_ORDER_COLUMNS,
    SALE_KEY,
    get_latest_items,
    payment_items,
)
from tiffin.session import materialize
from tiffin.staging import loyalty
from tiffin.storage.warehouse import Table, Warehouse, partition_by_month
from tiffin.streaming.micro_batches import start_job

BONUS_ITEMS = Table(
    "live.bonus_items",
    "order_key string, product_id string, event_id bigint, position int, account_id bigint, "
    "bonus_payment decimal(14,2), bonus_grant decimal(14,2), event_ts timestamp_ntz",
    key=SALE_KEY,
    version=ITEM_ORDER_COLUMNS,
    partitioning=partition_by_month("event_ts"),
)
# Each balance already includes the micro-batch that followed BONUS_ITEMS load ``after_load``.
BONUS_BALANCES = Table(
    "live.bonus_balances",
    "account_id bigint, items bigint, granted decimal(24,2), spent decimal(24,2), "
    "balance decimal(24,2), last_event_id bigint, after_load bigint",
    key=("account_id",),
)

_ADDITIVE_MEASURES = {"items": "1", "granted": "bonus_grant", "spent": "bonus_payment"}


def track_balances(
    outbox: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``BONUS_BALANCES``. Corrections retract the items they replace, across accounts."""
    return start_job("bonus_balances", outbox, warehouse, apply_bonuses, interval)


def apply_bonuses(warehouse: Warehouse, outbox: DataFrame) -> None:
    """Process a micro-batch of outbox rows, adding new items and subtracting replaced ones.

    Balances are written before items. If the job fails between the two writes, the retry is
    idempotent because ``after_load`` identifies the balances that already include the batch.
    """
    last_load = warehouse.last_load(BONUS_ITEMS)
    items = get_latest_items(payment_items(loyalty.EVENTS.accepted(outbox)))
    changes = materialize(warehouse.preview(BONUS_ITEMS, items))
    deltas = _compute_balance_deltas(changes)
    stored = warehouse.read_matching(BONUS_BALANCES, deltas.select("account_id"))
    previous = stored.select("account_id", F.struct("*").alias("before"))
    pending = deltas.join(previous, "account_id", "left").filter(
        f"NOT before.after_load <=> {last_load}"
    )
    updated = materialize(
        pending.selectExpr(
            "account_id",
            *[
                f"coalesce(before.{name}, 0) + {name} AS {name}"
                for name in _ADDITIVE_MEASURES
            ],
            # Null if an item of the account's last event was retracted and no newer event arrived.
            """CASE WHEN gained_event >= before.last_event_id OR before IS NULL THEN gained_event
                    WHEN NOT lost_event <=> before.last_event_id THEN before.last_event_id
               END AS last_event_id""",
        )
    )
    balances = _recompute_last_events(
        warehouse, updated.filter("items > 0"), changes
    ).selectExpr("*", "granted - spent AS balance", f"{last_load} AS after_load")
    warehouse.upsert(BONUS_BALANCES, balances, retract=updated.filter("items <= 0"))
    warehouse.apply(BONUS_ITEMS, changes)


def get_current_balances(warehouse: Warehouse) -> DataFrame:
    """Return each account's item count, bonuses granted and spent, balance and last event id."""
    return warehouse.read(BONUS_BALANCES).drop("after_load")


def _compute_balance_deltas(changes: DataFrame) -> DataFrame:
    columns = ("account_id", "event_id", "bonus_grant", "bonus_payment")
    additions = changes.selectExpr("1 AS sign", *columns)
    retractions = changes.select("_stored.*").selectExpr("-1 AS sign", *columns)
    signed_items = additions.union(retractions).filter("account_id IS NOT NULL")
    return signed_items.groupBy("account_id").agg(
        *[
            F.expr(f"sum(sign * {value}) AS {name}")
            for name, value in _ADDITIVE_MEASURES.items()
        ],
        F.expr("max(if(sign > 0, event_id, NULL)) AS gained_event"),
        F.expr("max(if(sign < 0, event_id, NULL)) AS lost_event"),
    )


def _recompute_last_events(
    warehouse: Warehouse, balances: DataFrame, changes: DataFrame
) -> DataFrame:
    """Recompute null ``last_event_id`` values, since a max cannot be retracted incrementally."""
    incomplete = balances.filter("last_event_id IS NULL").drop("last_event_id")
    stored_items = warehouse.read_matching(BONUS_ITEMS, incomplete.select("account_id"))
    columns = ("account_id", "event_id")
    unchanged_items = stored_items.join(changes, list(SALE_KEY), "left_anti").select(
        *columns
    )
    by_account = unchanged_items.union(changes.select(*columns)).groupBy("account_id")
    recomputed = incomplete.join(
        by_account.agg(F.max("event_id").alias("last_event_id")), "account_id"
    )
    return balances.filter("last_event_id IS NOT NULL").unionByName(recomputed)
