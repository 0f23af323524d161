"""Append-only journal of the courier transfers made by each monthly close.

Late-arriving ratings, tips and payments can change months that were already paid. Each close
therefore pays or claws back only the difference between the amount now due and the amount already
transferred. The transfers for a courier and month always sum to the latest reward.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.storage.tables import COURIER_LEDGER
from tiffin.storage.warehouse import Table, Warehouse, partition_by_value

log = logging.getLogger(__name__)

PAYOUT_JOURNAL = Table(
    "cdm.courier_payout_journal",
    "close_number int, courier_id string, settlement_year int, settlement_month int, "
    "reward_due decimal(14,2), paid_before decimal(14,2), transfer decimal(14,2)",
    key=("close_number", *COURIER_LEDGER.key),
    partitioning=partition_by_value("close_number"),
)


def record_period_close(
    warehouse: Warehouse,
    ledger_df: DataFrame,
    close_number: int,
    as_of: datetime | None = None,
) -> None:
    """Record the transfers for ``close_number``, covering ledger months that ended by ``as_of``.

    Without ``as_of``, all months are covered. The write is atomic and idempotent: it is a no-op
    unless ``close_number`` exceeds every recorded close number, so a rerun never pays twice.
    """
    journal_df = warehouse.read(PAYOUT_JOURNAL)
    if not journal_df.filter(f"close_number >= {close_number:d}").isEmpty():
        log.info("close %d has been recorded already", close_number)
        return
    key_cols = COURIER_LEDGER.key
    amounts_df = ledger_df.selectExpr(
        *key_cols, "courier_reward_sum AS due", "0 AS paid"
    ).union(journal_df.selectExpr(*key_cols, "0", "transfer"))
    if as_of:
        amounts_df = amounts_df.filter(
            f"settlement_year * 100 + settlement_month < {as_of:%Y%m}"
        )
    entries_df = amounts_df.groupBy(*key_cols).agg(
        F.sum("due").alias("reward_due"),
        F.sum("paid").alias("paid_before"),
        F.expr("sum(due - paid) AS transfer"),
        F.lit(close_number).alias("close_number"),
    )
    warehouse.upsert(PAYOUT_JOURNAL, entries_df.filter("transfer != 0"))
