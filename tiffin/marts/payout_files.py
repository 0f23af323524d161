"""CSV exports of the courier ledger for the payment system, partitioned by month.

Each export is named after the ledger load that last changed its month::

    month=2024-02/00000001-1    superseded
    month=2024-02/00000004-1    current
    month=2024-03/00000004-1    current

Each export contains the month's full pay. Adjustments to paid months are in the payout journal.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.money import sum_money
from tiffin.session import run_concurrently, create_local_df
from tiffin.storage.folders import Folder
from tiffin.storage.tables import COURIER_LEDGER
from tiffin.storage.warehouse import Warehouse

_EXPORTS_DIR = "exports.courier_payouts"
_SUPERSEDED = "_SUPERSEDED"

# RFC 4180 quoting with no whitespace trimming, so that names round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_payout_files(warehouse: Warehouse) -> list[str]:
    """Export the months whose ledger rows changed, and return each month's current export path.

    An unchanged month keeps its files, even after repeated closes or compactions. Previous
    exports of a changed month are marked superseded before the new one is marked complete, so
    a month never has two current exports.
    """
    last_loads = sorted(warehouse.last_loads(COURIER_LEDGER).items())
    export_jobs = [
        partial(_export_month, warehouse, month, load) for month, load in last_loads
    ]
    return run_concurrently(warehouse.spark, *export_jobs)


def list_expired_exports(warehouse: Warehouse) -> list[str]:
    """Return the paths of superseded and incomplete exports replaced by a later, complete one."""
    root = warehouse.folder(_EXPORTS_DIR)
    expired_paths = []
    for month in root.names():
        exports = _list_exports(root / month)
        if exports and exports[-1].is_complete():
            expired_paths += [export.path for export in exports[:-1]]
    return expired_paths


def read_payout_files(spark: SparkSession, export_paths: list[str]) -> DataFrame:
    """Read exports using the ledger schema. A malformed record fails the read."""
    if not export_paths:
        return create_local_df(spark, [], COURIER_LEDGER.stored_columns)
    reader = spark.read.schema(COURIER_LEDGER.stored_columns)
    payouts_df = reader.options(mode="FAILFAST", **_CSV_OPTIONS).csv(export_paths)
    return payouts_df.fillna("", subset=["courier_name"])


def compute_control_totals(payouts_df: DataFrame) -> DataFrame:
    """Compute monthly control totals to reconcile with the payment system before paying out."""
    return payouts_df.groupBy("settlement_year", "settlement_month").agg(
        F.count("*").alias("couriers"),
        F.sum("orders_count").alias("orders_count"),
        sum_money("courier_order_sum"),
        sum_money("courier_tips_sum"),
        sum_money("courier_reward_sum"),
    )


def _export_month(warehouse: Warehouse, month: int, load: int) -> str:
    month_folder = (
        warehouse.folder(_EXPORTS_DIR) / f"month={month // 100:04d}-{month % 100:02d}"
    )
    previous_exports = _list_exports(month_folder)
    prefix = f"{load:08d}-"
    attempts = [export for export in previous_exports if export.name.startswith(prefix)]
    if attempts and attempts[-1].is_complete():
        return attempts[-1].path
    target = month_folder / f"{prefix}{len(attempts) + 1}"
    ledger_df = warehouse.read(COURIER_LEDGER, partitions=[month])
    ledger_df.write.options(**_CSV_OPTIONS).csv(target.path)
    for export in previous_exports:
        if _SUPERSEDED not in export.names():
            export.create_file(_SUPERSEDED, b"")
    target.mark_complete()
    return target.path


def _list_exports(month_folder: Folder) -> list[Folder]:
    names = sorted(
        month_folder.names(), key=lambda name: list(map(int, name.split("-")))
    )
    return [month_folder / name for name in names]
