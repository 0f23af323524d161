"""Load individual detail tables from a landing folder into a new temporary warehouse.

Loads receive staging rows as a lazy DataFrame instead of reading a persisted table. The result
is the stored table, with foreign keys shown as business keys.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.detail import order_intake
from tiffin.detail.dimensions import build_key_lookup
from tiffin.detail.star import SourceStar, StoredStarSchema
from tiffin.operators.lookup import lookup_join
from tiffin.session import run_concurrently
from tiffin.sources.landing import Sources
from tiffin.staging.loads import build_staged_rows
from tiffin.storage import tables
from tiffin.storage.warehouse import Table, Warehouse

ORDER_KEYS = Table(
    "dds.order_keys", "order_key string", key=("order_key",), surrogate=True
)

MID_MONTH_RUNS = (
    datetime(2024, 1, 15),
    datetime(2024, 2, 15),
    datetime(2024, 3, 15),
    None,
)

_PRODUCT_ATTRIBUTES = ("restaurant_id", "product_name", "product_price", "active_from")


def all_payment_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the line items of all payment events, before key lookups and deduplication."""
    return SourceStar(Sources(spark, source_dir)).payment_items


def order_surrogates(
    spark: SparkSession,
    source_dir: str,
    first_load_cutoff: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Return each order's surrogate key after a load at ``first_load_cutoff`` and a full load."""
    sources, warehouse = _open(spark, source_dir)
    snapshots = []
    for load_sources in (sources.before(first_load_cutoff), sources):
        keys_df = (
            load_sources.read("order_docs").selectExpr("_id AS order_key").distinct()
        )
        warehouse.upsert(ORDER_KEYS, keys_df)
        snapshots.append(warehouse.read(ORDER_KEYS))
    first_df, second_df = snapshots
    return second_df.join(
        first_df.withColumnRenamed("id", "first_id"), "order_key", "left"
    ).selectExpr(
        "order_key", "if(first_id IS NULL, 2, 1) AS first_load", "first_id", "id"
    )


def order_retries(
    spark: SparkSession,
    source_dir: str,
    run_times: Sequence[datetime | None] = MID_MONTH_RUNS,
) -> DataFrame:
    """Return each order's first-seen run, its reject reason then, and the run that loaded it."""
    sources, warehouse = _open(spark, source_dir)
    order_intake.replay_runs(sources, warehouse, run_times)
    return order_intake.get_intake_history(warehouse)


def _open(spark: SparkSession, source_dir: str) -> tuple[Sources, Warehouse]:
    return Sources(spark, source_dir), Warehouse.scratch(spark)
