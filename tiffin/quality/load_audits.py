"""Audits of the rows that the detail loads reject or overwrite."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.detail.orders import REJECT_REASONS
from tiffin.detail.sales import SALE_KEY, get_latest_items
from tiffin.operators.lookup import lookup_join
from tiffin.session import materialize, create_local_df

log = logging.getLogger(__name__)


def summarise_order_outcomes(validated_orders: DataFrame) -> DataFrame:
    """Return the count and share of orders per outcome: loaded, or the first failed check."""
    counts = dict.fromkeys(("loaded", *REJECT_REASONS), 0)
    counts.update(
        validated_orders.groupBy(F.expr("coalesce(reject_reason, 'loaded')"))
        .count()
        .collect()
    )
    total = sum(counts.values())
    if not counts["loaded"]:
        log.warning("no order was loaded out of %d staged", total)
    rows = [
        (outcome, count, count / total if total else None)
        for outcome, count in counts.items()
    ]
    schema = "outcome string, order_count bigint, share double"
    return create_local_df(validated_orders.sparkSession, rows, schema)


def find_superseded_items(items: DataFrame) -> DataFrame:
    """Return payment items overwritten by a later item, flagging whether the amounts changed."""
    amounts_expr = "struct(quantity, price, bonus_payment, bonus_grant) AS amounts"
    columns = ("event_id", "position", *SALE_KEY, "total_sum")
    items = materialize(items.selectExpr(*columns, amounts_expr))
    latest_items = get_latest_items(items).selectExpr(
        *SALE_KEY, "struct(event_id, position, total_sum, amounts) AS winner"
    )
    return (
        lookup_join(items, latest_items, SALE_KEY)
        .filter("event_id != winner.event_id OR position != winner.position")
        .selectExpr(
            *columns,
            "winner.event_id AS winning_event_id",
            "winner.total_sum AS winning_total_sum",
            "amounts != winner.amounts AS changed",
        )
    )
