"""Build courier and delivery rows from feed records read from API pages or staging."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.money import MONEY_TYPE
from tiffin.functions.payloads import parse_json
from tiffin.operators.columns import with_columns_once
from tiffin.operators.constraints import (
    any_violation_condition,
    first_violation,
    not_null,
)
from tiffin.operators.ranking import latest_per_key

# Record fields needed to build the delivery table.
DELIVERY_FIELDS = ("order_id", "order_ts", "courier_id", "sum", "tip_sum", "rate")

NUMERIC_FIELD_RULES = (not_null("sum"), not_null("tip_sum"), not_null("rate"))
HAS_NULL_NUMERIC_FIELD = any_violation_condition(NUMERIC_FIELD_RULES)


def decode_records(
    staged_df: DataFrame, key_col: str, payload_col: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Parse staged JSON payloads and add ``columns``, matching records read from API pages."""
    keyed_df = staged_df.withColumnRenamed(key_col, "record_key")
    parsed_df = with_columns_once(keyed_df, {"record": parse_json(payload_col)})
    return with_columns_once(parsed_df, columns).drop("record")


def couriers(records_df: DataFrame) -> DataFrame:
    """Return one row per courier. Couriers with the same name are not merged."""
    return records_df.selectExpr(
        "record_key AS courier_id", "coalesce(name, '') AS courier_name"
    )


def deliveries(records_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return typed deliveries with a non-null order sum, tip and rating, plus ``extra_cols``."""
    return records_df.filter(f"NOT ({HAS_NULL_NUMERIC_FIELD})").selectExpr(
        "record_key AS delivery_id",
        "order_id AS order_key",
        "order_ts",
        "coalesce(courier_id, '') AS courier_id",
        f"cast(sum AS {MONEY_TYPE}) AS order_sum",
        f"cast(tip_sum AS {MONEY_TYPE}) AS courier_tips_sum",
        "rate AS courier_rate",
        *extra_cols,
    )


def get_rejected_deliveries(records_df: DataFrame) -> DataFrame:
    """Return records that ``deliveries`` drops, with the first failed null check as ``reason``."""
    return records_df.filter(HAS_NULL_NUMERIC_FIELD).withColumns(
        {
            "delivery_id": F.col("record_key"),
            "reason": first_violation(NUMERIC_FIELD_RULES),
        }
    )


def select_delivery_per_order(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate deliveries by order, keeping the one with the highest ``delivery_id``."""
    order_deliveries_df = deliveries_df.filter("order_key IS NOT NULL").select(
        "order_key",
        "delivery_id",
        "courier_id",
        "order_sum",
        "courier_tips_sum",
        "courier_rate",
    )
    return latest_per_key(order_deliveries_df, ["order_key"], ["delivery_id"])
