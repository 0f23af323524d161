"""Monthly platform margin."""

from pyspark.sql import DataFrame

from tiffin.functions.money import MONEY_TOTAL_TYPE, sum_money
from tiffin.marts.courier_ledger import with_settlement_month


def compute_monthly_margin(settlement_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Compute monthly margin as restaurant fees plus tip commission, minus courier pay.

    Uses the rounded amounts from both marts. The ledger's own fee column covers the same revenue,
    so it is excluded to avoid double counting.
    """
    month_cols = ["settlement_year", "settlement_month"]
    restaurant_amounts_df = with_settlement_month(
        settlement_df, "settlement_date"
    ).selectExpr(
        *month_cols,
        "order_processing_fee AS fee_income",
        "0 AS courier_pay",
        "0 AS tip_commission",
    )
    courier_amounts_df = ledger_df.selectExpr(
        *month_cols,
        "0 AS fee_income",
        "courier_order_sum AS courier_pay",
        "courier_order_sum + courier_tips_sum - courier_reward_sum AS tip_commission",
    )
    margin_expr = f"cast(fee_income + tip_commission - courier_pay AS {MONEY_TOTAL_TYPE}) AS margin"
    return (
        restaurant_amounts_df.unionByName(courier_amounts_df)
        .groupBy(*month_cols)
        .agg(
            sum_money("fee_income"),
            sum_money("courier_pay"),
            sum_money("tip_commission"),
        )
        .selectExpr("*", margin_expr)
    )
