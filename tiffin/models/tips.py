"""Monthly linear regression of tips, used to budget tip payouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import materialize

# Bill and rating are treated as collinear when 1 - r^2 falls below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_monthly_tip_models(deliveries_df: DataFrame) -> DataFrame:
    """Regress tip on bill and rating per month, returning the least-squares coefficients and RMSE.

    All months are fitted at once from their covariances. Months without a unique solution get
    nulls. RMSE is computed in a second pass because deriving it from the covariances suffers
    from catastrophic cancellation when the fit is good.
    """
    training_df = materialize(
        deliveries_df.filter("order_ts IS NOT NULL").selectExpr(
            "trunc(order_ts, 'month') AS order_month",
            "double(order_sum) AS bill",
            "courier_rate AS rate",
            "double(courier_tips_sum) AS tip",
        )
    )
    variables = ("bill", "rate", "tip")
    moments_df = training_df.groupBy("order_month").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in variables],
        *[
            F.covar_pop(a, b).alias(f"{a}_{b}")
            for a in variables
            for b in variables
            if a <= b
        ],
        # Rounding errors from merging partitions can give a constant feature nonzero variance.
        F.expr("min(bill) < max(bill) AND min(rate) < max(rate) AS both_vary"),
    )
    models_df = (
        moments_df.selectExpr(
            "*", "bill_bill * rate_rate - bill_rate * bill_rate AS determinant"
        )
        .filter(
            f"both_vary AND determinant > {_COLLINEARITY_TOLERANCE} * bill_bill * rate_rate"
        )
        .selectExpr(
            "order_month",
            "(bill_tip * rate_rate - rate_tip * bill_rate) / determinant AS sum_weight",
            "(rate_tip * bill_bill - bill_tip * bill_rate) / determinant AS rate_weight",
            "mean_tip - sum_weight * mean_bill - rate_weight * mean_rate AS intercept",
        )
    )
    residual = F.expr("tip - intercept - sum_weight * bill - rate_weight * rate")
    # Safe to broadcast: there is one model per month, and years have only four digits.
    return (
        training_df.join(F.broadcast(models_df), "order_month", "left")
        .groupBy("order_month")
        .agg(
            F.count("*").alias("deliveries"),
            *[
                F.first(name).alias(name)
                for name in ("intercept", "sum_weight", "rate_weight")
            ],
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
    )
