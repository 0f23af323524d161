"""Forecast next week's closed orders per restaurant for courier and payout planning.

Most restaurants have too few orders to model individually. Weekly seasonality and growth are
therefore fitted to the pooled data, and the forecast is allocated by recent share of orders.
"""

from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tiffin.detail.orders import IS_CLOSED, filter_dated_finished_orders
from tiffin.session import materialize

_DAYS_PER_WEEK = 7
# Standard deviation of the prior on daily growth. It matters only when there are too few orders
# to estimate growth from the data.
_GROWTH_PRIOR = 0.05


def forecast_week(
    order_docs_df: DataFrame, first_day: date, half_life_days: int = 56
) -> DataFrame:
    """Forecast the seven days from ``first_day`` for each restaurant with earlier orders.

    A day's weight halves every ``half_life_days``. Each row also includes the ``actual`` count
    and a seasonal naive ``baseline``, which is the count from one week earlier.
    """
    closed_orders_df = filter_dated_finished_orders(order_docs_df).filter(
        f"{IS_CLOSED} AND restaurant.id IS NOT NULL"
    )
    daily_counts_df = materialize(
        closed_orders_df.groupBy(
            F.col("restaurant.id").alias("restaurant_id"),
            F.datediff("order_ts", F.lit(first_day)).alias("day"),
        )
        .count()
        .selectExpr(
            "*", f"if(day < 0, count * pow(2, day / {half_life_days}), NULL) AS weight"
        )
    )
    weekday_stats_df = (
        daily_counts_df.filter("day < 0")
        .groupBy(F.expr(f"pmod(day, {_DAYS_PER_WEEK}) AS weekday"))
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("sum(weight * day)").alias("moment"),
            F.min("day").alias("first_day"),
        )
    )
    factors = _fit_poisson_trend(weekday_stats_df.collect(), half_life_days)

    def build_week_counts_expr(start_day: int) -> str:
        count_exprs = [
            f"sum(if(day = {start_day + offset}, count, 0))"
            for offset in range(_DAYS_PER_WEEK)
        ]
        return f"array({', '.join(count_exprs)})"

    restaurant_stats_df = daily_counts_df.groupBy("restaurant_id").agg(
        F.sum("weight").alias("weight"),
        F.expr(build_week_counts_expr(0)).alias("this_week"),
        F.expr(build_week_counts_expr(-_DAYS_PER_WEEK)).alias("last_week"),
    )
    return (
        restaurant_stats_df.filter("weight IS NOT NULL")
        .select("*", F.posexplode(F.lit(factors)).alias("ahead", "factor"))
        .selectExpr(
            "restaurant_id",
            f"DATE '{first_day}' + ahead AS forecast_date",
            "this_week[ahead] AS actual",
            "last_week[ahead] AS baseline",
            "weight * factor AS forecast",
        )
    )


def _fit_poisson_trend(weekday_stats: list[Row], half_life_days: int) -> list[float]:
    """Fit orders = weekday level * exp(growth * day) by weighted Poisson likelihood.

    For a given growth rate, the optimal levels match each weekday's weighted total. The optimal
    growth rate also matches the weighted mean day, so the seven weekday rows are sufficient
    statistics for both.
    """
    weights = np.zeros(_DAYS_PER_WEEK)
    for row in weekday_stats:
        weights[row.weekday] = row.weight
    if not weights.any():
        return [0.0] * _DAYS_PER_WEEK
    history_days = -min(row.first_day for row in weekday_stats)
    days = np.arange(-max(history_days, _DAYS_PER_WEEK), 0)

    def fit_levels(growth: float) -> tuple[np.ndarray, float]:
        exponents = (np.log(2) / half_life_days + growth) * days
        exposure = np.exp(exponents - exponents.max())
        levels = weights / np.bincount(days % _DAYS_PER_WEEK, exposure)
        return (
            levels * np.exp(-exponents.max()),
            (levels[days % _DAYS_PER_WEEK] * exposure) @ days,
        )

    def compute_gradient(growth: float) -> float:
        return (
            fit_levels(growth)[1]
            + growth / _GROWTH_PRIOR**2
            - sum(row.moment for row in weekday_stats)
        )

    # With under two weeks of history, growth cannot be separated from weekly seasonality.
    growth = _find_root(compute_gradient) if history_days >= 2 * _DAYS_PER_WEEK else 0.0
    return (
        fit_levels(growth)[0]
        * np.exp(growth * np.arange(_DAYS_PER_WEEK))
        / weights.sum()
    ).tolist()


def _find_root(func: Callable[[float], float]) -> float:
    """Find the root of an unbounded, monotonically increasing function by bisection."""
    low, high = -_GROWTH_PRIOR, _GROWTH_PRIOR
    while func(low) > 0 or func(high) < 0:
        low, high = 2 * low, 2 * high
    while high - low > 1e-13:
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) < 0 else (low, mid)
    return low
