"""Reports on order stage durations, distinct users and delivery times per restaurant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.detail.orders import IS_CLOSED, filter_dated_finished_orders
from tiffin.functions.payloads import null_to_empty
from tiffin.functions.times import month_start, seconds_between
from tiffin.operators.medians import compute_group_stats

# 2^14 registers give a standard error of 0.8%, and negligible error for small groups.
_HLL_LG_CONFIG_K = 14
# Bounds the rank error of an approximate quantile to 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000


def compute_stage_durations(documents: DataFrame) -> DataFrame:
    """Aggregate the seconds between consecutive order statuses per restaurant and transition."""
    status_pairs_expr = """transform(
        statuses, (entry, i) -> struct(entry AS earlier, get(statuses, i + 1) AS later)
    )"""
    transitions = (
        documents.selectExpr("restaurant", f"inline({status_pairs_expr})")
        .select(
            null_to_empty("restaurant.id").alias("restaurant_id"),
            F.upper("earlier.status").alias("from_status"),
            F.upper("later.status").alias("to_status"),
            seconds_between(F.col("earlier.dttm"), F.col("later.dttm")).alias(
                "seconds"
            ),
        )
        .dropna()
    )
    group_keys = ["restaurant_id", "from_status", "to_status"]
    return compute_group_stats(transitions, group_keys, "seconds").selectExpr(
        *group_keys,
        "count AS transitions",
        "mean AS mean_seconds",
        "median AS median_seconds",
        "max AS max_seconds",
    )


def estimate_reach(documents: DataFrame) -> DataFrame:
    """Count closed orders and estimate distinct users per restaurant, by month and overall.

    One HyperLogLog sketch is built per restaurant and month, and these are merged for the 'all'
    period.
    """
    closed_orders = filter_dated_finished_orders(documents).filter(IS_CLOSED)
    monthly_sketches = (
        closed_orders.selectExpr(
            "restaurant.id AS restaurant_id",
            "left(date, 7) AS month",
            "`user`.id AS user_id",
        )
        .dropna()
        .groupBy("restaurant_id", "month")
        # Hash the user id first, because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K).alias("users"),
        )
    )
    return (
        monthly_sketches.selectExpr("*", "explode(array(month, 'all')) AS period")
        .groupBy("restaurant_id", "period")
        .agg(
            F.sum("orders").alias("orders_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"),
        )
    )


def estimate_delivery_percentiles(records: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times in seconds per restaurant and month."""
    seconds = seconds_between(F.col("order_ts"), F.col("delivery_ts")).cast("double")
    quantiles = F.percentile_approx(seconds, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        records.filter("delivery_ts >= order_ts")
        .groupBy("restaurant_id", month_start("order_ts").alias("order_month"))
        .agg(
            F.count("*").alias("deliveries"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
            quantiles[2].alias("p99_seconds"),
        )
    )
