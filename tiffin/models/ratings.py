"""Courier ratings adjusted for restaurant effects, used to check that pay tiers are fair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lookup import lookup_join
from tiffin.session import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def compute_adjusted_ratings(
    deliveries_df: DataFrame, num_iterations: int = 10, damping: int = 5
) -> DataFrame:
    """Fit rating = mean + restaurant effect + courier effect by alternating damped means.

    ``deliveries_df`` must include ``restaurant_id``; unrated deliveries are excluded. ``damping``
    is a pseudo-count of zero-effect deliveries, which shrinks small-sample estimates toward the
    mean. Iterations run on totals per courier and restaurant rather than individual deliveries.
    """
    rated_df = deliveries_df.filter("courier_id != '' AND courier_rate > 0")
    pair_totals_df = materialize(
        rated_df.groupBy("courier_id", "restaurant_id").agg(
            F.count("*").alias("deliveries"), F.sum("courier_rate").alias("stars")
        )
    )
    global_mean = (
        pair_totals_df.selectExpr("sum(stars) / sum(deliveries)").first()[0] or 0.0
    )
    residual = F.col("stars") - F.col("deliveries") * (F.col("effect") + global_mean)
    effect = (F.sum(residual) / (F.sum("deliveries") + damping)).alias("effect")
    totals = [F.sum(name).alias(name) for name in ("deliveries", "stars")]

    couriers_df = pair_totals_df.groupBy("courier_id").agg(
        F.lit(0.0).alias("effect"), *totals
    )
    for iteration in range(num_iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            couriers_df = materialize(couriers_df)
        with_courier_effect_df = lookup_join(
            pair_totals_df, couriers_df.select("courier_id", "effect"), "courier_id"
        )
        restaurants_df = with_courier_effect_df.groupBy("restaurant_id").agg(effect)
        with_restaurant_effect_df = lookup_join(
            pair_totals_df, restaurants_df, "restaurant_id"
        )
        couriers_df = with_restaurant_effect_df.groupBy("courier_id").agg(
            effect, *totals
        )
    return couriers_df.select(
        "courier_id",
        "deliveries",
        F.expr("stars / deliveries").alias("raw_rating"),
        (F.col("effect") + global_mean).alias("adjusted_rating"),
    )
