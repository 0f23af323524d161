"""Predict which orders will be cancelled and therefore excluded from settlement."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.detail.orders import filter_dated_finished_orders
from tiffin.operators.lookup import lookup_join
from tiffin.session import materialize

_NUM_FOLDS = 5
_NUMERIC_FEATURES = ("log_cost", "log_items", "log_units")
# Target encoding smoothing: the order count at which a value's own rate and the base rate have
# equal weight.
_CATEGORY_SMOOTHING = {"quarter_of_day": 20, "restaurant_id": 30, "user_id": 60}


def score_cancellations(order_docs_df: DataFrame, train_before: datetime) -> DataFrame:
    """Train on finished orders placed before ``train_before``, and score the later ones.

    The model is a logistic regression on order size and target-encoded cancellation rates by time
    of day, restaurant and user. Both the encodings and the model use only training labels.
    """
    orders_df = materialize(_prepare_orders(order_docs_df, train_before))
    counts_df = orders_df.filter("training").selectExpr(
        "count(*)", "count_if(cancelled)"
    )
    train_count, cancelled_count = counts_df.first()
    base_rate = (cancelled_count + 1) / (train_count + 2)
    probability = F.lit(base_rate)
    if 0 < cancelled_count < train_count:
        orders_df = materialize(_add_features(orders_df, base_rate))
        probability = _fit_logistic_regression(orders_df.filter("training"))
    scoring_df = orders_df.filter("NOT training")
    return scoring_df.select("order_key", "cancelled", probability.alias("probability"))


def _prepare_orders(order_docs_df: DataFrame, train_before: datetime) -> DataFrame:
    def sum_over_items(item_expr: str) -> str:
        return f"aggregate(order_items, 0D, (total, item) -> total + coalesce({item_expr}, 0))"

    cost_expr = f"coalesce(double(cost), {sum_over_items('double(item.price) * item.quantity')})"
    return filter_dated_finished_orders(order_docs_df).selectExpr(
        "_id AS order_key",
        "order_status = 'CANCELLED' AS cancelled",
        f"order_ts < TIMESTAMP_NTZ '{train_before}' AS training",
        f"pmod(xxhash64(_id), {_NUM_FOLDS}) AS fold",
        "int(substr(date, 12, 2)) DIV 6 AS quarter_of_day",
        "coalesce(restaurant.id, '') AS restaurant_id",
        "coalesce(`user`.id, '') AS user_id",
        f"log1p(greatest({cost_expr}, 0)) AS log_cost",
        "log1p(greatest(array_size(order_items), 0)) AS log_items",
        f"log1p(greatest({sum_over_items('item.quantity')}, 0)) AS log_units",
    )


def _add_features(orders_df: DataFrame, base_rate: float) -> DataFrame:
    """Add the ``features`` column, using out-of-fold target encoding for training orders.

    Otherwise the rate for a user with few orders would leak the order's own label.
    """
    fold_filters = [f"fold != {fold}" for fold in range(_NUM_FOLDS)] + ["true"]
    train_df = orders_df.filter("training")
    for category, smoothing in _CATEGORY_SMOOTHING.items():
        log_rates = ", ".join(
            f"ln((count_if({fold_filter} AND cancelled) + {smoothing * base_rate}D) "
            f"/ (count_if({fold_filter}) + {smoothing}))"
            for fold_filter in fold_filters
        )
        rates_df = train_df.groupBy(category).agg(
            F.expr(f"array({log_rates}) AS {category}_rates")
        )
        if category == "quarter_of_day":
            # Broadcast these four rows; a shuffle on four keys would send all orders to four tasks.
            rates_df = F.broadcast(rates_df)
        orders_df = lookup_join(orders_df, rates_df, category, "left")
    rate_index = f"int(if(training, fold, {_NUM_FOLDS}))"
    encoded_exprs = [
        f"coalesce({name}_rates[{rate_index}], ln({base_rate}D))"
        for name in _CATEGORY_SMOOTHING
    ]
    features_expr = (
        f"array({', '.join([*_NUMERIC_FEATURES, *encoded_exprs])}) AS features"
    )
    return orders_df.selectExpr("order_key", "cancelled", "training", features_expr)


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit and return the probability as an expression on ``features``, so scoring needs no model."""
    labeled_df = train_df.select(
        F.col("cancelled").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    model = LogisticRegression(regParam=0.005, tol=1e-5).fit(labeled_df)
    # Round for reproducibility: the last digits depend on task completion order.
    terms = [
        F.col("features")[i] * round(float(w), 8)
        for i, w in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 8)))))
