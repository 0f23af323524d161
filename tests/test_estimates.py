"""Test sketches against exact counts, and models against brute force or held-out outcomes."""

import math
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.landings import order
from tests.support.results import assert_same_rows, rows_of, run_spec_query
from tests.support.session import get_sample_folder
from tiffin import Sources
from tiffin.models import queries as models
from tiffin.models.cancellations import score_cancellations
from tiffin.models.demand import forecast_week
from tiffin.models.tips import fit_monthly_tip_models
from tiffin.reports import menus, restaurants
from tiffin.reports import queries as reports
from tiffin.session import materialize, create_local_df
from tiffin.staging import documents


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_sources):
    return (
        get_sample_folder("sf0.01")
        if request.param == "sample"
        else messy_sources.folder
    )


@pytest.fixture(scope="module")
def sample_orders(spark):
    return materialize(
        documents.ORDERS.latest(Sources(spark, get_sample_folder("sf0.01")))
    )


def test_reach_estimate_is_close_to_exact_distinct_user_count(spark, folder):
    estimated_rows = rows_of(reports.restaurant_reach(spark, folder))
    for (*actual_key, estimate), (*expected_key, exact_count) in zip(
        estimated_rows, run_spec_query("exact_reach", folder), strict=True
    ):
        assert actual_key == expected_key
        assert estimate >= 1
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_reach_estimate_is_accurate_at_high_cardinality(spark):
    orders_df = spark.range(300_000).selectExpr(
        "'CLOSED' AS final_status",
        "concat('2024-0', id % 3 + 1, '-01 12:00:00') AS date",
        "named_struct('id', 'r1') AS restaurant",
        "named_struct('id', string(id % 200000)) AS user",
    )
    estimates = dict(
        rows_of(restaurants.estimate_reach(orders_df), "period", "users_estimate")
    )
    expected = {
        "2024-01": 100_000,
        "2024-02": 100_000,
        "2024-03": 100_000,
        "all": 200_000,
    }
    assert estimates == pytest.approx(expected, rel=0.05)


def test_delivery_percentiles_are_observed_durations_within_rank_error(spark, folder):
    estimated_rows = rows_of(reports.delivery_times(spark, folder))
    exact_rows = run_spec_query("sorted_delivery_times", folder)
    for actual, (*group_key, durations) in zip(estimated_rows, exact_rows, strict=True):
        count = len(durations)
        assert actual[:3] == (*group_key, count)
        for quantile, value in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                value in durations[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )


def assert_heavy_hitters(result_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {product: estimate for product, estimate, _ in result_rows}
    assert {row[2] for row in result_rows} == {total}
    assert {
        product for product, n in exact_counts.items() if n >= 0.001 * total
    } <= estimates.keys()
    for product, estimate in estimates.items():
        assert exact_counts[product] >= 0.0005 * total
        assert abs(estimate - exact_counts[product]) <= 0.0005 * total


def test_frequent_products_includes_all_heavy_hitters(spark, folder):
    exact_counts = dict(run_spec_query("exact_product_counts", folder))
    assert_heavy_hitters(
        reports.frequent_products(spark, folder).collect(), exact_counts
    )


def test_frequent_products_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 1000 < 30 THEN id % 1000 WHEN id % 2500 = 77 THEN 77 ELSE -id END"
    items_df = spark.range(400_000, numPartitions=8).selectExpr(
        f"string({product_expr}) AS product_id"
    )
    counts = items_df.groupBy("product_id").count().toArrow().to_pydict()
    result_rows = menus.find_frequent_products(items_df, mergers=3).collect()
    assert_heavy_hitters(result_rows, dict(zip(*counts.values(), strict=True)))


def test_estimates_are_empty_for_empty_input(spark, land):
    empty_folder = land().folder
    for query in (
        reports.frequent_products,
        reports.restaurant_reach,
        reports.delivery_times,
        models.tip_models,
        models.fair_ratings,
    ):
        assert query(spark, empty_folder).collect() == []


def test_adjusted_ratings_match_row_by_row_reference(spark, folder):
    rated_deliveries = run_spec_query("rated_deliveries", folder)
    global_mean = np.mean([rating for *_, rating in rated_deliveries])
    effects = [defaultdict(float), defaultdict(float)]
    for factor in [1, 0] * 10:
        residuals = defaultdict(list)
        for row in rated_deliveries:
            residuals[row[factor]].append(
                row[2] - global_mean - effects[1 - factor][row[1 - factor]]
            )
        effects[factor] = {
            key: sum(values) / (len(values) + 5) for key, values in residuals.items()
        }

    expected = []
    for courier, effect in effects[0].items():
        courier_ratings = [
            rating for key, _, rating in rated_deliveries if key == courier
        ]
        expected.append(
            (
                courier,
                len(courier_ratings),
                np.mean(courier_ratings),
                global_mean + effect,
            )
        )
    assert_same_rows(models.fair_ratings(spark, folder).collect(), expected)


def test_tip_models_match_numpy_least_squares(spark, folder):
    rows_by_month = defaultdict(list)
    for _, _, order_ts, _, order_sum, tip, rating in run_spec_query(
        "delivery_table", folder
    ):
        if order_ts:
            rows_by_month[order_ts.date().replace(day=1)].append(
                (1, float(order_sum), rating, float(tip))
            )

    expected = []
    for month, rows in rows_by_month.items():
        features = np.array(rows)[:, :3]
        tips = np.array(rows)[:, 3]
        weights, _, rank, _ = np.linalg.lstsq(features, tips)
        fit = [*weights, np.sqrt(np.mean((features @ weights - tips) ** 2))]
        expected.append((month, len(rows), *(fit if rank == 3 else [None] * 4)))
    assert_same_rows(models.tip_models(spark, folder).collect(), expected)


def test_tip_model_is_null_for_rank_deficient_months(spark):
    points_by_month = {
        1: [(100, 4.0), (200, 5.0)],
        2: [(100, 4.1), (200, 4.1), (350, 4.1)],
        3: [(110, 1.1), (220, 2.2), (330, 3.3), (470, 4.7)],
        4: [(100, 4.0), (200, 5.0), (300, 3.0)],
    }
    rows = [
        (datetime(2024, month, 9), order_sum, rating, 1 + order_sum / 10 + 2 * rating)
        for month, points in points_by_month.items()
        for order_sum, rating in points
    ]
    schema = "order_ts timestamp_ntz, order_sum int, courier_rate double, courier_tips_sum double"

    model_rows = rows_of(fit_monthly_tip_models(create_local_df(spark, rows, schema)))

    assert [row[2:] for row in model_rows[:3]] == [(None,) * 4] * 3
    assert model_rows[3][2:] == pytest.approx((1, 0.1, 2, 0), abs=1e-9)


@pytest.mark.parametrize("partitions", [3, 8, 23])
def test_tip_model_is_null_for_constant_feature_regardless_of_partitioning(
    spark, partitions
):
    deliveries_df = spark.range(0, 115_000, 1, partitions).selectExpr(
        "add_months(DATE '2020-01-01', int(sqrt(pmod(hash(id), 48 * 48)))) AS order_ts",
        "if(month(order_ts) > 6, 333.33, pmod(hash(id, 1), 5000)) AS order_sum",
        "if(month(order_ts) > 6, id % 5, 5d) AS courier_rate",
        "pmod(hash(id, 2), 300) AS courier_tips_sum",
    )
    assert rows_of(
        fit_monthly_tip_models(deliveries_df), "count(*)", "count(rate_weight)"
    ) == [(48, 0)]


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.58), ("sf0.1", 0.62)])
def test_cancellation_scores_meet_holdout_auc_and_are_calibrated(
    spark, scale, least_area
):
    scores = models.cancellation_scores(spark, get_sample_folder(scale)).toPandas()
    n_cancelled = scores.cancelled.sum()
    n_closed = (~scores.cancelled).sum()
    rank_sum = scores.probability.rank()[scores.cancelled].sum()

    assert scores.probability.between(0, 1).all()
    assert (rank_sum - n_cancelled * (n_cancelled + 1) / 2) / (
        n_cancelled * n_closed
    ) >= least_area
    assert scores.probability.mean() == pytest.approx(scores.cancelled.mean(), abs=0.04)


def test_cancellation_scores_have_no_label_leakage(sample_orders):
    flipped_status = F.expr("""CASE WHEN date < '2024-03' THEN final_status
                WHEN upper(final_status) = 'CLOSED' THEN 'CANCELLED'
                WHEN upper(final_status) = 'CANCELLED' THEN 'CLOSED' END""")
    original_scores, flipped_scores = (
        rows_of(
            score_cancellations(orders_df, datetime(2024, 3, 1)),
            "order_key",
            "probability",
        )
        for orders_df in (
            sample_orders,
            sample_orders.withColumn("final_status", flipped_status),
        )
    )
    assert original_scores == flipped_scores


def test_orders_are_scored_without_training_data(land):
    sources = land(
        order_docs=[order(1, "o1", "CLOSED", "2024-03-02 10:00:00", None, None)]
    )
    scores_df = score_cancellations(sources.read("order_docs"), datetime(2024, 3, 1))
    assert rows_of(scores_df) == [("o1", False, 0.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_previous_week_baseline(spark, scale):
    forecasts = models.order_forecast(spark, get_sample_folder(scale)).toPandas()

    assert np.isfinite(forecasts.forecast).all()
    assert (forecasts.forecast >= 0).all()
    errors = [
        ((forecasts[column] - forecasts.actual) ** 2).sum()
        for column in ("forecast", "baseline")
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_forecast_has_no_leakage_from_target_week(sample_orders):
    from_all_orders, from_past_orders = (
        forecast_week(orders_df, date(2024, 3, 25)).drop("actual").collect()
        for orders_df in (sample_orders, sample_orders.where("date < '2024-03-25'"))
    )
    assert_same_rows(from_all_orders, from_past_orders)


@pytest.mark.parametrize("growth", [0.01, 0.05, -0.04])
def test_forecast_captures_trend_and_weekly_seasonality(spark, growth):
    demand_expr = f"int(round(200 * exp({growth} * id) * if(pmod(id, 7) >= 5, 2, 1)))"
    orders_df = spark.range(-70, 7).selectExpr(
        "'CLOSED' AS final_status",
        "concat(DATE '2024-03-25' + int(id), ' 12:00:00') AS date",
        "named_struct('id', 'r1') AS restaurant",
        f"explode(sequence(1, {demand_expr}))",
    )
    forecasts = forecast_week(orders_df, date(2024, 3, 25)).toPandas()
    assert list(forecasts.forecast) == pytest.approx(list(forecasts.actual), rel=0.01)
