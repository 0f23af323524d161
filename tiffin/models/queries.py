"""Queries that fit the models to the data in a landing directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.detail.star import SourceStar
from tiffin.models.cancellations import score_cancellations
from tiffin.models.demand import forecast_week
from tiffin.models.ratings import compute_adjusted_ratings
from tiffin.models.tips import fit_monthly_tip_models
from tiffin.sources.landing import Sources
from tiffin.staging import documents


def fair_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each courier's mean rating, both raw and adjusted for restaurant effects."""
    return compute_adjusted_ratings(SourceStar(Sources(spark, source_dir)).deliveries)


def tip_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit monthly models of tips as a function of order total and rating."""
    return fit_monthly_tip_models(SourceStar(Sources(spark, source_dir)).deliveries)


def cancellation_scores(
    spark: SparkSession, source_dir: str, train_before: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return the cancellation probability of each order placed at or after ``train_before``."""
    return score_cancellations(
        documents.ORDERS.latest(Sources(spark, source_dir)), train_before
    )


def order_forecast(
    spark: SparkSession, source_dir: str, first_day: date = date(2024, 3, 25)
) -> DataFrame:
    """Forecast each restaurant's closed orders for the seven days from ``first_day``."""
    return forecast_week(documents.ORDERS.latest(Sources(spark, source_dir)), first_day)
