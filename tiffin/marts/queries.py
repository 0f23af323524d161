"""Mart and report queries over a landing directory. Marts are stored in a scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.detail.star import SourceStar
from tiffin.functions.times import timestamp_ntz_literal
from tiffin.marts.margin import compute_monthly_margin
from tiffin.marts.storing import upsert_mart
from tiffin.marts.wide_sales import WIDE_SALES, build_wide_sales
from tiffin.sources.landing import Sources
from tiffin.storage import tables
from tiffin.storage.warehouse import Table, Warehouse

FIRST_SETTLED_AT = datetime(2024, 3, 1)


def closed_sales_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the wide table of closed sales with restaurant, user, courier and product names."""
    return _upsert_and_read(
        spark, WIDE_SALES, build_wide_sales(_build_source_star(spark, source_dir))
    )


def _build_source_star(spark: SparkSession, source_dir: str) -> SourceStar:
    return SourceStar(Sources(spark, source_dir))


def _upsert_and_read(spark: SparkSession, mart: Table, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    upsert_mart(warehouse, mart, df)
    return warehouse.read(mart).select(mart.schema.names)
