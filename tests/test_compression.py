"""Test the on-disk compression of written tables."""

import pytest

from tiffin.session import materialize
from tiffin.storage.folders import Folder
from tiffin.storage.warehouse import Table

KEYS, DIGITS = 20_000, 32


@pytest.fixture
def hex_keys(spark):
    return spark.range(KEYS, numPartitions=1).selectExpr("md5(string(id)) AS key")


def get_total_file_size(df):
    return sum(Folder(df.sparkSession, path).size() for path in df.inputFiles())


def test_materialize_compresses_keys_without_underestimating_plan_size(hex_keys):
    materialized_df = materialize(hex_keys)
    assert get_total_file_size(materialized_df) < 0.6 * KEYS * DIGITS
    assert (
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        >= KEYS * DIGITS
    )


def test_warehouse_compresses_keys(warehouse, hex_keys):
    table = Table("test.keys", "key string", ("key",))
    warehouse.upsert(table, hex_keys)
    assert get_total_file_size(warehouse.read(table)) < 0.6 * KEYS * DIGITS
