"""Tables with a row per product, user, order or sale are not broadcast for looking small."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tiffin.marts import queries as marts
from tiffin.plans import queries as plans
from tiffin.quality import queries as quality
from tiffin.reports import queries as reports

QUERIES = [
    reports.mispriced_sales,
    reports.best_sellers,
    quality.unsettled_orders,
    reports.bought_together,
    plans.payout_journal,
    reports.account_ranks,
    marts.closed_sales_export,
]

SMALL_TABLE_JOIN_KEYS = {
    ("restaurant_id",),
    ("restaurant_sk",),
    ("courier_id",),
    ("courier_sk",),
    ("sweep_id",),
    ("_slice", "_group"),
    ("close_number", "courier_id", "settlement_year", "settlement_month"),
}


def get_broadcast_join_keys(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return {
        tuple(name for name in re.findall(r"(\w+)#", key) if name != "_key_hash")
        for key in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)
    }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_only_short_lists_are_broadcast(spark, small_sources, monkeypatch, query):
    keys, write = set(), DataFrameWriter.parquet

    def watched(writer, path):
        keys.update(get_broadcast_join_keys(writer._df))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    keys.update(get_broadcast_join_keys(query(spark, small_sources.folder)))

    assert keys
    assert keys <= SMALL_TABLE_JOIN_KEYS
