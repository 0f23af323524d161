"""Spark must know how large sales and products are, or it collects them to broadcast them."""

from random import Random

import pytest

from tests.support.landings import (
    make_menu_item,
    make_payment_item,
    make_payment_event,
    make_small_dataset,
    version,
    write_landing,
)
from tiffin.marts import queries as marts
from tiffin.plans import queries as plans
from tiffin.quality import queries as quality
from tiffin.reports import queries as reports

PRODUCTS, KEY_BYTES = 2000, 12

QUERIES = [
    reports.mispriced_sales,
    reports.best_sellers,
    quality.unsettled_orders,
    reports.bought_together,
    plans.payout_journal,
    reports.account_ranks,
    marts.closed_sales_export,
]


@pytest.fixture(scope="module")
def many_sales(tmp_path_factory):
    """The small business with a long menu of made-up keys, all sold in one order."""
    random, raw = Random(5), make_small_dataset()
    keys = [random.randbytes(KEY_BYTES).hex() for _ in range(PRODUCTS)]
    raw["restaurant_docs"].append(
        version(9, "r9", menu=[make_menu_item(key, "1") for key in keys])
    )
    raw["bonus_outbox"].append(
        make_payment_event(99, "o1", *[make_payment_item(key, 1) for key in keys])
    )
    return write_landing(tmp_path_factory.mktemp("sales"), raw)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_joined_sales_are_not_taken_for_less_than_their_keys(
    spark, many_sales, monkeypatch, query
):
    frame, estimates = type(spark.range(0)), []
    join = frame.join

    def watched(left, right, *arguments):
        for side in (left, right):
            if {"order_key", "total_sum"} <= set(side.columns):
                estimates.append(
                    side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
                )
        return join(left, right, *arguments)

    monkeypatch.setattr(frame, "join", watched)
    query(spark, many_sales)

    assert min(estimates) >= PRODUCTS * KEY_BYTES
