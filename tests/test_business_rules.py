"""Test reports and audits against hand-calculated results. Malformed input is synthetic."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tests.support.landings import (
    BASE_TIME,
    delivery,
    make_menu_item,
    event,
    make_payment_item,
    minutes_after_base,
    order,
    make_api_page,
    make_payment_event,
    make_small_dataset,
    version,
)
from tests.support.results import rows_of
from tiffin.functions.times import END_OF_TIME
from tiffin.quality import queries as quality
from tiffin.reports import queries as reports
from tiffin.sources import queries as sources

OCTOBER = date(2022, 10, 1)
NOVEMBER = date(2022, 11, 1)


@pytest.fixture
def ask(spark, land):
    """Return a function that runs a query against only the given raw tables."""
    return lambda query, *args, **raw_tables: query(
        spark, land(**raw_tables).folder, *args
    )


@pytest.fixture
def ask_small(ask):
    """Return a function that runs a query against the small dataset plus extra rows."""

    def run_query(query, *args, **extra_rows):
        raw_tables = make_small_dataset()
        return ask(
            query,
            *args,
            **raw_tables
            | {
                name: raw_tables.get(name, []) + extra_rows[name] for name in extra_rows
            },
        )

    return run_query


def rank(rank_id, threshold, name="Rank", percent=1):
    numeric_fields = {
        "bonus_percent": D(percent),
        "min_payment_threshold": threshold and D(threshold),
    }
    return {"id": rank_id, "name": name, **numeric_fields}


def test_unsettled_orders_are_aggregated_by_cause(ask_small):
    unsettled_df = ask_small(
        quality.unsettled_orders,
        order_docs=[
            order(10, "unpaid", "CLOSED", "2022-10-01 10:00:00", cost=D("7.005"))
        ],
        delivery_pages=[make_api_page(2, [delivery("d5", "unpaid")])],
    )
    assert rows_of(unsettled_df) == [
        ("r1", "no_sales", 1, D("7.01")),
        ("r1", "no_timestamp", 1, 0),
        ("r1", "no_user", 1, 0),
        ("r2", "no_courier", 1, 0),
        ("rX", "no_restaurant", 1, 0),
    ]


def test_price_interval_ends_on_price_change_or_product_removal(ask):
    menus = [
        (
            1,
            [
                make_menu_item("p1", "9"),
                make_menu_item("p1", "1.5"),
                make_menu_item("", "2"),
            ],
        ),
        (2, [make_menu_item("p1", "1.5", "Renamed")]),
        (3, [make_menu_item("p1", "8")]),
        (3, None),
        (4, [make_menu_item("p1", "1.5")]),
        (5, [make_menu_item("p1", None)]),
    ]
    versions = [
        version(n, "r1", minutes_after_base(minutes), menu=menu)
        for n, (minutes, menu) in enumerate(menus)
    ]
    assert rows_of(ask(reports.price_history, restaurant_docs=versions)) == [
        ("r1", "p1", minutes_after_base(1), minutes_after_base(3), D("1.5")),
        ("r1", "p1", minutes_after_base(4), minutes_after_base(5), D("1.5")),
        ("r1", "p1", minutes_after_base(5), END_OF_TIME, 0),
    ]


def test_mispriced_sales_use_menu_price_as_of_order_time(ask_small):
    menus = [
        version(
            4,
            "r1",
            datetime(2022, 9, 1),
            menu=[make_menu_item("p1", "110"), make_menu_item("p2", "249.995")],
        ),
        version(
            5, "r1", datetime(2022, 10, 1, 18, 30), menu=[make_menu_item("p1", "100")]
        ),
    ]
    mispriced_df = ask_small(reports.mispriced_sales, restaurant_docs=menus)
    assert rows_of(mispriced_df.drop("restaurant_id", "order_ts")) == [
        ("o1", "p1", 100, 110, -20),
        ("o3", "p2", 250, None, None),
        ("o4", "p3", D("999.98"), None, None),
    ]


def test_best_sellers_returns_top_five_and_breaks_ties_by_lowest_product_id(ask_small):
    prices = {"q1": -1, "q2": 250, "q3": 0, "q4": -2}
    best_sellers_df = ask_small(
        reports.best_sellers,
        restaurant_docs=[
            version(4, "r4", menu=[make_menu_item(key, "1") for key in prices])
        ],
        bonus_outbox=[
            make_payment_event(
                10,
                "o1",
                *[
                    make_payment_item(*product_price)
                    for product_price in prices.items()
                ],
            )
        ],
    ).filter("restaurant_id = 'r1'")
    assert rows_of(best_sellers_df, "place", "product_id", "units", "revenue") == [
        (1, "p1", 3, 300),
        (2, "p2", 1, 250),
        (3, "q2", 1, 250),
        (4, "q3", 1, 0),
        (5, "q1", 1, -1),
    ]


def test_rank_threshold_is_inclusive_and_ties_resolve_to_highest_id(ask_small):
    user_ids = ["u1", "u1", "u2", "nobody"]
    ranks_df = ask_small(
        reports.account_ranks,
        bonus_users=[
            {"id": n, "order_user_id": user_id} for n, user_id in enumerate(user_ids)
        ],
        bonus_ranks=[
            rank(1, "450"),
            rank(2, "450"),
            rank(0, "450.01"),
            rank(9, "0", percent=-1),
        ],
    )
    assert rows_of(ranks_df, "account_id", "spend", "rank_id") == [
        (0, 450, 2),
        (1, 450, 2),
        (2, D("3099.94"), 0),
        (3, 0, None),
    ]


def test_corrected_bonus_is_counted_once_on_correction_date(ask):
    outbox = [
        make_payment_event(
            1,
            "o1",
            make_payment_item("p1", 1, bonus_grant=50),
            make_payment_item("p2", 1, bonus_payment=4),
        ),
        make_payment_event(
            2,
            "o1",
            make_payment_item("p1", 1, bonus_grant=10),
            event_ts=minutes_after_base(2 * 24 * 60),
        ),
        make_payment_event(3, "o2", make_payment_item("p1", 1, bonus_grant=99)),
        make_payment_event(
            4, "o2", make_payment_item("p1", 1, bonus_grant=99), account=None
        ),
    ]
    assert rows_of(ask(reports.daily_balances, bonus_outbox=outbox)) == [
        (1, date(2022, 12, 1), 0, 4, -4),
        (1, date(2022, 12, 3), 10, 0, 6),
    ]


def make_deliveries_at(*timestamps):
    return [delivery(f"d{i}", "o1", order_ts=ts) for i, ts in enumerate(timestamps)]


def test_daily_deliveries_include_last_half_second_of_day(ask):
    times = (
        "14 23:59:59.9",
        "15 00:00:00",
        "15 23:59:59.5",
        "16 00:00:00",
        "15 12:00:00",
    )
    unlisted_deliveries = [delivery("d4", "o1", order_ts="2024-03-15 12:00:00")]
    deliveries_df = ask(
        sources.deliveries_of_day,
        restaurant_pages=[make_api_page(1, [{"_id": "r1"}])],
        delivery_pages=[
            make_api_page(
                1, make_deliveries_at(*[f"2024-03-{time}" for time in times])
            ),
            make_api_page(2, unlisted_deliveries, restaurant_id="unlisted"),
        ],
    )
    assert rows_of(deliveries_df, "delivery_id") == [("d1",), ("d2",)]


def test_lookback_window_is_inclusive_and_excludes_pages_fetched_later(ask):
    as_of = datetime(2024, 3, 2)
    times = "2024-02-23 23:59:59", "2024-02-24 00:00:00", str(as_of), f"{as_of}.1"
    pages = [
        make_api_page(1, make_deliveries_at(*times), fetched_at=as_of),
        make_api_page(
            2,
            make_deliveries_at(str(as_of), None),
            fetched_at=as_of.replace(microsecond=1),
        ),
    ]
    deliveries_df = ask(sources.recent_deliveries, delivery_pages=pages)
    assert rows_of(deliveries_df, "delivery_id") == [("d1",), ("d2",)]


def test_null_violates_only_not_null_and_empty_string_is_valid(ask):
    counts_df = ask(
        quality.row_violation_counts,
        bonus_ranks=[rank(1, None, ""), rank(2, "0", percent=-1)],
        courier_pages=[
            make_api_page(1, [{"_id": ""}, {}, {"_id": "k" * 255}, {"_id": "k" * 256}])
        ],
    )
    assert counts_df.count() == 18
    assert rows_of(counts_df.filter("violations > 0")) == [
        ("bonus_ranks", "bonus_percent", "non_negative", 2, 1),
        ("bonus_ranks", "min_payment_threshold", "not_null", 2, 1),
        ("courier_pages", "_id", "max_length", 4, 1),
        ("courier_pages", "_id", "not_null", 4, 1),
    ]


def test_key_violations_are_listed_per_constraint(ask_small):
    violations_df = ask_small(
        quality.key_violations,
        restaurant_docs=[
            version(
                4,
                "r4",
                menu=[
                    make_menu_item("p1", "1"),
                    make_menu_item(None, "1"),
                    make_menu_item("", "1"),
                ],
            )
        ],
        delivery_pages=[
            make_api_page(2, [delivery("d1", "o1"), delivery("d5", "o2", None)])
        ],
    )
    assert rows_of(violations_df) == [
        ("known_courier", "", 1),
        ("unique_delivery", "d1", 2),
        ("unique_order_delivery", "o2", 2),
        ("unique_product", "", 2),
        ("unique_product", "p1", 2),
    ]


def test_bad_inputs_report_first_failed_check(ask):
    records = [
        delivery("", "o1", rate=None),
        delivery("d1", "o1", tip="x"),
        delivery("d2", None),
    ]
    bad_inputs_df = ask(
        quality.bad_inputs,
        bonus_outbox=[
            event(1, "{", None),
            event(2, "[]"),
            event(3, "{", event_type="user_rank"),
        ],
        delivery_pages=[
            make_api_page(1, "[]", http_status=None),
            make_api_page(2, "7"),
            make_api_page(3, records),
        ],
    )
    assert rows_of(bad_inputs_df) == [
        ("bonus_outbox", 1, -1, "null_column"),
        ("bonus_outbox", 2, -1, "bad_json"),
        ("delivery_pages", 1, -1, "http_error"),
        ("delivery_pages", 2, -1, "bad_json"),
        ("delivery_pages", 3, 0, "bad_key"),
        ("delivery_pages", 3, 1, "bad_number"),
    ]


def test_payload_fields_are_profiled_by_json_type(ask):
    payloads = ['{"a": 1, "b": null}', '{"a": "1"}', '{"a": true, "a": 2.5}', "[1]"]
    outbox = [
        event(n, payload, minutes_after_base(n)) for n, payload in enumerate(payloads)
    ]
    assert rows_of(
        ask(quality.payload_fields, bonus_outbox=outbox).drop("event_type")
    ) == [
        ("a", "number", 2, BASE_TIME, minutes_after_base(2)),
        ("a", "string", 1, minutes_after_base(1), minutes_after_base(1)),
        ("b", "null", 1, BASE_TIME, BASE_TIME),
    ]


def test_version_is_late_unless_newer_than_all_earlier_arrivals(ask):
    arrivals = [
        ("u1", None),
        ("u2", minutes_after_base(5)),
        ("u3", minutes_after_base(5)),
        ("u1", minutes_after_base(6)),
    ]
    versions = [
        version(n, key, update_ts) for n, (key, update_ts) in enumerate(arrivals)
    ]
    assert rows_of(ask(quality.late_documents, user_docs=versions * 2)) == [
        ("user_docs", 0, "u1", None, datetime(2022, 1, 1), True),
        ("user_docs", 2, "u3", minutes_after_base(5), minutes_after_base(5), False),
    ]


def test_complete_sweep_requires_final_page_and_no_gaps(ask):
    records = [{"_id": "c1"}]
    retried_pages = [
        make_api_page(1, None, 1),
        make_api_page(2, records, 1),
        make_api_page(3, [], 1, 50),
        make_api_page(4, records, 1, 100),
    ]
    pages = [
        *retried_pages,
        make_api_page(5, [], 2, 50),
        make_api_page(6, records, 3),
        make_api_page(7, None, 3, 100),
    ]
    assert rows_of(
        ask(quality.sweep_completeness, courier_pages=pages).drop("feed")
    ) == [
        (1, 4, 1, 50, 0, 1, True),
        (2, 1, 0, 50, 1, 0, False),
        (3, 2, 1, None, 2, 0, False),
    ]


def test_superseded_sales_distinguish_corrections_from_duplicates(ask):
    outbox = [
        make_payment_event(
            1, "o1", make_payment_item("p1", 5, 2), event_ts=minutes_after_base(9)
        ),
        make_payment_event(
            2,
            "o1",
            make_payment_item("p1", 10),
            make_payment_item("p1", 5, 2),
            make_payment_item("p2", 1),
        ),
    ]
    assert rows_of(ask(quality.superseded_sales, bonus_outbox=outbox)) == [
        (1, 0, "o1", "p1", 10, 2, 10, False),
        (2, 0, "o1", "p1", 10, 2, 10, True),
    ]


def test_each_order_has_exactly_one_outcome(ask_small):
    reasons = ("no_courier", "no_restaurant", "no_status", "no_timestamp", "no_user")
    expected = [("loaded", 4, 4 / 9), *[(reason, 1, 1 / 9) for reason in reasons]]
    assert rows_of(ask_small(quality.order_outcomes)) == expected


def test_amounts_match_only_if_all_three_systems_agree(ask):
    costs = {
        "match": "99.995",
        "mismatch": "99.994",
        "no_delivery": "1",
        "no_payment": "1",
    }
    orders = [
        order(n, key, "closed", None, cost=D(costs[key])) for n, key in enumerate(costs)
    ]
    paid_order_keys = ["match", "mismatch", "no_delivery", "no_order", ""]
    corrected_items = make_payment_item("p1", 7), make_payment_item("p1", 100)
    amounts_df = ask(
        quality.order_amounts,
        order_docs=[*orders, order(9, "not_closed", "CLOSED ", None)],
        bonus_outbox=[
            make_payment_event(n, key, *corrected_items)
            for n, key in enumerate(paid_order_keys)
        ],
        delivery_pages=[
            make_api_page(
                1, [delivery("d1", "match", bill=5), delivery("d2", "match")]
            ),
            make_api_page(2, [delivery("d3", "mismatch")]),
        ],
    )
    assert rows_of(amounts_df) == [
        ("match", 100, 100, 100, "match"),
        ("mismatch", D("99.99"), 100, 100, "mismatch"),
        ("no_delivery", 1, 100, None, "no_delivery"),
        ("no_order", None, 100, None, "no_order"),
        ("no_payment", 1, None, None, "no_payment"),
        ("not_closed", None, None, None, "not_closed"),
    ]


def test_restaurant_names_use_exact_then_normalized_comparison(ask_small):
    feed_restaurants = [
        {"_id": "r1", "name": "Pasta"},
        {"_id": "r2", "name": " SUSHI "},
        {"_id": "r3"},
    ]
    comparison_df = ask_small(
        quality.restaurant_directories,
        restaurant_docs=[version(4, "r4")],
        restaurant_pages=[
            make_api_page(1, [*feed_restaurants, {"_id": "r5", "name": "New"}])
        ],
    )
    assert rows_of(comparison_df) == [
        ("r1", "Pasta", "Pasta", "same"),
        ("r2", "Sushi", " SUSHI ", "spelling"),
        ("r3", "Empty", "", "different"),
        ("r4", "", None, "orders_only"),
        ("r5", None, "New", "feed_only"),
    ]
