"""Tests for the streaming jobs with out-of-order input, replays and interruptions."""

from datetime import datetime
from decimal import Decimal
from itertools import count

import pytest

from tests.support.landings import (
    delivery,
    event,
    make_payment_item,
    minutes_after_base,
    order,
    make_api_page,
    make_payment_event,
    write_table,
)
from tests.support.results import rows_of
from tiffin import Sources
from tiffin.staging import loyalty
from tiffin.storage import tables
from tiffin.streaming import (
    balances,
    courier_tiers,
    outbox_volume,
    payment_match,
    staging,
)


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Return a helper that writes one file per table and runs a job on all available input."""
    landing_dir = tmp_path / "inbox"
    file_counter = count()

    def write_and_run(job, **batches):
        for table_name, rows in batches.items():
            table_dir = landing_dir / f"{table_name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            if rows:
                write_table(
                    table_dir / f"{next(file_counter)}.parquet", table_name, rows
                )
        job(
            *map(Sources(spark, str(landing_dir)).read_stream, batches), warehouse
        ).awaitTermination()

    return write_and_run


def test_late_and_replayed_events_are_staged_once(feed, warehouse):
    feed(
        staging.stage_events,
        bonus_outbox=[event(5, "a"), event(5, "a"), event(6, None)],
    )
    feed(
        staging.stage_events,
        bonus_outbox=[event(2, "b"), event(5, "a"), event(-1, "c")],
    )

    assert rows_of(warehouse.read(tables.STG_EVENTS), "id", "event_value") == [
        (2, "b"),
        (5, "a"),
    ]
    assert rows_of(warehouse.read(loyalty.EVENTS.quarantine), "id") == [(6,)]


def test_running_query_processes_new_files_in_successive_micro_batches(
    spark, tmp_path, warehouse
):
    table_dir = tmp_path / "bonus_outbox.parquet"
    table_dir.mkdir()
    outbox_df = Sources(spark, str(tmp_path)).read_stream("bonus_outbox", batch_bytes=1)
    query = balances.track_balances(outbox_df, warehouse, interval="200 milliseconds")
    try:
        for event_id in range(3):
            rows = [
                make_payment_event(
                    event_id, "o1", make_payment_item("p1", 1, bonus_grant=event_id)
                )
            ]
            write_table(tmp_path / "arriving", "bonus_outbox", rows)
            (tmp_path / "arriving").rename(table_dir / f"{event_id}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()

    assert query.lastProgress.batchId >= 2
    assert rows_of(balances.get_current_balances(warehouse), "items", "balance") == [
        (1, 2)
    ]


def test_older_order_version_does_not_overwrite_newer(feed, warehouse):
    def make_order_version(change_id, order_key, minute):
        return order(
            change_id, order_key, "OPEN", None, update_ts=minutes_after_base(minute)
        )

    feed(
        staging.stage_documents,
        order_docs=[
            make_order_version(1, "o1", 9),
            make_order_version(5, "o2", 0),
            make_order_version(6, "o3", 0),
        ],
    )
    feed(
        staging.stage_documents,
        order_docs=[
            make_order_version(2, "o1", 8),
            make_order_version(4, "o2", 0),
            make_order_version(7, "o3", 0),
        ],
    )

    stored_rows = rows_of(warehouse.read(tables.STG_ORDERS), "object_id", "change_id")
    assert stored_rows == [("o1", 1), ("o2", 5), ("o3", 7)]


@pytest.mark.parametrize(
    "stop", [balances.BONUS_BALANCES.name, balances.BONUS_ITEMS.name]
)
def test_correction_moves_bonuses_to_another_account(
    feed, warehouse, stopping_at, stop
):
    first_batch = [
        make_payment_event(
            2, "o1", make_payment_item("p1", 1, bonus_grant=10), account=1
        ),
        make_payment_event(
            3, "o2", make_payment_item("p1", 1, bonus_payment=4), account=2
        ),
    ]
    second_batch = [
        make_payment_event(
            4, "o1", make_payment_item("p1", 1, bonus_grant=3), account=2
        ),
        make_payment_event(
            1, "o2", make_payment_item("p1", 1, bonus_grant=99), account=3
        ),
    ]
    feed(balances.track_balances, bonus_outbox=first_batch)
    with stopping_at(stop):
        feed(balances.track_balances, bonus_outbox=second_batch)
    feed(balances.track_balances, bonus_outbox=first_batch)

    assert rows_of(balances.get_current_balances(warehouse)) == [(2, 2, 3, 4, -1, 4)]


def test_account_falls_back_to_previous_event_when_latest_is_reassigned(
    feed, warehouse
):
    def make_payment(event_id, order_key, account):
        return make_payment_event(
            event_id,
            order_key,
            make_payment_item("p1", 1, bonus_grant=event_id),
            account=account,
        )

    feed(
        balances.track_balances,
        bonus_outbox=[make_payment(n, f"o{n}", 1) for n in (1, 2, 3)],
    )
    feed(balances.track_balances, bonus_outbox=[make_payment(4, "o3", 2)])

    assert rows_of(balances.get_current_balances(warehouse)) == [
        (1, 2, 3, 0, 3, 2),
        (2, 1, 4, 0, 4, 4),
    ]


def test_late_events_are_counted_in_their_event_time_window(feed, warehouse):
    first_batch = [
        event(1, "a", minutes_after_base(0)),
        event(2, "a", minutes_after_base(15)),
        event(3, "a", minutes_after_base(90_000)),
    ]
    second_batch = [
        event(4, "a", minutes_after_base(14.99)),
        event(5, None, minutes_after_base(1)),
        event(6, "b", None),
    ]
    feed(outbox_volume.monitor_outbox, bonus_outbox=first_batch)
    feed(outbox_volume.monitor_outbox, bonus_outbox=[*second_batch, first_batch[0]])

    assert rows_of(warehouse.read(outbox_volume.OUTBOX_WINDOWS).drop("event_type")) == [
        (minutes_after_base(0), 3, 1, 5),
        (minutes_after_base(15), 1, 1, 2),
        (minutes_after_base(90_000), 1, 1, 3),
    ]


def test_closed_orders_match_payments_regardless_of_arrival_order(
    feed, warehouse, stopping_at
):
    def make_payment(event_id, order_key, minute):
        return make_payment_event(
            event_id, order_key, event_ts=minutes_after_base(minute)
        )

    job = payment_match.match_payments
    feed(
        job,
        order_docs=[order(1, "o1", "closed", None)],
        bonus_outbox=[make_payment(1, "o2", -60)],
    )
    with stopping_at(payment_match.ORDER_EVENT_TIMES.name):
        feed(
            job,
            order_docs=[order(2, "o2", "CLOSED", None), order(3, "o3", "CLOSED", None)]
            * 2,
            bonus_outbox=[
                make_payment(2, "o1", 60),
                make_payment(3, "o1", 5),
                make_payment(4, "o3", 60.001),
            ],
        )
    feed(job, order_docs=[], bonus_outbox=[])

    assert rows_of(warehouse.read(payment_match.PAYMENT_MATCHES).drop("closed_at")) == [
        (1, "o1", 2, minutes_after_base(5)),
        (2, "o2", 1, minutes_after_base(-60)),
        (3, "o3", 0, None),
    ]


def test_late_sweep_end_retracts_records_past_it_and_restores_older_version(
    feed, warehouse, stopping_at
):
    def read_tiers():
        return rows_of(
            warehouse.read(courier_tiers.COURIER_TIERS), "courier_id", "share"
        )

    def make_delivery(delivery_id, courier_id, rate):
        return delivery(
            delivery_id, "o1", courier_id, rate, order_ts=str(datetime(2024, 3, 1))
        )

    stale_records = [
        make_delivery("d1", "c2", 3),
        make_delivery("d2", "c3", 4),
        make_delivery("d3", "c3", None),
    ]
    job = courier_tiers.track_tiers
    feed(
        job,
        delivery_pages=[
            make_api_page(1, [make_delivery("d1", "c1", 5)]),
            make_api_page(3, stale_records, 2, offset=50),
        ],
    )
    assert read_tiers() == [("c2", Decimal("0.05")), ("c3", Decimal("0.07"))]

    with stopping_at(courier_tiers.COURIER_TIERS.name):
        feed(
            job,
            delivery_pages=[
                make_api_page(2, []),
                make_api_page(4, None, http_status=500),
            ],
        )
    feed(job, delivery_pages=[])

    assert read_tiers() == [("c1", Decimal("0.10"))]
    quarantined_rows = rows_of(
        warehouse.read(courier_tiers.BAD_INPUTS), "row_id", "position", "reason"
    )
    assert quarantined_rows == [(3, 2, "bad_number"), (4, -1, "http_error")]
