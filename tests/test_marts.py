"""Test the payout marts against hand-calculated values."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.landings import delivery, make_small_dataset
from tests.support.results import get_final_plan, rows_of
from tiffin.detail.star import SourceStar, StoredStarSchema
from tiffin.marts import payout_files, queries
from tiffin.marts.payout_journal import PAYOUT_JOURNAL, record_period_close
from tiffin.plans.refresh import refresh_warehouse
from tiffin.session import create_local_df
from tiffin.storage.tables import COURIER_LEDGER, SETTLEMENT_REPORT


def parse_amounts(text):
    return [Decimal(amount) for amount in text.split()]


@pytest.fixture(scope="module")
def star(small_sources):
    return SourceStar(small_sources).computing_once(
        "order_totals", "deliveries", "restaurants", "couriers"
    )


def test_refresh_prunes_fact_partitions_to_open_months(
    small_sources, warehouse, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    refresh_warehouse(small_sources, warehouse)
    recent_df = StoredStarSchema(warehouse).order_totals_since(date(2022, 11, 5))

    (fact_scan,) = [
        line
        for line in get_final_plan(recent_df).splitlines()
        if "fct_product_sales" in line
    ]
    assert "= 202211)" in fact_scan.split("PartitionFilters")[1]
    assert "202210" not in fact_scan
    assert rows_of(recent_df, "order_key") == [("o4",)]


def upsert_ledger(warehouse, courier_names, month=10):
    rows = [(f"c{i}", name, 2022, month) for i, name in enumerate(courier_names)]
    schema = "courier_id string, courier_name string, settlement_year int, settlement_month int"
    existing_df = warehouse.read(COURIER_LEDGER).filter(f"settlement_month = {month}")
    warehouse.upsert(
        COURIER_LEDGER,
        create_local_df(warehouse.spark, rows, schema),
        retract=existing_df,
    )


def test_payout_files_round_trip_names_with_special_characters(spark, warehouse):
    upsert_ledger(
        warehouse, ['Ёж, "🦔"', "", " padded ", "two\nlines", "a\r\nb", "back\\", '"']
    )
    exported_df = payout_files.read_payout_files(
        spark, payout_files.write_payout_files(warehouse)
    )
    assert rows_of(exported_df) == rows_of(warehouse.read(COURIER_LEDGER))


def test_each_month_has_one_current_export_after_failure_compaction_and_update(
    spark, warehouse, stopping_at
):
    def export_and_verify():
        exports = payout_files.write_payout_files(warehouse)
        complete_dirs = sorted(
            marker.parent
            for marker in Path(warehouse.root).glob("exports/**/_COMPLETE")
        )
        assert [
            str(path) for path in complete_dirs if not (path / "_SUPERSEDED").exists()
        ] == exports
        return exports

    upsert_ledger(warehouse, ["Kim", "Lee"])
    with stopping_at("exports.courier_payouts"):
        export_and_verify()
    (october_path,) = export_and_verify()
    upsert_ledger(warehouse, ["Kim"], month=11)
    rerun_october_path, november_path = export_and_verify()
    warehouse.compact(COURIER_LEDGER)
    assert [rerun_october_path, *export_and_verify()] == [
        october_path,
        october_path,
        november_path,
    ]

    upsert_ledger(warehouse, ["Kim"])
    exports = export_and_verify()

    assert exports[0] != october_path and exports[1] == november_path
    assert october_path in payout_files.list_expired_exports(warehouse)
    totals_df = payout_files.compute_control_totals(
        payout_files.read_payout_files(spark, exports)
    )
    assert rows_of(totals_df, "settlement_month", "couriers") == [(10, 1), (11, 1)]


def test_payout_journal_records_only_deltas_and_is_idempotent(
    spark, warehouse, stopping_at
):
    def close_period(close_number, as_of, *rewards):
        schema = "courier_id string, settlement_month int, courier_reward_sum int"
        ledger_df = create_local_df(spark, rewards, schema).selectExpr(
            "*", "2022 AS settlement_year"
        )
        record_period_close(warehouse, ledger_df, close_number, as_of)

    close_period(
        1,
        datetime(2022, 11, 1),
        ("c1", 10, 100),
        ("c2", 10, 50),
        ("c3", 10, 5),
        ("c1", 11, 7),
    )
    updated_rewards = ("c1", 10, 120), ("c3", 10, 5), ("c1", 11, 9)
    with stopping_at(PAYOUT_JOURNAL.name):
        close_period(2, None, *updated_rewards)
    close_period(2, None, *updated_rewards)
    close_period(2, None, ("c1", 10, 999))
    close_period(1, None, ("c1", 10, 999))

    assert rows_of(warehouse.read(PAYOUT_JOURNAL).drop("settlement_year")) == [
        (1, "c1", 10, 100, 0, 100),
        (1, "c2", 10, 50, 0, 50),
        (1, "c3", 10, 5, 0, 5),
        (2, "c1", 10, 120, 100, 20),
        (2, "c1", 11, 9, 0, 9),
        (2, "c2", 10, 0, 50, -50),
    ]
