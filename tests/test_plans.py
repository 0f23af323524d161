"""End-to-end tests for pipeline restarts and the CLI."""

import json
from datetime import datetime
from functools import partial

import pytest

from tests.support.results import rows_of
from tiffin import Warehouse, cli
from tiffin.plans.refresh import refresh_warehouse
from tiffin.session import run_concurrently
from tiffin.sources import fetching
from tiffin.storage import tables

COMPARED_TABLES = (
    *tables.ALL_LAYER_TABLES,
    tables.ORDER_REJECTS,
    tables.SALES_ORPHANS,
    tables.REJECTED_DELIVERIES,
)


def collect_tables(warehouse):
    collect_tasks = [
        partial(rows_of, warehouse.read(table)) for table in COMPARED_TABLES
    ]
    table_names = [table.name for table in COMPARED_TABLES]
    return dict(
        zip(table_names, run_concurrently(warehouse.spark, *collect_tasks), strict=True)
    )


def test_refresh_recovers_from_failure_in_each_layer(
    spark, messy_sources, tmp_path, stopping_at
):
    baseline = Warehouse(spark, str(tmp_path / "steady"))
    interrupted = Warehouse(spark, str(tmp_path / "stopped"))
    initial_sources = messy_sources.before(datetime(2024, 2, 15))
    run_concurrently(
        spark,
        *[
            partial(refresh_warehouse, initial_sources, wh)
            for wh in (baseline, interrupted)
        ],
    )
    refresh_warehouse(messy_sources, baseline)

    for table in (
        tables.STG_ORDERS,
        tables.DM_ORDERS,
        tables.SALES_ORPHANS,
        tables.COURIER_LEDGER,
    ):
        with stopping_at(table.name):
            refresh_warehouse(messy_sources, interrupted)
    refresh_warehouse(messy_sources, interrupted)

    expected = collect_tables(baseline)
    assert all(expected.values())
    assert collect_tables(interrupted) == expected


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session and warehouse and returns (exit code, tokenized stdout)."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        exit_code = cli.main([*args, "--warehouse", warehouse.root])
        return exit_code, [
            line.split() for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_cli_bonus_staging_loads_one_batch_of_given_size(run, small_sources):
    exit_code, output = run(
        "bonus-staging",
        "--sources",
        small_sources.folder,
        "--names=bonus_outbox",
        "--batch-size=3",
    )
    assert (exit_code, output[1:]) == (0, [["bonus_outbox", "-1", "3", "0", "3", "3"]])


def test_cli_check_fails_on_duplicate_key(run, small_sources, warehouse):
    assert run("create-tables") == (0, [])
    assert all(warehouse.last_load(table) for table in tables.ALL_LAYER_TABLES)
    events_df = small_sources.read("bonus_outbox")
    warehouse.replace(tables.STG_EVENTS, events_df.union(events_df.filter("id = 1")))

    exit_code, output = run("check")

    assert exit_code == 1
    assert [line for line in output[1:] if line[-1] != "0"] == [
        ["bonussystem_events", "unique_key", "9", "2"]
    ]
    superseded_path = f"{warehouse.root}/stg/bonussystem_events/load=00000001-full"
    assert run("compact")[1][1:] == [[superseded_path]]


def test_cli_fetch_reports_page_and_delivery_counts(
    spark, tmp_path, monkeypatch, capsys
):
    def fake_http_fetcher(url, _headers):
        id_field = "delivery_id" if url.endswith("/deliveries") else "_id"
        return lambda _request, offset: json.dumps(
            [] if offset else [{id_field: "a"}, {id_field: "b"}]
        )

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(fetching, "http_fetcher", fake_http_fetcher)
    window_args = ["--start=2024-03-01", "--end=2024-04-01", "--run=march"]

    assert (
        cli.main(
            [
                "fetch",
                f"--sources={tmp_path}",
                "--url=https://feed.invalid",
                *window_args,
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.split() == ["pages", "deliveries", "2", "4"]


def test_cli_pay_couriers_reports_monthly_totals(run, small_sources):
    exit_code, output = run(
        "pay-couriers", "--sources", small_sources.folder, "--number=1"
    )
    assert exit_code == 0
    assert output[1:] == [["2022", "10", "2", "469.00"], ["2022", "11", "1", "395.09"]]
