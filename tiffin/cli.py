"""Run one of the warehouse's jobs from the command line or from a scheduler."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.marts.publishing import publish_changes
from tiffin.plans import detail, refresh, staging
from tiffin.plans.extraction import extract_and_stage
from tiffin.plans.fetching import fetch_feeds
from tiffin.quality.integrity import check_integrity
from tiffin.session import Scratch, build_session
from tiffin.sources import fetching, live, pages, schemas
from tiffin.sources.database import Database
from tiffin.sources.landing import Sources
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import (
    balances,
    courier_tiers,
    outbox_volume,
    payment_match,
    settlement,
)
from tiffin.streaming.staging import stage_documents, stage_events

# Maps each streaming job name to its start function and raw source tables.
_STREAMING_JOBS = {
    "events": (stage_events, ["bonus_outbox"]),
    "orders": (stage_documents, ["order_docs"]),
    "settlement": (settlement.settle_payments, ["bonus_outbox"]),
    "courier-tiers": (courier_tiers.track_tiers, ["delivery_pages"]),
    "balances": (balances.track_balances, ["bonus_outbox"]),
    "outbox-volume": (outbox_volume.monitor_outbox, ["bonus_outbox"]),
    "payment-match": (payment_match.match_payments, ["order_docs", "bonus_outbox"]),
}

# Delivery service API endpoint for each feed.
_ENDPOINTS = {
    pages.RESTAURANT_FEED: "restaurants",
    pages.COURIER_FEED: "couriers",
    pages.DELIVERY_FEED: "deliveries",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its report. The exit status is 1 if ``check`` finds a violation."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)

    spark, job = build_session(), options.pop("job")
    if "warehouse" in options:
        options["warehouse"] = Warehouse(spark, options["warehouse"])
    if "sources" in options:
        options["sources"] = Sources(spark, options["sources"])
    with Scratch():
        report_df = job(**options)
        if report_df is None:
            return 0
        report_pdf = report_df.toPandas().sort_values(report_df.columns[:2])
    print(report_pdf.to_string(index=False))
    return int(job is check_integrity and report_pdf["violations"].any())


def _fetch_feeds(
    sources: Sources,
    url: str,
    headers: dict,
    start: datetime,
    end: datetime,
    run: str,
    lanes: int,
) -> DataFrame:
    """Fetch restaurants, couriers and one time window of deliveries into the landing folder."""
    fetchers = {
        feed: fetching.http_fetcher(f"{url.rstrip('/')}/{endpoint}", headers)
        for feed, endpoint in _ENDPOINTS.items()
    }
    build_requests = partial(fetching.delivery_requests, start=start, end=end)
    fetched_df = fetch_feeds(sources, fetchers, build_requests, run, lanes)
    return fetched_df.agg(
        F.count("*").alias("pages"), F.sum("records").alias("deliveries")
    )


def _extract_sources(
    warehouse: Warehouse, database: Database, exports: str | None, mongodb: dict | None
) -> DataFrame:
    """Incrementally extract and stage data from the loyalty database and the document store."""
    spark = warehouse.spark
    document_readers = (
        live.export_readers(spark, exports)
        if exports
        else live.mongodb_readers(spark, mongodb)
    )
    return extract_and_stage(
        warehouse, live.loyalty_readers(spark, database) | document_readers
    )


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _load_dimensions(warehouse: Warehouse, strict: bool) -> None:
    """Load the detail layer except the fact table, which the settlement stream maintains."""
    detail.load_dimensions(warehouse, strict)


def _run_streaming_job(
    sources: Sources,
    warehouse: Warehouse,
    name: str,
    interval: str | None,
    batch_bytes: int | None,
) -> None:
    """Run a streaming job over the files that arrive in the raw tables' folders."""
    start_query, source_tables = _STREAMING_JOBS[name]
    streams = [sources.read_stream(table, batch_bytes) for table in source_tables]
    start_query(*streams, warehouse, interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str,
        job: Callable[..., DataFrame | None],
        reads_sources: bool = True,
        has_warehouse: bool = True,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("`", "")
        )
        command.set_defaults(job=job)
        if has_warehouse:
            command.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
        if reads_sources:
            command.add_argument("--sources", required=True, help="the landing folder")
        return command

    command = add_command("fetch", _fetch_feeds, has_warehouse=False)
    command.add_argument("--url", required=True, help="the delivery service's address")
    command.add_argument(
        "--headers", type=_read_json_file, default={}, help="a JSON file of headers"
    )
    command.add_argument("--start", required=True, type=datetime.fromisoformat)
    command.add_argument(
        "--end", required=True, type=datetime.fromisoformat, help="exclusive"
    )
    command.add_argument(
        "--run", required=True, help="a new name, or that of a run to finish"
    )
    command.add_argument(
        "--lanes", type=int, default=8, help="tasks that share a long sweep"
    )
    command = add_command("extract", _extract_sources, reads_sources=False)
    command.add_argument("--database", required=True, type=Database, help="a JDBC URL")
    document_store_group = command.add_mutually_exclusive_group(required=True)
    document_store_group.add_argument(
        "--exports", help="a folder of JSON-lines exports of the collections"
    )
    document_store_group.add_argument(
        "--mongodb", type=_read_json_file, help="a JSON file of connector options"
    )
    add_command("create-tables", refresh.create_tables, reads_sources=False)
    for name, job, raw_tables in (
        ("bonus-staging", staging.run_bonus_staging, schemas.LOYALTY_TABLES),
        ("order-staging", staging.run_order_staging, schemas.DOCUMENT_TABLES),
    ):
        command = add_command(name, job)
        command.add_argument(
            "--names", nargs="+", choices=raw_tables, default=raw_tables
        )
        command.add_argument(
            "--batch-size", type=int, help="take only this many rows per table"
        )
    add_command("delivery-staging", staging.run_delivery_staging)
    for name, job in (
        ("delivery-detail", detail.run_delivery_detail),
        ("dimensions", _load_dimensions),
        ("detail", detail.run_detail_layer),
    ):
        command = add_command(name, job, reads_sources=False)
        command.add_argument(
            "--strict", action="store_true", help="fail on a malformed row"
        )
    command = add_command("settlement", refresh.settle_restaurants, reads_sources=False)
    command.add_argument(
        "--rebuild", action="store_true", help="also recompute settled days"
    )
    add_command("ledger", refresh.settle_couriers, reads_sources=False)
    add_command("refresh", refresh.refresh_warehouse)
    add_command("month-close", refresh.close_courier_month)
    command = add_command("pay-couriers", refresh.pay_couriers)
    command.add_argument(
        "--number", required=True, type=int, help="rising from close to close"
    )
    command.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the time of the close"
    )
    command = add_command("publish", publish_changes, reads_sources=False)
    command.add_argument("--database", required=True, type=Database, help="a JDBC URL")
    add_command("check", check_integrity, reads_sources=False)
    add_command("compact", refresh.compact_tables, reads_sources=False)
    command = add_command("stream", _run_streaming_job)
    command.add_argument("name", choices=_STREAMING_JOBS)
    command.add_argument(
        "--interval", help="such as '15 minutes'; without it, drain and stop"
    )
    command.add_argument(
        "--batch-bytes", type=int, help="take about this much input per batch"
    )
    return parser
