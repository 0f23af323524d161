"""Run any of the nine staging loads from their stored cursors."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from tiffin.session import run_concurrently
from tiffin.sources.landing import Sources
from tiffin.staging import documents, feeds, loyalty
from tiffin.staging.outcome import LoadOutcome
from tiffin.storage.cursors import Cursors, save_cursors
from tiffin.storage.warehouse import Table, Warehouse

_LOADS = (
    loyalty.RANKS,
    loyalty.ACCOUNTS,
    loyalty.EVENTS,
    documents.RESTAURANTS,
    documents.USERS,
    documents.ORDERS,
    feeds.FEED_RESTAURANTS,
    feeds.COURIERS,
    feeds.DELIVERIES,
)
LOADS_BY_SOURCE = {load.source: load for load in _LOADS}
_LOADS_BY_TABLE = {load.table: load for load in _LOADS}

ALL_SOURCES = tuple(LOADS_BY_SOURCE)


def stage_sources(
    sources: Sources,
    warehouse: Warehouse,
    names: Iterable[str] = ALL_SOURCES,
    batch_size: int | None = None,
) -> list[LoadOutcome]:
    """Stage the named raw tables concurrently, without computing report metrics.

    Missing tables are created. Cursors are saved only after all rows are stored, so a failure at
    any point loses no data and a restart creates no duplicates. ``batch_size`` limits the rows that
    a cursor-based load reads in this run; by default it reads all new rows.
    """
    names = list(names)
    cursors = Cursors.stored_in(warehouse)
    loads = [LOADS_BY_SOURCE[name] for name in names]
    tasks = [
        partial(load.run, sources, warehouse, cursors, batch_size) for load in loads
    ]
    outcomes = dict(zip(names, run_concurrently(warehouse.spark, *tasks), strict=True))
    save_cursors(
        warehouse, {name: outcome.cursor for name, outcome in outcomes.items()}
    )
    return list(outcomes.values())


def stage_and_report(
    sources: Sources,
    warehouse: Warehouse,
    names: Iterable[str] = ALL_SOURCES,
    batch_size: int | None = None,
) -> list[tuple]:
    """Run ``stage_sources`` and return each load's report row.

    Computing the counts shuffles the keys of the new document versions and scans all of each
    feed's ``staged_pages`` table.
    """
    outcomes = stage_sources(sources, warehouse, names, batch_size)
    return run_concurrently(warehouse.spark, *[outcome.report for outcome in outcomes])


def build_staged_rows(sources: Sources, table: Table) -> DataFrame:
    """Return the rows that a full load would write to a staging table, without storing them."""
    return _LOADS_BY_TABLE[table].full_load(sources)
