"""Incremental extraction from the live source systems directly into staging."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tiffin.session import Scratch, materialize, run_concurrently, create_local_df
from tiffin.sources import schemas
from tiffin.sources.batches import filter_after_id
from tiffin.sources.live import Reader
from tiffin.staging.loads import LOADS_BY_SOURCE
from tiffin.staging.outcome import LoadOutcome
from tiffin.staging.schemaless import upsert_raw_documents
from tiffin.storage.cursors import Cursors, save_cursors
from tiffin.storage.warehouse import Warehouse

_REPORT_SCHEMA = (
    "workflow_key string, rows_extracted bigint, rows_refused bigint, rows_stored bigint, "
    "last_loaded_id bigint, last_loaded_ts timestamp_ntz"
)


def extract_and_stage(warehouse: Warehouse, readers: Mapping[str, Reader]) -> DataFrame:
    """Stage the rows after each source's cursor, advance the cursors, and report on each source.

    ``readers`` is keyed by raw table name, and each reader is called once with the stored cursor.
    A loyalty table reader returns the table's columns; a collection reader returns a single column
    of JSON strings. Cursors are saved last and do not advance on an empty extract, so a run that
    fails at any point can safely be rerun.
    """
    cursors = Cursors.stored_in(warehouse)

    def extract_source(name: str) -> LoadOutcome:
        load = LOADS_BY_SOURCE[name]
        is_table = name in schemas.LOYALTY_TABLES
        cursor = cursors.last_id(name) if is_table else cursors.last_time(name)
        source_df = readers[name](cursor)
        if is_table:
            # A live table can change between reads, so materialize a snapshot before using it.
            stats = load.store_and_count(
                warehouse, materialize(filter_after_id(source_df, cursor))
            )
        else:
            stats = upsert_raw_documents(warehouse, load.table, source_df, cursor)
        cursor_key = "last_loaded_id" if is_table else "last_loaded_ts"
        cursor_update = {} if stats.last is None else {cursor_key: stats.last}
        cursor_state = {
            "last_loaded_id": None,
            "last_loaded_ts": None,
            cursor_key: cursor,
            **cursor_update,
        }
        stored_count = warehouse.read(load.table).count()
        return LoadOutcome(
            lambda: (
                name,
                stats.rows,
                stats.refused,
                stored_count,
                *cursor_state.values(),
            ),
            cursor_update,
        )

    with Scratch():
        outcomes = run_concurrently(
            warehouse.spark, *[partial(extract_source, name) for name in readers]
        )
    save_cursors(
        warehouse, {outcome.report()[0]: outcome.cursor for outcome in outcomes}
    )
    return create_local_df(
        warehouse.spark, [outcome.report() for outcome in outcomes], _REPORT_SCHEMA
    )
