"""Keyed, partitioned merge-on-read tables on plain Parquet.

Parquet cannot be updated in place, so every load writes a new numbered directory::

    load=00000001-full/_part=202402       full snapshot of one partition, here a month
    load=00000001-full/_part=202403
    load=00000002-changes/_part=202403    rows that a load inserted, updated or deleted
    load=00000003-merged/_part=202403     one partition, compacted with its changes applied

A directory is visible only once it is marked complete, so a failed load leaves the previous
version of the table readable. Loads are idempotent and write only the partitions they affect.
Files are never overwritten or deleted. Each table supports a single writer at a time.
"""

import logging
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import astuple, dataclass, field, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.operators.columns import conform_to_schema
from tiffin.operators.lookup import lookup_join
from tiffin.operators.merge import (
    CHANGE_TYPE_COL,
    INSERTED,
    REMOVED,
    UPDATED,
    find_changes,
    build_merge_source,
)
from tiffin.operators.ranking import latest_per_key
from tiffin.operators.surrogates import assign_surrogate_keys
from tiffin.session import (
    TABLE_OPTIONS,
    Scratch,
    configure_session,
    materialize,
    new_scratch_path,
    create_local_df,
)
from tiffin.storage.folders import (
    CHANGES,
    FULL,
    MERGED,
    PARTITION_COL,
    Folder,
    ListingCache,
    LoadFolders,
    Piece,
)

log = logging.getLogger(__name__)

_LOAD_COL = "_load"


class Partitioning(NamedTuple):
    """An integer SQL ``expression`` over ``columns`` that assigns each new row to a partition.

    Rows never move between partitions, so if the columns are part of the key, a batch's keys can
    be used for partition pruning. The partition column is exposed only if ``shown_as`` names it.
    """

    expression: str
    columns: tuple[str, ...]
    shown_as: str | None = None


def partition_by_month(column: str, shown_as: str | None = None) -> Partitioning:
    """Partition a date, timestamp or string column by month (e.g. 202403); 0 if null or invalid."""
    date_expr = f"try_cast({column} AS date)"
    return Partitioning(
        f"year({date_expr}) * 100 + month({date_expr})", (column,), shown_as
    )


def partition_by_value(column: str) -> Partitioning:
    """Partition by the value of a low-cardinality integer column."""
    return Partitioning(column, (column,))


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``columns`` is a DDL string. ``surrogate`` adds a stable surrogate key column, ``id``. If
    ``version`` is set, a row is overwritten only by one with greater values in those columns.
    ``defaults`` fills columns missing from a batch. ``keeps_removals`` retains tombstones through
    compaction, so downstream readers can propagate deletes.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    surrogate: bool = False
    version: tuple[str, ...] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    keeps_removals: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The schema of the input columns."""
        return StructType.fromDDL(self.columns)

    @property
    def short_name(self) -> str:
        """The table name without its layer prefix."""
        return self.name.rpartition(".")[2]

    @property
    def stored_columns(self) -> str:
        """The DDL string for the input columns and the surrogate key, if any."""
        return f"id bigint, {self.columns}" if self.surrogate else self.columns

    @property
    def partition(self) -> Column:
        """The expression that computes a new row's partition."""
        expression = self.partitioning.expression if self.partitioning else "0"
        return F.expr(f"coalesce(bigint({expression}), 0L)")


@dataclass(frozen=True)
class WriteResult:
    """Counts of the keys that a load changed, and its input row count (``offered``)."""

    inserted: int = 0
    updated: int = 0
    removed: int = 0
    offered: int = field(default=0, compare=False)


class _Batch(NamedTuple):
    """Materialized ``rows`` and the statistics used to prune scans for their keys.

    ``partitions`` is None if they cannot be derived from the keys. ``bounds`` is a min/max
    predicate on the integer key columns that lets a scan skip files with older ids.
    """

    rows: DataFrame
    partitions: list[int] | None
    bounds: str = "true"
    offered: int = 0
    size: int = 0


class Warehouse:
    """Reads and writes the tables under one root directory.

    A partition is compacted once ``compact_after`` loads have changed it. An upsert of more than
    ``large_batch`` rows compares keys first, before shuffling any other columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compact_after: int = 32,
        large_batch: int = 250_000,
    ):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self.compact_after = compact_after
        self.large_batch = large_batch
        self._root_folder = Folder(spark, self.root)
        self._listings: dict[str, ListingCache] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def last_load(self, table: Table) -> int:
        """Return the number of the last load that changed the table, or 0 if it does not exist."""
        return self._loads(table).last_change()

    def last_loads(self, table: Table) -> dict[int, int]:
        """Return the last load that changed each partition. Requires ``keeps_removals``."""
        return dict(
            self._scan(table, self._pieces(table))
            .groupBy(PARTITION_COL)
            .max(_LOAD_COL)
            .collect()
        )

    def read(
        self, table: Table, since: int = 0, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot: all rows, or those written after load number ``since``.

        A missing table reads as empty. Later loads do not affect the result.
        """
        return _select_visible_rows(table, self._latest(table, since, partitions))

    def read_matching(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``lookup_df`` on all columns of ``lookup_df``.

        ``lookup_df`` is materialized first so Spark knows its size and, if it is small, avoids
        shuffling the table.
        """
        if not self.last_load(table):
            return self.read(table)
        return _select_visible_rows(
            table,
            self._matching(
                table, _materialize_batch(table, lookup_df), lookup_df.columns
            ),
        )

    def read_removed(self, table: Table, since: int) -> DataFrame:
        """Return the keys deleted after load number ``since``. Requires ``keeps_removals``."""
        return (
            self._latest(table, since)
            .filter(f"{CHANGE_TYPE_COL} = '{REMOVED}'")
            .select(*table.key)
        )

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.last_load(table):
            self.replace(table, self.read(table))

    def upsert(
        self, table: Table, df: DataFrame, retract: DataFrame | None = None
    ) -> WriteResult:
        """Insert new keys, update existing ones and keep the rest. Only changes are written.

        ``df`` must have one row per key. A missing table is created with its declared schema.
        Stored rows whose key is in ``retract`` are overwritten by ``df`` regardless of version,
        or deleted if the key is not in ``df``.
        """
        if not self.last_load(table):
            return self.replace(table, df)
        with Scratch():
            batch = _materialize_batch(table, _prepare_merge_source(table, df, retract))
            if batch.partitions == []:
                return WriteResult()
            compute_changes = (
                self._changes_by_keys
                if batch.size > self.large_batch
                else self._changes
            )
            return replace(
                self.apply(table, compute_changes(table, batch)), offered=batch.offered
            )

    def preview(
        self, table: Table, df: DataFrame, retract: DataFrame | None = None
    ) -> DataFrame:
        """Return the changes that ``upsert`` would write, in the format of ``find_changes``."""
        if not self.last_load(table):
            return self._changes(
                table, _Batch(_prepare_merge_source(table, df, None), [])
            )
        return self._changes(
            table, _materialize_batch(table, _prepare_merge_source(table, df, retract))
        )

    def apply(self, table: Table, changes_df: DataFrame) -> WriteResult:
        """Write the changes from a ``preview``, which must postdate the table's last load."""
        if not self.last_load(table):
            return self.replace(table, changes_df)
        if table.surrogate:
            stored_df = self._scan(table, self._pieces(table))
            max_id = stored_df.selectExpr("coalesce(max(id), 0)").scalar()
            changes_df = assign_surrogate_keys(
                changes_df.selectExpr("_stored.id", "*"), table.key, max_id
            )
        output_df = changes_df.withColumn(
            PARTITION_COL, F.coalesce(f"_stored.{PARTITION_COL}", table.partition)
        )
        result = self._write(table, output_df.drop("_stored"), CHANGES)
        self.compact(table, self.compact_after)
        return result

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Overwrite the table with ``df``. Surrogate keys are regenerated."""
        batch_df = conform_to_schema(df, table.schema, table.defaults)
        if table.surrogate:
            null_id_df = batch_df.selectExpr("cast(NULL AS bigint) AS id", "*")
            batch_df = assign_surrogate_keys(null_id_df, table.key, F.lit(0))
        output_df = batch_df.withColumns(
            {CHANGE_TYPE_COL: F.lit(INSERTED), PARTITION_COL: table.partition}
        )
        result = self._write(table, output_df, FULL)
        return replace(result, offered=result.inserted)

    def compact(self, table: Table, min_changes: int = 1) -> None:
        """Compact each partition that has been changed by at least ``min_changes`` loads."""
        change_counts = Counter(
            p.partition for p in self._pieces(table) if p.load.kind == CHANGES
        )
        if to_compact := [
            partition
            for partition, count in change_counts.items()
            if count >= min_changes
        ]:
            df = self._latest(table, 0, to_compact)
            df = (
                df
                if table.keeps_removals
                else df.filter(f"{CHANGE_TYPE_COL} != '{REMOVED}'")
            )
            self._write(table, df.hint("rebalance", PARTITION_COL), MERGED, to_compact)

    def expired_folders(self) -> list[str]:
        """Return the directories, across all tables, that no new read or write needs."""
        layers = [self._root_folder / name for name in self._root_folder.names()]
        table_loads = [
            LoadFolders(layer / name) for layer in layers for name in layer.names()
        ]
        return [path for loads in table_loads for path in loads.expired()]

    def folder(self, name: str) -> Folder:
        """Return the directory of a table, export or stream, given its dotted name."""
        return self._root_folder / name.replace(".", "/")

    def _loads(self, table: Table) -> LoadFolders:
        return LoadFolders(
            self.folder(table.name), self._listings.setdefault(table.name, {})
        )

    def _pieces(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[Piece]:
        live_pieces = self._loads(table).current()
        return [
            piece
            for piece in live_pieces
            if partitions is None or piece.partition in partitions
        ]

    def _matching(
        self, table: Table, batch: _Batch, columns: Collection[str]
    ) -> DataFrame:
        lookup_df = batch.rows.select(*columns)
        return self._latest(table, 0, batch.partitions, lookup_df).filter(batch.bounds)

    def _changes(self, table: Table, batch: _Batch) -> DataFrame:
        stored_df = _drop_tombstones(self._matching(table, batch, table.key))
        return find_changes(stored_df, batch.rows, table.key, table.version)

    def _changes_by_keys(self, table: Table, batch: _Batch) -> DataFrame:
        """Compute ``_changes`` for a batch too large to broadcast, with only what ``apply`` needs.

        Most keys in such a batch are usually new. Materializing the few stored rows that match
        it lets the comparison run without shuffling either the batch or the table.
        """
        key_cols = list(table.key)
        history_df = self._scan(table, self._pieces(table, batch.partitions)).filter(
            batch.bounds
        )
        if table.version:
            required_cols = {
                "id",
                *key_cols,
                *table.version,
                CHANGE_TYPE_COL,
                _LOAD_COL,
                PARTITION_COL,
            }
            history_df = history_df.select(
                [name for name in history_df.columns if name in required_cols]
            )
        existing_keys = _materialize_batch(
            table, batch.rows.select(key_cols).join(history_df, key_cols, "left_semi")
        )
        if existing_keys.size > self.large_batch:
            stored_df = _drop_tombstones(
                latest_per_key(history_df, key_cols, [_LOAD_COL])
            )
        else:
            matched_df = history_df.join(existing_keys.rows, key_cols, "left_semi")
            stored_df = materialize(
                _drop_tombstones(latest_per_key(matched_df, key_cols, [_LOAD_COL]))
            )
        return find_changes(stored_df, batch.rows, key_cols, table.version)

    def _latest(
        self,
        table: Table,
        since: int,
        partitions: Collection[int] | None = None,
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, including tombstones and metadata columns."""

        def scan(pieces: list[Piece]) -> DataFrame:
            df = self._scan(table, pieces)
            return (
                df.filter(F.col(PARTITION_COL).isin(*partitions)) if partitions else df
            )

        def filter_by_lookup(df: DataFrame) -> DataFrame:
            if lookup_df is None:
                return df
            return lookup_join(df, lookup_df, lookup_df.columns, "left_semi").select(
                df.columns
            )

        pieces = [
            piece
            for piece in self._pieces(table, partitions)
            if piece.load.number > since
        ]
        df = filter_by_lookup(
            scan([piece for piece in pieces if piece.load.kind != CHANGES])
        )
        if change_pieces := [piece for piece in pieces if piece.load.kind == CHANGES]:
            # A change that no longer matches the lookup must still supersede its older row, so
            # filter changes early only on keys, which are immutable.
            is_key_lookup = lookup_df is None or {"id", *table.key}.issuperset(
                lookup_df.columns
            )
            changes_df = (
                filter_by_lookup(scan(change_pieces))
                if is_key_lookup
                else scan(change_pieces)
            )
            # A deleted key may be reinserted in another partition.
            merge_keys = [*table.key, PARTITION_COL]
            # An insert can only supersede a tombstone that was retained through compaction.
            superseding_df = (
                changes_df
                if table.keeps_removals
                else changes_df.filter(f"{CHANGE_TYPE_COL} != '{INSERTED}'")
            )
            df = df.join(superseding_df, merge_keys, "left_anti").select(
                changes_df.columns
            )
            if len({piece.partition for piece in change_pieces}) < len(change_pieces):
                changes_df = latest_per_key(changes_df, merge_keys, [_LOAD_COL])
            df = df.union(changes_df if is_key_lookup else filter_by_lookup(changes_df))
        return df.filter(f"{_LOAD_COL} > {since}") if since else df

    def _scan(self, table: Table, pieces: list[Piece]) -> DataFrame:
        schema_ddl = f"{table.stored_columns}, {CHANGE_TYPE_COL} string, {_LOAD_COL} bigint, {PARTITION_COL} bigint"
        if not pieces:
            return create_local_df(self.spark, [], schema_ddl)
        reader = self.spark.read.schema(f"{schema_ddl}, load string")
        paths = [piece.folder.path for piece in pieces]
        return (
            reader.option("basePath", self.folder(table.name).path)
            .parquet(*paths)
            .drop("load")
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        kind: str,
        compacted_partitions: Collection[int] = (),
    ) -> WriteResult:
        load = self._loads(table).next(kind)
        if kind != MERGED:
            df = df.selectExpr("*", f"{load.number}L AS {_LOAD_COL}")
        observation = Observation()
        operations = (INSERTED, UPDATED, REMOVED)
        metric_exprs = [
            F.expr(f"count_if({CHANGE_TYPE_COL} = '{op}') AS {op}") for op in operations
        ]
        observed_df = df.observe(observation, *metric_exprs)
        if table.partitioning:
            writer = observed_df.write.partitionBy(PARTITION_COL)
            target = load.folder
        else:
            writer = observed_df.drop(PARTITION_COL).write
            target = load.piece(0).folder
        writer.options(**TABLE_OPTIONS).parquet(target.path)
        result = WriteResult(**observation.get)
        if kind == FULL and table.partitioning and not result.inserted:
            self._scan(table, []).drop(PARTITION_COL).write.parquet(
                load.piece(0).folder.path
            )
        # A partition left empty by compaction still needs a directory to supersede earlier ones.
        for partition in compacted_partitions:
            load.piece(partition).folder.create()
        if kind != CHANGES or result != WriteResult():
            load.folder.mark_complete()
        log.info(
            "%s: %d inserted, %d updated, %d removed", table.name, *astuple(result)[:3]
        )
        return result


def _prepare_merge_source(
    table: Table, df: DataFrame, retract: DataFrame | None
) -> DataFrame:
    return build_merge_source(
        conform_to_schema(df, table.schema, table.defaults), table.key, retract
    )


def _materialize_batch(table: Table, df: DataFrame) -> _Batch:
    key_types = {name: dtype for name, dtype in df.dtypes if name in table.key}
    can_prune = table.partitioning and key_types.keys() >= set(
        table.partitioning.columns
    )
    range_exprs = [
        f"'{name} BETWEEN ' || min({name}) || ' AND ' || max({name})"
        for name, dtype in key_types.items()
        if dtype == "bigint"
    ]
    metric_exprs = (
        F.collect_set(table.partition if can_prune else F.lit(0)).alias("partitions"),
        F.expr(
            f"concat_ws(' AND ', 'true', array({', '.join(range_exprs)})) AS bounds"
        ),
        F.count("_offered" if "_offered" in df.columns else "*").alias("offered"),
        F.count("*").alias("size"),
    )
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *metric_exprs))
    metrics = observation.get
    partitions = list(metrics["partitions"])
    needs_full_scan = partitions and not can_prune
    scan_partitions = None if needs_full_scan else partitions
    return _Batch(
        materialized_df,
        scan_partitions,
        metrics["bounds"],
        metrics["offered"],
        metrics["size"],
    )


def _drop_tombstones(latest_df: DataFrame) -> DataFrame:
    return latest_df.filter(f"{CHANGE_TYPE_COL} != '{REMOVED}'").drop(
        CHANGE_TYPE_COL, _LOAD_COL
    )


def _select_visible_rows(table: Table, latest_df: DataFrame) -> DataFrame:
    df = latest_df.filter(f"{CHANGE_TYPE_COL} != '{REMOVED}'")
    if table.partitioning and table.partitioning.shown_as:
        df = df.withColumnRenamed(PARTITION_COL, table.partitioning.shown_as)
    return df.drop(CHANGE_TYPE_COL, _LOAD_COL, PARTITION_COL)
