"""Tests for upserts, surrogate keys and load cursors."""

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from tests.support.results import get_final_plan, rows_of
from tiffin import Warehouse
from tiffin.session import (
    Scratch,
    materialize,
    run_concurrently,
    get_shared_dir,
    create_local_df,
)
from tiffin.storage.cursors import (
    INITIAL_TIME_CURSOR,
    Cursors,
    import_cursors,
    save_cursors,
)
from tiffin.storage.folders import Folder
from tiffin.storage.progress import ProgressTracker
from tiffin.storage.tables import LOAD_CURSORS
from tiffin.storage.warehouse import (
    Partitioning,
    Table,
    WriteResult,
    partition_by_value,
)

BASE_TABLE = Table("test.things", "key string, value int", key=("key",))
SURROGATE_KEY_TABLE = replace(BASE_TABLE, surrogate=True)
VERSIONED_TABLE = replace(BASE_TABLE, version=("value",))
VALUE_PARTITIONED_TABLE = replace(BASE_TABLE, partitioning=partition_by_value("value"))
KEY_RANGE_PARTITIONING = Partitioning("key DIV 10", ("key",))
KEY_PARTITIONED_TABLE = Table(
    "test.tens",
    "key bigint, value int",
    key=("key",),
    partitioning=KEY_RANGE_PARTITIONING,
)


@pytest.fixture
def things(spark):
    return lambda **values: create_local_df(spark, values.items(), BASE_TABLE.columns)


def test_missing_table_reads_empty_and_is_created_with_declared_schema(warehouse):
    assert warehouse.read(SURROGATE_KEY_TABLE).isEmpty()
    warehouse.create(SURROGATE_KEY_TABLE)

    parquet_df = warehouse.spark.read.parquet(f"{warehouse.root}/test/things")
    assert parquet_df.dtypes[:3] == [
        ("id", "bigint"),
        ("key", "string"),
        ("value", "int"),
    ]


def test_upsert_inserts_updates_and_preserves_other_rows(warehouse, things):
    warehouse.upsert(BASE_TABLE, things(a=1, b=2, c=3, d=None))
    result = warehouse.upsert(BASE_TABLE, things(b=None, c=3, d=None, e=5))

    assert result == WriteResult(inserted=1, updated=1)
    assert dict(rows_of(warehouse.read(BASE_TABLE))) == {
        "a": 1,
        "b": None,
        "c": 3,
        "d": None,
        "e": 5,
    }


def test_upsert_is_idempotent(warehouse, things):
    warehouse.upsert(SURROGATE_KEY_TABLE, things(a=1))
    assert warehouse.upsert(SURROGATE_KEY_TABLE, things(a=1)) == WriteResult()
    assert warehouse.last_load(SURROGATE_KEY_TABLE) == 1


def test_empty_loads_and_old_progress_checkpoints_expire(spark, tmp_path, things):
    warehouse = Warehouse(spark, str(tmp_path))
    for value in (1, 1, 2, 2):
        warehouse.upsert(BASE_TABLE, things(a=value))
        tracker = ProgressTracker(warehouse, "reader")
        tracker.unread(BASE_TABLE)
        tracker.finish()

    assert warehouse.expired_folders() == [
        f"{tmp_path}/progress/reader-test.things/load=00000001-full",
        f"{tmp_path}/test/things/load=00000002-changes",
    ]


def test_upsert_ignores_older_version_unless_stored_row_is_retracted(warehouse, things):
    warehouse.upsert(VERSIONED_TABLE, things(a=5, b=5, c=5, d=5))
    result = warehouse.upsert(
        VERSIONED_TABLE, things(a=1, b=9, c=1), retract=things(c=0, d=0, z=0)
    )

    assert result == WriteResult(updated=2, removed=1)
    assert dict(rows_of(warehouse.read(VERSIONED_TABLE))) == {"a": 5, "b": 9, "c": 1}


def test_versioned_upsert_does_not_read_stored_payloads(spark, warehouse, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    table = replace(VERSIONED_TABLE, columns="key string, value int, payload string")
    df = create_local_df(spark, [("a", 1, "long text")], table.columns)
    warehouse.upsert(table, df)

    plan = get_final_plan(warehouse.preview(table, df).drop("_stored"))

    (stored_scan,) = [line for line in plan.splitlines() if "00000001-full" in line]
    assert "payload" not in stored_scan.split("ReadSchema")[1]


@pytest.mark.parametrize(
    "table", [BASE_TABLE, VALUE_PARTITIONED_TABLE], ids=["whole", "partitioned"]
)
def test_random_upserts_with_compaction_match_reference_dict(
    spark, tmp_path, things, table
):
    rng, expected = Random(3), {}
    warehouse = Warehouse(spark, str(tmp_path), compact_after=3)
    for _ in range(8):
        batch = {key: rng.randrange(3) for key in rng.sample("abcdefgh", 3)}
        retracted = dict.fromkeys(rng.sample("abcdefgh", 2), 0)
        warehouse.upsert(table, things(**batch), retract=things(**retracted))
        expected = {
            key: value for key, value in expected.items() if key not in retracted
        } | batch
        assert dict(rows_of(warehouse.read(table))) == expected

    expired_folders = warehouse.expired_folders()
    active_files = warehouse.read(table).inputFiles()
    assert expired_folders
    assert not any(
        folder in file for folder in expired_folders for file in active_files
    )


def test_upsert_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    def get_partition_dirs(df):
        return {
            "/".join(file.split("/")[-3:-1])
            for file in df.inputFiles()
            if "_part" in file
        }

    warehouse = Warehouse(spark, str(tmp_path), compact_after=2)
    warehouse.upsert(
        KEY_PARTITIONED_TABLE, spark.range(30).selectExpr("id AS key", "0 AS value")
    )
    batch_df = create_local_df(spark, [(25, 1)], KEY_PARTITIONED_TABLE.columns)
    assert get_partition_dirs(warehouse.preview(KEY_PARTITIONED_TABLE, batch_df)) == {
        "load=00000001-full/_part=2"
    }

    warehouse.upsert(KEY_PARTITIONED_TABLE, batch_df)
    warehouse.upsert(
        KEY_PARTITIONED_TABLE,
        create_local_df(spark, [(26, 1)], KEY_PARTITIONED_TABLE.columns),
    )

    unchanged_dirs = {"load=00000001-full/_part=0", "load=00000001-full/_part=1"}
    assert get_partition_dirs(warehouse.read(KEY_PARTITIONED_TABLE)) == {
        *unchanged_dirs,
        "load=00000004-merged/_part=2",
    }
    assert rows_of(warehouse.read(KEY_PARTITIONED_TABLE), "count(*)", "sum(value)") == [
        (30, 2)
    ]
    assert warehouse.last_load(KEY_PARTITIONED_TABLE) == 3


def test_committed_load_listings_are_cached_and_new_loads_are_visible(
    warehouse, things, monkeypatch
):
    for value in range(3):
        warehouse.upsert(BASE_TABLE, things(a=value))
    Warehouse(warehouse.spark, warehouse.root).upsert(BASE_TABLE, things(b=7))

    listed_folders, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_folders.append(folder.name) or original_names(folder),
    )
    for _ in range(2):
        assert dict(warehouse.read(BASE_TABLE).collect()) == {"a": 2, "b": 7}
    assert listed_folders == ["things", "load=00000004-changes", "things"]


def test_read_matching_filters_on_current_values(warehouse, things):
    warehouse.upsert(BASE_TABLE, things(a=1, b=1, c=1, d=2))
    warehouse.upsert(BASE_TABLE, things(a=2, d=1), retract=things(b=0))
    filter_df = things(any=1).select("value")
    assert rows_of(warehouse.read_matching(BASE_TABLE, filter_df)) == [
        ("c", 1),
        ("d", 1),
    ]


def test_compaction_keeps_emptied_partition_empty_and_can_retain_tombstones(
    spark, warehouse
):
    tombstone_table = replace(
        KEY_PARTITIONED_TABLE, name="test.remembering", keeps_removals=True
    )
    df = create_local_df(spark, [(1, 0), (11, 0)], KEY_PARTITIONED_TABLE.columns)
    for table, expected_tombstones in (
        (KEY_PARTITIONED_TABLE, []),
        (tombstone_table, [(1,)]),
    ):
        warehouse.upsert(table, df)
        warehouse.upsert(table, df.limit(0), retract=df.filter("key = 1"))
        warehouse.compact(table)
        assert rows_of(warehouse.read(table)) == [(11, 0)]
        assert rows_of(warehouse.read_removed(table, since=1)) == expected_tombstones


def test_scratch_context_deletes_only_its_own_tables_and_keeps_result(spark):
    def files_exist(df):
        return all(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    outer_df = materialize(spark.range(2))
    with Scratch() as scratch:
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        result_df = scratch.keep(inner_df)

    assert (files_exist(outer_df), files_exist(inner_df), rows_of(result_df)) == (
        True,
        False,
        [(0,), (1,)],
    )


def test_interrupted_upsert_leaves_table_unchanged(warehouse, things, stopping_at):
    warehouse.upsert(BASE_TABLE, things(a=1))
    with stopping_at(BASE_TABLE.name):
        warehouse.upsert(BASE_TABLE, things(a=2, b=2))
    assert rows_of(warehouse.read(BASE_TABLE)) == [("a", 1)]

    warehouse.upsert(BASE_TABLE, things(c=3))
    assert rows_of(warehouse.read(BASE_TABLE)) == [("a", 1), ("c", 3)]


def test_surrogate_keys_are_stable_and_increase_across_loads(spark, warehouse):
    def upsert_and_get_ids(num_keys, value):
        warehouse.upsert(
            SURROGATE_KEY_TABLE,
            spark.range(num_keys).selectExpr("id AS key", f"{value} AS value"),
        )
        return dict(rows_of(warehouse.read(SURROGATE_KEY_TABLE), "key", "id"))

    first_ids = upsert_and_get_ids(3000, value=1)
    second_ids = upsert_and_get_ids(6000, value=2)

    assert min(first_ids.values()) >= 1
    assert len(set(second_ids.values())) == 6000
    assert first_ids.items() <= second_ids.items()
    assert min(second_ids[key] for key in second_ids.keys() - first_ids.keys()) > max(
        first_ids.values()
    )


def test_surrogate_keys_do_not_depend_on_row_order_or_partitioning(spark, warehouse):
    df = spark.range(3000).selectExpr("id AS key", "0 AS value")
    other_table = replace(SURROGATE_KEY_TABLE, name="test.other_things")
    warehouse.upsert(SURROGATE_KEY_TABLE, df.coalesce(1))
    warehouse.upsert(
        other_table, df.repartition(5).sortWithinPartitions("key", ascending=False)
    )

    assert rows_of(warehouse.read(SURROGATE_KEY_TABLE)) == rows_of(
        warehouse.read(other_table)
    )


def test_upsert_casts_rows_to_declared_schema(spark, warehouse):
    schema = "key int, bill decimal(5,2), tip int"
    table = Table("test.bills", schema, key=("key",), defaults={"tip": 0})
    warehouse.upsert(
        table, spark.sql("SELECT 1 AS key, -2.345 AS bill, 'extra' AS note")
    )
    assert rows_of(warehouse.read(table)) == [(1, Decimal("-2.35"), 0)]

    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        warehouse.upsert(table, spark.sql("SELECT 2 AS key, 1000.0 AS bill"))


def test_progress_tracker_returns_changes_until_finished_across_compaction(
    warehouse, things
):
    warehouse.upsert(BASE_TABLE, things(a=1, b=1))
    tracker = ProgressTracker(warehouse, "reader")
    assert rows_of(tracker.unread(BASE_TABLE)) == [("a", 1), ("b", 1)]
    tracker.finish()

    warehouse.upsert(BASE_TABLE, things(a=1, b=2, c=2))
    assert rows_of(ProgressTracker(warehouse, "reader").unread(BASE_TABLE)) == [
        ("b", 2),
        ("c", 2),
    ]
    warehouse.compact(BASE_TABLE)
    tracker = ProgressTracker(warehouse, "reader")
    assert rows_of(tracker.unread(BASE_TABLE)) == [("b", 2), ("c", 2)]
    tracker.finish()

    assert ProgressTracker(warehouse, "reader").unread(BASE_TABLE).isEmpty()


def test_save_cursors_preserves_other_settings_and_workflows(spark, warehouse):
    rows = [
        (4, "events", '{"last_loaded_id": 0, "owner": "ops"}'),
        (9, "odd", "not JSON"),
    ]
    import_cursors(warehouse, create_local_df(spark, rows, LOAD_CURSORS.columns))
    assert Cursors.stored_in(warehouse).last_id("events") == 0
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 678_901)

    save_cursors(
        warehouse,
        {"events": {"last_loaded_id": 7}, "orders": {"last_loaded_ts": timestamp}},
    )

    events_row, malformed_row, orders_row = rows_of(warehouse.read(LOAD_CURSORS))
    assert json.loads(events_row[2]) == {"last_loaded_id": 7, "owner": "ops"}
    assert (malformed_row, orders_row[:2]) == (rows[1], (10, "orders"))
    cursors = Cursors.stored_in(warehouse)
    assert cursors.last_time("orders") == timestamp
    assert (cursors.last_id("odd"), cursors.last_time("absent")) == (
        -1,
        INITIAL_TIME_CURSOR,
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
