"""Test upserts of batches that are too large to broadcast."""

from random import Random

import pytest

from tests.support.results import get_final_plan, rows_of
from tiffin import Warehouse
from tiffin.session import create_local_df
from tiffin.storage.warehouse import Table, WriteResult, partition_by_value


def test_upsert_detects_changes_without_shuffle_when_most_rows_are_new(
    spark, warehouse, settings, monkeypatch
):
    def make_batch(start_id, version):
        df = spark.range(start_id, start_id + 5000)
        return df.selectExpr(
            "md5(string(id)) AS key", f"md5(id || '{version}') AS text"
        )

    def spy_apply(table, changes):
        plans.append(get_final_plan(changes))
        return original_apply(table, changes)

    settings({"spark.sql.autoBroadcastJoinThreshold": "40KB"})
    table = Table("test.texts", "key string, text string", ("key",))
    plans, original_apply = [], warehouse.apply
    warehouse.large_batch = 1000
    warehouse.upsert(table, make_batch(0, "old"))
    monkeypatch.setattr(warehouse, "apply", spy_apply)

    assert warehouse.upsert(table, make_batch(4990, "new")) == WriteResult(
        inserted=4990, updated=10
    )
    assert "Exchange hashpartitioning" not in plans[0]


@pytest.mark.parametrize(
    "version", [(), ("value",)], ids=["by difference", "by version"]
)
def test_large_upserts_match_dict_reference_for_low_and_high_key_overlap(
    spark, tmp_path, version
):
    schema = "key string, value int, note string"
    table = Table(
        "test.things",
        schema,
        ("key",),
        True,
        version,
        partitioning=partition_by_value("value"),
    )
    warehouse = Warehouse(spark, str(tmp_path), compact_after=3, large_batch=2)
    rng, expected, ids_by_key = Random(3), {}, {}
    for keys, retracted_keys in (
        ("abc", ""),
        ("cde", "a"),
        ("afg", ""),
        ("abcd", "de"),
        ("aeh", ""),
    ):
        batch = [(key, value := rng.randrange(3), f"{key}{value}") for key in keys]
        retract_df = create_local_df(spark, zip(retracted_keys), "key string")
        warehouse.upsert(table, create_local_df(spark, batch, schema), retract_df)
        expected = {
            key: row for key, row in expected.items() if key not in retracted_keys
        }
        for row in batch:
            expected[row[0]] = max(row, expected.get(row[0], row)) if version else row

        stored_rows = rows_of(warehouse.read(table), "key", "value", "note", "id")
        assert [row[:3] for row in stored_rows] == sorted(expected.values())
        assert all(
            ids_by_key.get(key, surrogate_id) == surrogate_id
            for key, *_, surrogate_id in stored_rows
        )
        ids_by_key = {key: surrogate_id for key, *_, surrogate_id in stored_rows}
