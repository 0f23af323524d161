"""Test reading raw tables with different file layouts."""

import pytest

from tests.support.landings import event, write_table
from tests.support.results import get_final_plan
from tiffin import Sources


@pytest.mark.parametrize(
    "spread", [True, False], ids=["a file per core", "large files"]
)
def test_read_for_parsing_repartitions_only_when_needed(
    spark, tmp_path, monkeypatch, spread
):
    table_dir = tmp_path / "bonus_outbox.parquet"
    num_files = spark.sparkContext.defaultParallelism
    table_dir.mkdir()
    for i in range(num_files):
        write_table(table_dir / f"{i}.parquet", "bonus_outbox", [event(i, "{}")])
    if not spread:
        monkeypatch.setattr("tiffin.sources.landing._PARSED_PER_TASK", 500)

    df = Sources(spark, str(tmp_path)).read_for_parsing("bonus_outbox")

    assert ("Exchange" not in get_final_plan(df)) == spread
    assert df.count() == num_files
