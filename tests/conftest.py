"""Fixtures shared by all tests."""

from contextlib import contextmanager
from itertools import count

import pytest

from tests.support.landings import (
    generate_dirty_tables,
    make_small_dataset,
    write_landing,
)
from tests.support.session import create_local_session
from tiffin import Sources, Warehouse
from tiffin.storage.folders import Folder


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def land(spark, tmp_path):
    """Write the given raw tables to a new landing directory. Omitted tables are written empty."""
    landing_ids = count()
    return lambda **tables: Sources(
        spark, write_landing(tmp_path / str(next(landing_ids)), tables)
    )


@pytest.fixture(scope="session")
def small_sources(spark, tmp_path_factory):
    return Sources(
        spark, write_landing(tmp_path_factory.mktemp("small"), make_small_dataset())
    )


@pytest.fixture(scope="session")
def messy_sources(spark, tmp_path_factory):
    return Sources(
        spark,
        write_landing(tmp_path_factory.mktemp("messy"), generate_dirty_tables(seed=1)),
    )


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopping_at(monkeypatch):
    """Inject and expect a failure after a table is written but before it is marked complete."""

    @contextmanager
    def inject_failure(table_name):
        original_mark_complete = Folder.mark_complete

        def failing_mark_complete(folder):
            if f"/{table_name.replace('.', '/')}/" in folder.path:
                raise OSError("stopped by the test")
            original_mark_complete(folder)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "mark_complete", failing_mark_complete)
            yield

    return inject_failure
