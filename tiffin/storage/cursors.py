"""Cursors that track the high-water mark of each incremental load.

The cursor table has one row per workflow regardless of data volume, so it is read and written in
full. A load writes its data before its cursor. If it fails in between, the next run rereads the
same rows and the upsert is a no-op.
"""

import json
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.payloads import json_fields, parse_container
from tiffin.session import create_local_df
from tiffin.storage.tables import LOAD_CURSORS
from tiffin.storage.warehouse import Warehouse

# Starting positions for a workflow's first run.
INITIAL_ID_CURSOR = -1
INITIAL_TIME_CURSOR = datetime(2022, 1, 1)

_CURSOR_SCHEMA = "last_loaded_id bigint, last_loaded_ts timestamp_ntz"


class Cursors:
    """A snapshot of a cursor table. Missing or malformed cursors default to the initial value."""

    def __init__(self, cursors_df: DataFrame | None = None):
        self._rows = (
            {} if cursors_df is None else _parse_cursors_by_workflow(cursors_df)
        )

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> "Cursors":
        """Read the cursors stored in the warehouse."""
        return cls(
            warehouse.read(LOAD_CURSORS) if warehouse.last_load(LOAD_CURSORS) else None
        )

    def last_id(self, workflow: str) -> int:
        """Return the maximum id loaded from a relational table."""
        last_loaded_id = self._get(workflow, "last_loaded_id")
        return INITIAL_ID_CURSOR if last_loaded_id is None else last_loaded_id

    def last_time(self, workflow: str) -> datetime:
        """Return the maximum ``update_ts`` loaded from a document collection."""
        return self._get(workflow, "last_loaded_ts") or INITIAL_TIME_CURSOR

    def holds(self, workflow: str, settings: Mapping[str, Any]) -> bool:
        """Return whether the workflow already has these settings."""
        normalized = json.loads(json.dumps(settings, default=datetime.isoformat))
        return normalized.items() <= self.settings(workflow).items()

    def settings(self, workflow: str) -> dict[str, Any]:
        """Return all settings for a workflow."""
        is_readable = self._get(workflow, "readable")
        return (
            json.loads(self._get(workflow, "workflow_settings")) if is_readable else {}
        )

    def advanced(
        self, updates: Mapping[str, Mapping[str, Any]]
    ) -> list[tuple[int, str, str]]:
        """Return all cursor rows with ``updates`` merged into each workflow's settings."""
        ids = {workflow: row["id"] for workflow, row in self._rows.items()}
        json_by_workflow = {
            workflow: row["workflow_settings"] for workflow, row in self._rows.items()
        }
        for workflow, update in sorted(updates.items()):
            ids.setdefault(workflow, max(ids.values(), default=0) + 1)
            settings = {**self.settings(workflow), **update}
            json_by_workflow[workflow] = json.dumps(
                settings, sort_keys=True, default=datetime.isoformat
            )
        return [
            (ids[workflow], workflow, text)
            for workflow, text in json_by_workflow.items()
        ]

    def _get(self, workflow: str, name: str) -> Any:
        return self._rows.get(workflow, {}).get(name)


def save_cursors(
    warehouse: Warehouse, updates: Mapping[str, Mapping[str, Any]]
) -> None:
    """Save updated settings by workflow. Workflows with no updates are left unchanged."""
    updates = {workflow: update for workflow, update in updates.items() if update}
    if updates:
        rows = Cursors.stored_in(warehouse).advanced(updates)
        import_cursors(
            warehouse, create_local_df(warehouse.spark, rows, LOAD_CURSORS.columns)
        )


def import_cursors(warehouse: Warehouse, cursors_df: DataFrame) -> None:
    """Overwrite the cursor table, e.g. to resume loads from another installation."""
    warehouse.replace(LOAD_CURSORS, cursors_df.coalesce(1))


def _parse_cursors_by_workflow(cursors_df: DataFrame) -> dict[str, dict[str, Any]]:
    parsed_df = (
        cursors_df.withColumn("settings", parse_container("workflow_settings", "{"))
        .withColumn("readable", F.isnotnull("settings"))
        .withColumns(json_fields("settings", _CURSOR_SCHEMA))
        .drop("settings")
    )
    return {row.workflow_key: row.asDict() for row in sorted(parsed_df.collect())}
