"""Track each workflow's progress through incremental reads of warehouse tables."""

from pyspark.sql import DataFrame

from tiffin.storage.folders import FULL, LoadFolders
from tiffin.storage.warehouse import Table, Warehouse


class ProgressTracker:
    """Provides a workflow with the rows written since its last completed run.

    For each table, the checkpoint is a marker directory named after the last processed load.
    Like a full load, it expires all earlier ones. Workflows share no state, so they can commit
    their progress concurrently.
    """

    def __init__(self, warehouse: Warehouse, workflow: str):
        self._warehouse = warehouse
        self._workflow = workflow
        self._reached: dict[Table, int] = {}

    def has_unread(self, table: Table) -> bool:
        """Return whether the table has changed since the last checkpoint."""
        return self._warehouse.last_load(table) > self._finished(table)

    def unread(self, table: Table) -> DataFrame:
        """Return the rows inserted or updated since the last checkpoint."""
        last_processed = self._finished(table)
        last_load = self._warehouse.last_load(table)
        if last_load > last_processed:
            self._reached.setdefault(table, last_load)
        return self._warehouse.read(table, since=last_processed)

    def removed(self, table: Table) -> DataFrame:
        """Return the keys deleted since the last checkpoint. Requires ``keeps_removals``."""
        return self._warehouse.read_removed(table, since=self._finished(table))

    def finish(self, *fully_read_tables: Table) -> None:
        """Mark the rows returned so far, and all of ``fully_read_tables``, as processed."""
        self._reached |= {
            table: self._warehouse.last_load(table) for table in fully_read_tables
        }
        while self._reached:
            table, load_number = self._reached.popitem()
            if load_number > self._finished(table):
                self._marks(table).load(load_number, FULL).folder.mark_complete()

    def _marks(self, table: Table) -> LoadFolders:
        return LoadFolders(
            self._warehouse.folder("progress") / f"{self._workflow}-{table.name}"
        )

    def _finished(self, table: Table) -> int:
        return self._marks(table).last_change()
