"""Result types returned by staging loads."""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import Any, NamedTuple


class LoadOutcome(NamedTuple):
    """A callback that computes a load's report row, and the cursor settings to save.

    ``cursor`` is empty if the load read no rows.
    """

    report: Callable[[], tuple]
    cursor: Mapping[str, Any]


class ExtractStats(NamedTuple):
    """Extracted (``rows``) and rejected (``refused``) row counts, and the watermark (``last``)."""

    rows: int
    refused: int
    last: int | datetime | None
