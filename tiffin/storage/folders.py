"""Directory helpers for Hadoop-compatible file systems, and the numbered load directory layout."""

import re
from collections.abc import Iterator
from copy import copy
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

FULL = "full"
CHANGES = "changes"
MERGED = "merged"
PARTITION_COL = "_part"

_COMPLETE = "_COMPLETE"
_LOAD_DIR_PATTERN = re.compile(rf"load=(\d+)-({FULL}|{CHANGES}|{MERGED})")
_PARTITION_DIR_PATTERN = re.compile(rf"{PARTITION_COL}=(-?\d+)")


class Folder:
    """A directory that readers treat as committed only once it has a completion marker."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.files = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def location(self) -> JavaObject:
        """The path as a Hadoop ``Path`` object."""
        return self._to_path(self.path)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        location = self.location
        if not self.files.exists(location):
            return []
        return sorted(
            entry.getPath().getName() for entry in self.files.listStatus(location)
        )

    def holding(self, pattern: str) -> list["Folder"]:
        """Return the parent directories of the files matching a relative glob ``pattern``."""
        matches = self.files.globStatus((self / pattern).location) or []
        parents = sorted({entry.getPath().getParent().toString() for entry in matches})
        return [Folder(self.spark, parent) for parent in parents]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self.files.getContentSummary(self.location).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self.files.mkdirs(self.location)

    def hand_over(self, name: str, target: "Folder") -> None:
        """Move an entry to another directory on the same file system."""
        if not self.files.rename((self / name).location, (target / name).location):
            raise OSError(f"could not move {name} from {self.path} to {target.path}")

    def is_complete(self) -> bool:
        """Return whether the completion marker exists."""
        return self.files.exists((self / _COMPLETE).location)

    def mark_complete(self) -> None:
        """Commit the directory atomically by creating an empty marker file."""
        self.create_file(_COMPLETE, b"")

    def create_file(self, name: str, content: bytes) -> str:
        """Write a small file and return its path. Never overwrites an existing file."""
        stream = self.files.create((self / name).location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.path}/{name}"


class Load(NamedTuple):
    """A single write to a table: a full snapshot, a change set or a compaction of partitions."""

    number: int
    kind: str
    folder: Folder

    def piece(self, partition: int) -> "Piece":
        """Return this load's piece for a partition, whether or not it has been written."""
        return Piece(self, partition, self.folder / f"{PARTITION_COL}={partition}")

    def pieces(self) -> list["Piece"]:
        """Return one piece for each partition that this load wrote."""
        matches = filter(
            None, map(_PARTITION_DIR_PATTERN.fullmatch, self.folder.names())
        )
        return [self.piece(int(match[1])) for match in matches]


class Piece(NamedTuple):
    """The files that one load wrote for one partition."""

    load: Load
    partition: int
    folder: Folder


# Cached pieces of committed loads, keyed by load number and kind.
ListingCache = dict[tuple[int, str], list[Piece]]


class LoadFolders:
    """The load directories of one table.

    Committed loads are immutable, so instances that share a ``listing_cache`` list each committed
    load only once. After that, they only need to list the table's top-level directory.
    """

    def __init__(self, table_folder: Folder, listing_cache: ListingCache | None = None):
        self._parent = table_folder
        matches = filter(None, map(_LOAD_DIR_PATTERN.fullmatch, table_folder.names()))
        self._found = sorted((int(match[1]), match[2]) for match in matches)
        self._listed = {} if listing_cache is None else listing_cache
        for stale_key in set(self._listed).difference(self._found):
            self._listed.pop(stale_key, None)

    def last_change(self) -> int:
        """Return the latest committed load number, ignoring compactions, or 0 if there is none."""
        return next(
            (load.number for load in self._newest_first() if load.kind != MERGED), 0
        )

    def current(self) -> list[Piece]:
        """Return each partition's latest full or compacted piece and all subsequent changes."""
        pieces, compacted_partitions = [], set()
        for load in self._newest_first():
            live_pieces = [
                piece
                for piece in self._pieces_of(load)
                if piece.partition not in compacted_partitions
            ]
            pieces += live_pieces
            if load.kind == MERGED:
                compacted_partitions.update(piece.partition for piece in live_pieces)
        return pieces

    def expired(self) -> list[str]:
        """Return the paths of superseded, uncommitted and empty directories.

        Directories that record a load number still in use are excluded. Only a read that started
        before a directory was superseded can still depend on it.
        """
        live_keys = {(piece.load.number, piece.partition) for piece in self.current()}
        full_numbers = [
            load.number for load in self._newest_first() if load.kind == FULL
        ]
        retained_numbers = {number for number, _ in live_keys} | {
            self.last_change(),
            *full_numbers,
        }
        folders = []
        for load in (self.load(*load_key) for load_key in self._found[:-1]):
            unused = [
                p.folder
                for p in load.pieces()
                if (load.number, p.partition) not in live_keys
            ]
            folders += unused if load.number in retained_numbers else [load.folder]
        return [folder.path for folder in folders]

    def next(self, kind: str) -> Load:
        """Return the next load to write. Numbers of uncommitted loads are never reused."""
        return self.load(self._found[-1][0] + 1 if self._found else 1, kind)

    def load(self, number: int, kind: str) -> Load:
        """Return the load with the given number, whether or not it has been written."""
        return Load(number, kind, self._parent / f"load={number:08d}-{kind}")

    def _pieces_of(self, committed_load: Load) -> list[Piece]:
        key = committed_load.number, committed_load.kind
        return self._listed.get(key) or self._listed.setdefault(
            key, committed_load.pieces()
        )

    def _newest_first(self) -> Iterator[Load]:
        for number, kind in reversed(self._found):
            load = self.load(number, kind)
            if (number, kind) in self._listed or load.folder.is_complete():
                yield load
                if kind == FULL:
                    return
