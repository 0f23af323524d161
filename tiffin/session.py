"""Spark session configuration, shared scratch storage and job submission helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.storage.folders import Folder

REQUIRED_SETTINGS = {
    # Raise on numeric overflow instead of returning null.
    "spark.sql.ansi.enabled": "true",
    # Keep the last value of a duplicate JSON key; otherwise the whole payload fails to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Lookup joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Zstandard roughly halves file sizes. Compensate so Spark does not broadcast twice the rows.
    "spark.sql.sources.fileCompressionFactor": "2",
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing a Python call site for every column takes longer than many small loads do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Runs and micro-batches repeat the same few hundred stages. Compile each of them only once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the plan description after every stage, even when nothing consumes it.
    "spark.sql.ui.explainMode": "simple",
}
_LOCAL_DEFAULTS = {
    # One JVM runs all tasks and generates many classes. Favour throughput over short GC pauses.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:InitialRAMPercentage=10 -XX:MetaspaceSize=512m "
        "-XX:ReservedCodeCacheSize=512m"
    ),
}

# Skip the _SUCCESS marker for directories that are read only after this library confirms the write.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Hex keys and JSON text dominate most tables and compress poorly with the default codec.
TABLE_OPTIONS = {**NO_SUCCESS_FILE_OPTIONS, "compression": "zstd"}
# Only Spark reads intermediate tables, so they can use Parquet's newer delta encodings.
_SCRATCH_OPTIONS = {**TABLE_OPTIONS, "parquet.writer.version": "v2"}

# Tables written in the innermost ``Scratch`` block, or None outside any block.
_scratch_tables: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_tables", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for warehouse jobs. ``master`` defaults to spark-submit's setting."""
    builder = SparkSession.builder.appName("tiffin")
    local_defaults = _LOCAL_DEFAULTS if master and master.startswith("local") else {}
    builder = builder.config(
        map={**_SESSION_DEFAULTS, **local_defaults, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to a running session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor sees."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tiffin-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """Context manager that deletes, on exit, the tables written by ``materialize`` in its scope."""

    def __enter__(self) -> "Scratch":
        self._own: list[Folder] = []
        self._outer = _scratch_tables.get()
        _scratch_tables.set(self._own)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        _scratch_tables.set(self._outer)
        for table in self._own:
            table.files.delete(table.location, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the enclosing scope so it stays readable after this block exits."""
        return _write_scratch(df, self._outer)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    The data is computed once and survives executor loss. Unlike a checkpoint, the table supports
    column pruning and gives Spark accurate size statistics for join planning.
    """
    return _write_scratch(df, _scratch_tables.get())


def _write_scratch(df: DataFrame, cleanup_dirs: list[Folder] | None) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    if cleanup_dirs is not None:
        cleanup_dirs.append(Folder(spark, path))
    df.write.options(**_SCRATCH_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Waits for every step before returning or raising, so no writer is left running after a failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run report, without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
