"""Helpers for running vectorized code on executors over size-bounded slices of rows.

A slice function takes an Arrow record batch and returns a mapping of column names to arrays.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.session import configure_session, new_scratch_path
from tiffin.storage.folders import Folder

Columns = Mapping[str, Any]
SliceFunction = Callable[[pa.RecordBatch], Columns]

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

_TASKS_PER_CORE = 4
_GROUPS_PER_TASK = 64
_LIBRARY_ARCHIVE = "tiffin.zip"
_SHIP_LIBRARY_LOCK = Lock()
_SPARK_CONF = {
    # Batches of long texts would otherwise take tens of megabytes in each Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES),
    # Shuffle files are never reused once a step's output table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the operators' Spark config and ship the library to executors if needed."""
    for key, value in _SPARK_CONF.items():
        spark.conf.set(key, value)
    with _SHIP_LIBRARY_LOCK:
        _ship_library(spark)
    return configure_session(spark)


def _ship_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir() and not any(
        path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles
    ):
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        sc.addPyFile(folder.create_file(_LIBRARY_ARCHIVE, zip_buffer.getvalue()))


def text_of(column: str = "text") -> Column:
    """Normalize a text column for slice functions: valid UTF-8, with nulls as empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def cast_id_to_long(column: str = "doc_id") -> Column:
    """Cast an integer id column to long, keeping its name."""
    return F.col(column).cast("long").alias(column)


def map_slices(df: DataFrame, func: SliceFunction, schema_ddl: str) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, returning rows with the schema ``schema_ddl``."""
    prepare_session(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch):
                yield pa.record_batch(dict(func(batch_slice)), schema)

    return df.mapInArrow(process_batches, schema_ddl)


def with_computed_columns(
    df: DataFrame, func: SliceFunction, schema_ddl: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl`` to ``df``, computed by ``func`` from ``input_cols``.

    Only the input columns leave the JVM. Existing columns with the same names are replaced.
    """
    prepare_session(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def compute_columns(struct_array: pa.Array) -> pa.Array:
        batch_slices = slices(pa.RecordBatch.from_struct_array(struct_array))
        results = [
            pa.record_batch(dict(func(batch_slice)), schema)
            for batch_slice in batch_slices
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result.
    compute_udf = F.arrow_udf(
        compute_columns, StructType.fromDDL(schema_ddl)
    ).asNondeterministic()
    temp_col = temp_column_name()
    new_cols = {field: F.col(temp_col)[field] for field in schema.names}
    return (
        df.withColumn(temp_col, compute_udf(F.struct(*input_cols)))
        .withColumns(new_cols)
        .drop(temp_col)
    )


def repartition_by_group(df: DataFrame, group_col: str, num_groups: int) -> DataFrame:
    """Assign whole groups to partitions round-robin by their zero-based id in ``group_col``.

    With few groups, each gets its own partition, whereas hash partitioning would leave cores idle.
    With many, groups share partitions and are processed sequentially, because a shuffle cannot
    have millions of partitions.
    """
    base_partitions = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionById(
        min(num_groups, base_partitions + num_groups // _GROUPS_PER_TASK), group_col
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices bounded in rows and bytes. An oversized row gets its own slice."""
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(row_sizes)
    start = 0
    while start < len(batch):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
