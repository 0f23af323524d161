"""Compressed token id files with random access to individual documents.

A dataset is a directory with three subdirectories:

- ``frames``: seekable Zstandard files with one frame per document, in ascending ``doc_id`` order.
  Ids take two bytes if the vocabulary allows, otherwise four. Each file is self-describing.
- ``documents``: a Parquet index mapping each document to its file and frame.
- ``files``: a Parquet index of the files and their starting token offsets, written last.

Each task attempt writes uniquely named files, and only those from the attempt that Spark commits
are indexed. Orphaned files from a lost executor are never read.
"""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import tasks
from tiffin.llm.seekable import FrameReader, FrameWriter
from tiffin.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder, convert_ids
from tiffin.operators import running
from tiffin.session import Scratch
from tiffin.storage.folders import Folder

_DOCUMENT_INDEX_SCHEMA = "doc_id long, file string, frame int, n_tokens long"
_FILE_INDEX_SCHEMA = "file string, n_tokens long, start long"
_READ_SCHEMA = "doc_id long, start long, ids binary"


def write_token_files(
    docs_df: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    file_bytes: int = 32 << 20,
    compression_level: int = 1,
) -> None:
    """Tokenize ``docs_df`` into a new dataset at ``path``, which all executors must share.

    Files roll over once they reach ``file_bytes``. A null or empty text encodes to just the end id.
    Duplicate rows are kept, ties on ``doc_id`` are ordered by text, and null ids sort first. Empty
    input produces a dataset with no token files. Other columns are ignored.
    """
    spark = tasks.prepare_session(docs_df.sparkSession)
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    frames_uri = _get_frames_uri(folder)
    storage_dtype = encoder.narrow_id
    schema = tasks.arrow_schema(_DOCUMENT_INDEX_SCHEMA)

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        for batch in chain.from_iterable(map(tasks.slices, batches)):
            token_ids = convert_ids(
                encoder.encode(batch["text"]), TOKEN_ID_DTYPE, storage_dtype
            )
            yield from zip(
                batch["doc_id"].to_pylist(), token_ids.to_pylist(), strict=True
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = FileSystem.from_uri(frames_uri)
        fs.create_dir(directory)
        documents = encode_documents(batches)
        for file_number, first_doc in enumerate(documents):
            file_name = f"{TaskContext.get().partitionId():08d}-{file_number:06d}-{uuid.uuid4().hex}.zst"
            doc_ids, token_counts = [], []
            file_path = posixpath.join(directory, file_name)
            with fs.open_output_stream(
                file_path, compression=None, buffer_size=1 << 20
            ) as stream:
                writer = FrameWriter(stream, compression_level)
                for doc_id, token_ids in chain([first_doc], documents):
                    writer.add(token_ids)
                    doc_ids.append(doc_id)
                    token_counts.append(len(token_ids) // storage_dtype.itemsize)
                    if writer.size >= file_bytes:
                        break
                writer.finish({"id_type": storage_dtype.str, "doc_ids": doc_ids})
            yield pa.record_batch(
                [
                    doc_ids,
                    [file_name] * len(token_counts),
                    range(len(token_counts)),
                    token_counts,
                ],
                schema,
            )

    texts_df = docs_df.select(tasks.cast_id_to_long(), tasks.text_of())
    # The text prefix spreads a skewed id across partitions and keeps the sampled bounds small.
    partitioned_df = texts_df.repartitionByRange("doc_id", F.substring("text", 1, 32))
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    sorted_df.mapInArrow(write_partition, _DOCUMENT_INDEX_SCHEMA).write.parquet(
        (folder / "documents").path
    )

    files_df = (
        _read_document_index(folder)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    with Scratch():
        files_df = running.add_running_aggregates(
            files_df, [], ["file"], start=running.running_sum("n_tokens")
        )
        files_df.write.parquet((folder / "files").path)
    folder.mark_complete()


def read_token_files(
    spark: SparkSession, path: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all documents in a dataset, or only those whose ``doc_id`` is in ``doc_ids_df``.

    Returns one row per document with ``doc_id``, ``start`` (its global token offset) and ``ids``.
    Unknown, null and duplicate requested ids add no rows. A corrupt frame fails the job.
    """
    folder = Folder(tasks.prepare_session(spark), path)
    if not folder.is_complete():
        raise FileNotFoundError(f"{path} holds no finished token dataset")
    frames_uri = _get_frames_uri(folder)
    schema = tasks.arrow_schema(_READ_SCHEMA)
    files_df = (
        spark.read.schema(_FILE_INDEX_SCHEMA)
        .parquet((folder / "files").path)
        .select("file", "start")
    )
    if doc_ids_df is not None:
        matched_df = _read_document_index(folder).join(
            doc_ids_df.select(tasks.cast_id_to_long()), "doc_id", "left_semi"
        )
        frames = F.sort_array(F.collect_list("frame")).alias("frames")
        files_df = files_df.join(matched_df.groupBy("file").agg(frames), "file")

    def read_file(
        file: str, start: int, frames: list[int] | None = None
    ) -> Iterator[tuple]:
        fs, directory = FileSystem.from_uri(frames_uri)
        with fs.open_input_file(posixpath.join(directory, file)) as stream:
            reader = FrameReader(stream if frames else io.BytesIO(stream.read()))
            doc_ids = reader.description["doc_ids"]
            storage_dtype = np.dtype(reader.description["id_type"])
            for frame in frames or range(len(doc_ids)):
                token_ids = (
                    np.frombuffer(reader.read(frame), storage_dtype)
                    .astype(TOKEN_ID_DTYPE)
                    .tobytes()
                )
                yield doc_ids[frame], start + reader.starts[
                    frame
                ] // storage_dtype.itemsize, token_ids

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            for rows in batched(read_file(**request), 512):
                yield pa.record_batch(list(zip(*rows, strict=True)), schema)

    # Each row represents a whole file, so row size must not determine the partition count.
    partitioned_df = files_df.repartition(
        4 * spark.sparkContext.defaultParallelism, "file"
    )
    return partitioned_df.mapInArrow(read_partition, _READ_SCHEMA)


def _read_document_index(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(_DOCUMENT_INDEX_SCHEMA).parquet(
        (folder / "documents").path
    )


def _get_frames_uri(folder: Folder) -> str:
    """Return the frames directory as a URI compatible with Arrow file systems."""
    uri = (
        folder.files.makeQualified((folder / "frames").location).toUri().toASCIIString()
    )
    return re.sub("^s3[an]:", "s3:", uri)
