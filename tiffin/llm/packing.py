"""Pack tokenized documents into training windows using Karmarkar-Karp differencing.

Documents are split map-side into pieces no longer than one window. A single shuffle hash-partitions
the pieces into groups of a few thousand, regardless of source or length, and each group is then
packed into windows of nearly equal length.
"""

import heapq
from bisect import insort
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import tasks
from tiffin.llm.tasks import (
    Columns,
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    expand_run_lengths,
)
from tiffin.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder, convert_ids, id_bytes
from tiffin.operators.lookup import lookup_join
from tiffin.session import materialize

_SPLIT_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, copy long"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
# Up to this many identical rows may share a group. Above that they are salted with a copy number,
# generated in ranges that each go to one task.
_MAX_DUPLICATES_PER_GROUP = 32
_COPIES_PER_RUN = 65_536


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 4096,
    max_padding: float = 0.01,
    group_pieces: int = 4096,
) -> DataFrame:
    """Tokenize ``docs`` and pack every token into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its token ``ids``, and its ``sequence_id`` and ``offset``. Sequences are
    filled contiguously from offset 0. Sequence ids are unique and deterministic, but not
    consecutive. A document that fits in one window is only split if its group's padding fraction
    would otherwise exceed ``max_padding``. Each task holds about ``group_pieces`` pieces at a time.

    A null or empty text encodes to just the end-of-document token. Duplicate rows are all packed,
    spread over as many groups as needed, and rows with a null id are packed too. Empty input gives
    empty output. Other columns are ignored.
    """
    texts_df, max_pieces = _salt_and_estimate_pieces(
        docs.select(tasks.cast_id_to_long(), tasks.text_of()), capacity
    )
    num_groups = ceil(max_pieces / group_pieces)
    narrow_dtype = encoder.narrow_id
    schema = tasks.arrow_schema(_PIECE_SCHEMA)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        data, offsets = to_byte_buffer(
            convert_ids(encoder.encode(batch["text"]), TOKEN_ID_DTYPE, narrow_dtype)
        )
        token_counts = np.diff(offsets) // narrow_dtype.itemsize
        source_idx, starts, lengths = _split_into_pieces(token_counts, capacity)
        return {
            "doc_id": batch["doc_id"].take(source_idx),
            "start": starts,
            "doc_tokens": token_counts[source_idx],
            "ids": from_byte_buffer(
                data, lengths_to_offsets(lengths) * narrow_dtype.itemsize
            ),
            "copy": batch["copy"].take(source_idx),
        }

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in group.column_names])
        data, offsets = to_byte_buffer(group["ids"].combine_chunks())
        sizes = np.diff(offsets) // narrow_dtype.itemsize
        source_idx, starts, lengths, windows = _plan_packing(
            sizes, capacity, max_padding
        )
        ids = from_byte_buffer(
            data, lengths_to_offsets(lengths) * narrow_dtype.itemsize
        )
        columns = {
            "doc_id": group["doc_id"].take(source_idx),
            "start": group["start"].to_numpy()[source_idx] + starts,
            "length": lengths,
            "doc_tokens": group["doc_tokens"].take(source_idx),
            "sequence_id": windows * num_groups + key[0].as_py(),
            "offset": _offsets_in_windows(lengths, windows),
            "ids": convert_ids(ids, narrow_dtype, TOKEN_ID_DTYPE),
        }
        return pa.table(columns, schema)

    group_id = F.pmod(
        F.xxhash64("doc_id", "start", "ids", "copy"), F.lit(num_groups)
    ).cast("int")
    pieces_df = (
        tasks.map_slices(texts_df, tokenize_and_split, _SPLIT_SCHEMA)
        .withColumn("group", group_id)
        .drop("copy")
    )
    grouped = tasks.repartition_by_group(pieces_df, "group", num_groups).groupBy(
        "group"
    )
    return grouped.applyInArrow(pack_group, _PIECE_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids`` and unpadded ``length``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    ordered_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), ordered_ids
    )
    padded_ids = F.rpad(
        "ids", F.lit(capacity * TOKEN_ID_DTYPE.itemsize), F.lit(id_bytes([pad_id]))
    )
    return sequences_df.withColumn(
        "ids", F.when(F.bit_count("length") > 1, padded_ids).otherwise(sequences_df.ids)
    )


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's window index, adding windows until none exceeds ``capacity``."""
    count = max(ceil(lengths.sum() / capacity), int((2 * lengths > capacity).sum()))
    while True:
        windows = difference(lengths, count)
        overflow = (np.bincount(windows, lengths) - capacity).clip(min=0)
        if not overflow.any():
            return windows
        count += ceil(overflow.sum() / capacity)


def difference(lengths: np.ndarray, count: int) -> np.ndarray:
    """Partition pieces into ``count`` windows of nearly equal length by multiway differencing.

    Each piece starts as a partial partition with one non-empty window. The two partitions with the
    largest imbalance are repeatedly merged, pairing the fullest windows of one with the emptiest of
    the other, until one remains. A partition stores only its non-empty windows, as a sorted list of
    (-length, first piece) tuples.
    """
    parents = np.arange(len(lengths))

    def make_heap_entry(windows: list[tuple[int, int]]) -> tuple:
        emptiest = windows[-1][0] if len(windows) == count else 0
        return windows[0][0] - emptiest, windows[0][1], windows

    heap = [
        make_heap_entry([(-length, piece)])
        for piece, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        smaller, larger = sorted(
            (heapq.heappop(heap)[2], heapq.heappop(heap)[2]), key=len
        )
        # The fullest windows on each side pair with empty ones, so only the rest need merging.
        emptiest = [larger.pop() for _ in range(len(smaller) + len(larger) - count)]
        for length, piece in reversed(emptiest):
            other_length, other_piece = smaller.pop()
            parents[other_piece] = piece
            insort(larger, (length + other_length, piece))
        for window in smaller:
            insort(larger, window)
        heapq.heappush(heap, make_heap_entry(larger))

    while (parents != parents[parents]).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]


def _salt_and_estimate_pieces(
    texts_df: DataFrame, capacity: int
) -> tuple[DataFrame, int]:
    """Return all rows, with hot keys salted by ``copy``, and an upper bound on the piece count.

    Identical rows hash to the same group and would cause skew. They are counted and regenerated
    rather than numbered by row order, which could change when a task is retried.
    """
    keyed_df = texts_df.withColumn("row", F.xxhash64("doc_id", "text"))
    # A token takes at least one byte, so this is an upper bound on the number of pieces.
    piece_bound = F.expr(f"sum(1 + octet_length(text) DIV {capacity}) AS pieces")
    stats_df = keyed_df.groupBy("row").agg(piece_bound, F.count("*").alias("copies"))
    is_hot_key = F.col("copies") > _MAX_DUPLICATES_PER_GROUP
    max_pieces, hot_pieces = stats_df.agg(
        F.sum("pieces"), F.sum(F.when(is_hot_key, stats_df.pieces))
    ).first()
    unsalted_exprs = "doc_id", "text", "bigint(NULL) AS copy"
    if not hot_pieces:
        return texts_df.selectExpr(*unsalted_exprs), max_pieces or 1

    hot_keys_df = materialize(stats_df.filter(is_hot_key).select("row"))
    counts_df = (
        lookup_join(keyed_df, hot_keys_df, "row", "left_semi")
        .groupBy("doc_id", "text")
        .count()
    )
    ranges_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {_COPIES_PER_RUN})) AS first"
    )
    salt_expr = (
        f"explode(sequence(first, least(first + {_COPIES_PER_RUN}, count) - 1)) AS copy"
    )
    repartitioned_df = ranges_df.repartition(
        ceil(hot_pieces / _COPIES_PER_RUN), "doc_id", "text", "first"
    )
    unsalted_df = lookup_join(keyed_df, hot_keys_df, "row", "left_anti").selectExpr(
        *unsalted_exprs
    )
    return (
        unsalted_df.union(repartitioned_df.selectExpr("doc_id", "text", salt_expr)),
        max_pieces,
    )


def _plan_packing(
    sizes: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, ...]:
    """Split pieces and assign windows, halving the maximum piece length while padding is too high.

    Pieces that already fill a window are left intact. The maximum piece length never drops below
    1/16 of ``capacity``.
    """
    max_windows = ceil(sizes.sum() / capacity / (1 - max_padding))
    max_length = capacity
    while True:
        source_idx, starts, lengths = _split_into_pieces(
            sizes, np.where(sizes == capacity, capacity, max_length)
        )
        is_full = lengths == capacity
        windows = np.cumsum(is_full) - 1
        if not is_full.all():
            windows[~is_full] = is_full.sum() + assign_windows(
                lengths[~is_full], capacity
            )
        max_length //= 2
        if windows.max() < max_windows or 16 * max_length < capacity:
            return source_idx, starts, lengths, windows


def _split_into_pieces(
    sizes: np.ndarray, max_length: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split token runs into pieces of at most ``max_length`` tokens.

    Returns each piece's source run index, start offset within that run, and length.
    """
    max_length = np.broadcast_to(max_length, sizes.shape)
    source_idx, piece_idx = expand_run_lengths(-(-sizes // max_length))
    starts = piece_idx * max_length[source_idx]
    return (
        source_idx,
        starts,
        np.minimum(sizes[source_idx] - starts, max_length[source_idx]),
    )


def _offsets_in_windows(lengths: np.ndarray, windows: np.ndarray) -> np.ndarray:
    order = np.argsort(windows, kind="stable")
    global_offsets = np.empty_like(lengths)
    global_offsets[order] = lengths_to_offsets(lengths[order])[:-1]
    return (
        global_offsets
        - lengths_to_offsets(np.bincount(windows, lengths).astype(np.int64))[windows]
    )
