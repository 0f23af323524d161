"""Text tokenization with a cache that avoids re-encoding repeated words.

Operators exchange a text's token ids as one binary value of little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched
from pathlib import Path
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tiffin.llm.tasks import to_byte_buffer, from_byte_buffer
from tiffin.llm.words import hash_values, is_ascii_whitespace

TOKEN_ID_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# At 56 bytes per entry, the cache uses at most 112 MB per worker.
_MAX_CACHED_CHUNKS = 2_000_000


def read_tokenizer(file_name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``directory``, which defaults to ``TOKENIZER_DIR``.

    The JSON is serialized with the tasks, so executors do not need a copy of the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


def id_bytes(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


class ChunkCache:
    """Encodes texts in roughly word-sized chunks, memoizing the results in a fixed-size cache.

    A chunk starts at the last whitespace before a word, or at punctuation after a letter, where
    word-level and byte-level pre-tokenizers split anyway. Text is never split before a byte that
    could start more whitespace, or that could start or occur in one of the ``reserved_tokens``.
    ``encode_chunks`` maps an array of strings to their token ids.
    """

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], pa.Array],
        reserved_tokens: Collection[str],
    ):
        self._encode_chunks = encode_chunks
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            _UNICODE_SPACE_LEAD_BYTES + [token.encode()[0] for token in reserved_tokens]
        ] = False
        self._ends_word = np.zeros(256, bool)
        self._ends_word[
            list(map(ord, set(punctuation).difference(*reserved_tokens)))
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        data, text_offsets = to_byte_buffer(texts)
        is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_ascii_whitespace(data[:-1]) & self._starts_word.take(
            data[1:]
        )
        is_boundary[1:-1] |= is_letter & self._ends_word.take(data[1:])
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_byte_buffer(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return from_byte_buffer(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        slots = (hash_values(chunks) % np.uint64(len(self._rows))).astype(np.intp)
        cached_rows = self._rows[slots]
        miss_indices = np.flatnonzero(
            pc.not_equal(self._chunks.take(cached_rows), chunks).to_numpy(False)
        )
        new_chunks = chunks.take(miss_indices)
        new_ids = self._encode_chunks(new_chunks.view(pa.string()))
        take_indices = np.arange(len(chunks))
        take_indices[miss_indices] = len(chunks) + np.arange(len(miss_indices))
        ids = pa.concat_arrays([self._ids.take(cached_rows), new_ids]).take(
            take_indices
        )
        if self._chunks.has_room(new_chunks) and self._ids.has_room(new_ids):
            self._rows[slots[miss_indices]] = self._chunks.append(new_chunks)
            self._ids.append(new_ids)
        else:
            self._forget()
        return ids

    def _forget(self) -> None:
        self._chunks, self._ids = _BinaryBuffer(12 * _MAX_CACHED_CHUNKS), _BinaryBuffer(
            20 * _MAX_CACHED_CHUNKS
        )
        self._rows = np.zeros(4 * _MAX_CACHED_CHUNKS, np.int32)


class _BinaryBuffer:
    """An append-only, contiguous buffer of binary values. Row 0 is the empty value."""

    def __init__(self, size: int):
        self._data = np.empty(size, np.uint8)
        self._offsets = np.zeros(_MAX_CACHED_CHUNKS, np.int32)
        self._count = 1

    def take(self, rows: np.ndarray) -> pa.Array:
        return from_byte_buffer(self._data, self._offsets[: self._count + 1]).take(rows)

    def has_room(self, values: pa.Array) -> bool:
        required_bytes = int(self._offsets[self._count]) + values.nbytes
        return required_bytes <= len(self._data) and self._count + len(values) < len(
            self._offsets
        )

    def append(self, values: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffer(values)
        start = self._offsets[self._count]
        rows = self._count + np.arange(len(values))
        self._data[start : start + len(data)], self._offsets[rows + 1] = (
            data,
            start + offsets[1:],
        )
        self._count += len(values)
        return rows


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents with the tokenizers library and appends ``end_id`` to each.

    ``definition`` is the tokenizer's JSON; its truncation, padding and templates are ignored.
    ``by_words`` enables the chunk cache, which is many times faster. It produces the same ids if
    the tokenizer adds no prefix space and never merges a word with trailing whitespace or
    punctuation.
    """

    definition: str = field(repr=False)
    end_id: int
    by_words: bool = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, including the end id."""
        encode_uncached, cache, _ = _load_tokenizer(self.definition)
        ids = cache.encode(texts) if self.by_words else encode_uncached(texts)
        return pc.binary_join_element_wise(ids, id_bytes([self.end_id]), b"")

    @property
    def narrow_id(self) -> np.dtype:
        """The smallest dtype that fits every token id, used for shuffles and storage."""
        _, _, max_id = _load_tokenizer(self.definition)
        return np.dtype("<u2") if max(max_id, self.end_id) < 1 << 16 else TOKEN_ID_DTYPE


def convert_ids(
    ids: pa.Array, source_dtype: np.dtype, target_dtype: np.dtype
) -> pa.Array:
    """Convert packed token ids from ``source_dtype`` to ``target_dtype``."""
    data, offsets = to_byte_buffer(ids)
    converted = data.view(source_dtype).astype(target_dtype).view(np.uint8)
    return from_byte_buffer(
        converted, offsets // source_dtype.itemsize * target_dtype.itemsize
    )


@lru_cache(maxsize=1)
def _load_tokenizer(
    definition: str,
) -> tuple[Callable[[pa.Array], pa.Array], ChunkCache, int]:
    # Spark allocates one core per task, but the library would start a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        encodings = (
            encoding
            for batch in batched(texts.to_numpy(zero_copy_only=False), 256)
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )
        return pa.array([id_bytes(encoding.ids) for encoding in encodings], pa.binary())

    reserved_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        encode,
        ChunkCache(encode, reserved_tokens),
        max(tokenizer.get_vocab().values()),
    )
