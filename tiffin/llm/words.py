"""Vectorized whitespace tokenization and rolling hashes of word spans."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tiffin.llm.tasks import to_byte_buffer, from_byte_buffer, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are ASCII whitespace."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    byte_strings = values.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, stored as flat arrays of words in text order.

    Word ``i`` is ``vocabulary[codes[i]]``, belongs to text ``owners[i]`` and spans the bytes
    ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_starts = to_byte_buffer(texts)
        is_word_byte = ~is_ascii_whitespace(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        words = from_byte_buffer(
            self.data[is_word_byte], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.codes = words.indices.to_numpy().astype(np.int64)
        self.vocabulary = words.dictionary.view(pa.string())

    def run_hasher(
        self, fold_case: bool = False
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function mapping word spans ``[start, end)`` to position-independent hashes."""
        hashes = hash_values(
            pc.utf8_lower(self.vocabulary) if fold_case else self.vocabulary
        )
        powers = np.cumprod(np.full(len(self.codes), GOLDEN_RATIO_64))
        inverse_powers = np.cumprod(
            np.full(len(self.codes), np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64)))
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes[self.codes] * powers)]
        )
        return lambda start, end: mix64(
            (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]
        )
