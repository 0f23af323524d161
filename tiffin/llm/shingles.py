"""Weighted word shingles, ProbMinHash signatures and probability Jaccard similarity.

For weights ``x`` and ``y`` the similarity is the sum, over shared shingles ``i``, of
``1 / sum_j max(x[j] / x[i], y[j] / y[i])`` (Moulton and Jiang, 2018). When no shingle repeats, it
reduces to the standard Jaccard similarity of the two sets.
"""

import numpy as np
import pyarrow as pa

from tiffin.llm.tasks import SLICE_ROWS, lengths_to_offsets, slices, expand_run_lengths
from tiffin.llm.words import GOLDEN_RATIO_64, TokenizedTexts, mix64

# Pack the text index and shingle hash into one integer so a single sort can count shingles.
_TEXT_INDEX_BITS = np.uint64((SLICE_ROWS - 1).bit_length())
_HASH_BITS = np.uint64(64) - _TEXT_INDEX_BITS
_TEXTS_PER_BATCH = 64
_FLOAT_TOLERANCE = 1e-9


class Shingles:
    """The distinct lowercased ``size``-word shingles of each text, weighted by frequency.

    A text with fewer than ``size`` words has one shingle, and a text with no words has none. The
    ``hashes`` and ``weights`` of text ``t`` are at ``offsets[t]:offsets[t + 1]``, sorted by hash.
    """

    def __init__(self, texts: pa.Array, size: int):
        batch_results = [
            _count(batch["text"], size)
            for batch in slices(pa.record_batch({"text": texts}))
        ]
        self.counts, self.hashes, self.weights = map(
            np.concatenate, zip(*batch_results, strict=True)
        )
        self.offsets = lengths_to_offsets(self.counts)

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return one signature per text. The per-slot collision probability is the similarity."""
        signature_batches = []
        for start in range(0, len(self.counts), _TEXTS_PER_BATCH):
            counts = self.counts[start : start + _TEXTS_PER_BATCH]
            batch_slice = slice(self.offsets[start], self.offsets[start + len(counts)])
            signature_batches.append(
                _prob_minhash(
                    counts,
                    self.hashes[batch_slice],
                    self.weights[batch_slice],
                    num_slots,
                )
            )
        return np.concatenate(signature_batches)

    def similarity(self, text_index: int, other_index: int) -> float:
        """Return the exact similarity of two texts. Both must contain at least one word."""
        (hashes, weights), (other_hashes, other_weights) = self._of(
            text_index
        ), self._of(other_index)
        x = _lookup_weights(hashes, weights, other_hashes)
        x, y = x[x > 0], other_weights[x > 0]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # Sorted by x / y, the max is the y term for shingles before i and the x term for the rest.
        x_sums = weights.sum() - (np.cumsum(x) - x)
        y_sums = other_weights.sum() - y.sum() + (np.cumsum(y) - y)
        return float((1 / (x_sums / x + y_sums / y)).sum())

    def is_similar(self, text_index: int, other_index: int, threshold: float) -> bool:
        """Return whether the similarity of two texts is at least ``threshold``."""
        return self.similarity(text_index, other_index) >= threshold - _FLOAT_TOLERANCE

    def possibly_similar(
        self, text_index: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the ``candidates`` whose similarity upper bound is at least ``threshold``.

        The bound uses the same text's terms for all shared shingles instead of the element-wise
        max. It is exact for unweighted sets.
        """
        hashes, weights = self._of(text_index)
        candidate_indices, positions = expand_run_lengths(self.counts[candidates])
        shingle_indices = self.offsets[candidates][candidate_indices] + positions
        x = _lookup_weights(hashes, weights, self.hashes[shingle_indices])
        y = self.weights[shingle_indices]
        x_total = weights.sum()
        y_total = np.bincount(candidate_indices, y)
        candidate_indices, x, y = candidate_indices[x > 0], x[x > 0], y[x > 0]
        x_only = x_total - np.bincount(candidate_indices, x, len(candidates))
        y_only = y_total - np.bincount(candidate_indices, y, len(candidates))
        min_denominators = np.maximum(
            x_total / x + y_only[candidate_indices] / y,
            x_only[candidate_indices] / x + y_total[candidate_indices] / y,
        )
        return candidates[
            np.bincount(candidate_indices, 1 / min_denominators, len(candidates))
            >= threshold - 2 * _FLOAT_TOLERANCE
        ]

    def _of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.offsets[text_index], self.offsets[text_index + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def _lookup_weights(
    hashes: np.ndarray, weights: np.ndarray, query_hashes: np.ndarray
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(hashes, query_hashes), len(hashes) - 1)
    return weights[indices] * (hashes[indices] == query_hashes)


def _count(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts)
    lengths = np.minimum(words.counts, size)
    text_indices, positions = expand_run_lengths(
        np.where(words.counts > 0, words.counts - lengths + 1, 0)
    )
    starts = words.firsts[text_indices] + positions
    hashes = words.run_hasher(fold_case=True)(starts, starts + lengths[text_indices])
    keys = text_indices.astype(np.uint64) << _HASH_BITS | hashes >> _TEXT_INDEX_BITS
    keys, weights = np.unique(keys, return_counts=True)
    counts = np.bincount((keys >> _HASH_BITS).astype(np.int64), minlength=len(texts))
    return counts, keys << _TEXT_INDEX_BITS, weights.astype(np.float64)


def _prob_minhash(
    counts: np.ndarray, hashes: np.ndarray, weights: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute ProbMinHash signatures (Ertl, 2020) with interleaved arrivals.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival
    is assigned to a random slot, and each slot keeps the shingle with the earliest arrival. A
    shingle stops drawing once its arrival time reaches the largest per-slot minimum of its text,
    usually after one or two draws.
    """
    text_indices = np.repeat(np.arange(len(counts)), counts)
    min_times = np.full(len(counts) * num_slots, np.inf)
    signatures = np.zeros(len(counts) * num_slots, np.uint64)
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_indices = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
        )
        random_bits = mix64(hashes + draw_indices[:, None] * GOLDEN_RATIO_64).view(
            np.uint32
        )
        interarrival_times = -np.log((random_bits[:, ::2] + 0.5) / 2**32)
        arrival_times = last_times + np.cumsum(interarrival_times, axis=0) / weights
        slot_indices = text_indices * num_slots + (
            random_bits[:, 1::2].astype(np.int64) * num_slots >> 32
        )
        np.minimum.at(min_times, slot_indices.ravel(), arrival_times.ravel())
        min_indices = np.flatnonzero(arrival_times == min_times[slot_indices])
        signatures[slot_indices.ravel()[min_indices]] = hashes[
            min_indices % len(hashes)
        ]
        active = np.flatnonzero(
            arrival_times[-1]
            < min_times.reshape(-1, num_slots).max(axis=1)[text_indices]
        )
        text_indices = text_indices[active]
        hashes = hashes[active]
        weights = weights[active]
        last_times = arrival_times[-1, active]
        num_draws = num_draws + len(draw_indices)
    return signatures.reshape(-1, num_slots)
