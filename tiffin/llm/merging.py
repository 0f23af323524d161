"""Apply BPE merges using a segment tree over the ranks of adjacent symbol pairs.

Each piece has its own tree. Leaf ``i`` represents the pair starting at symbol ``i`` and stores
``rank * size + i``. Internal nodes store the minimum of their children, so the root identifies the
leftmost pair with the lowest rank. A merge updates three leaves, so a piece of n symbols takes
O(n log n) time.
"""

from collections.abc import Sequence

import numpy as np

from tiffin.llm.tasks import lengths_to_offsets, expand_run_lengths

_DELETED = -1
_NO_MERGE = 1 << 62
# With fewer same-size pieces than this, NumPy overhead outweighs the gain from vectorizing.
_VECTORIZE_THRESHOLD = 12


class MergeTable:
    """A vocabulary's BPE merges in rank order, each as (left id, right id, merged id)."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged_id for _, _, merged_id in merges], np.int64)
        sorted_pairs = np.array([*sorted(self._ranks.items()), (_NO_MERGE, 0)])
        self._pairs, self._pair_ranks = sorted_pairs.T.copy()

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within consecutive pieces of the given ``lengths`` until none are possible.

        Returns the remaining symbols and their start positions in the input.
        """
        merged = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        padded_sizes = 1 << np.ceil(np.log2(lengths.clip(min=1))).astype(np.int64)
        for size in np.unique(padded_sizes[padded_sizes > 1]).tolist():
            piece_indices = np.flatnonzero(padded_sizes == size)
            rows, cols = expand_run_lengths(lengths[piece_indices])
            batch = np.full((len(piece_indices), size + 1), _DELETED)
            batch[rows, cols] = merged[offsets[piece_indices][rows] + cols]
            if len(piece_indices) >= _VECTORIZE_THRESHOLD:
                self._merge_rows(batch, size)
            else:
                batch = np.array(
                    [self._merge_one(piece, size) for piece in batch.tolist()]
                )
            merged[offsets[piece_indices][rows] + cols] = batch[rows, cols]
        positions = np.flatnonzero(merged != _DELETED)
        return merged[positions], positions

    def _merge_one(self, symbols: list[int], size: int) -> list[int]:
        next_pos = list(range(1, size + 2))
        prev_pos = [0, *range(size)]

        def compute_leaf(position: int) -> int:
            rank = self._ranks.get(
                symbols[position] << 32 | symbols[next_pos[position]]
            )
            return _NO_MERGE if rank is None else rank * size + position

        tree = [_NO_MERGE] * size + [compute_leaf(position) for position in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != _NO_MERGE:
            rank, left = divmod(tree[1], size)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _DELETED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for position in (prev_pos[left], left, right):
                node = size + position
                value = compute_leaf(position)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return symbols

    def _merge_rows(self, symbols: np.ndarray, size: int) -> None:
        """Merge a batch of pieces in place, one tree per row. Vectorized form of ``_merge_one``."""
        rows = np.arange(len(symbols))[:, None]
        next_pos = np.tile(np.arange(1, size + 2), (len(rows), 1))
        prev_pos = (next_pos - 2).clip(min=0)
        tree = np.full((len(rows), 2 * size), _NO_MERGE)

        def update_leaves(positions: np.ndarray) -> None:
            pairs = (
                symbols[rows, positions] << 32
                | symbols[rows, next_pos[rows, positions]]
            )
            indices = np.searchsorted(self._pairs, pairs)
            values = self._pair_ranks[indices] * size + positions
            tree[rows, size + positions] = np.where(
                self._pairs[indices] == pairs, values, _NO_MERGE
            )

        def update_internal_nodes(nodes: np.ndarray) -> None:
            tree[rows, nodes] = np.minimum(
                tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1]
            )

        update_leaves(np.arange(size))
        for height in range(1, size.bit_length()):
            update_internal_nodes(np.arange(size >> height, 2 * size >> height))

        while len(rows := rows[tree[rows[:, 0], 1] != _NO_MERGE]):
            ranks, left = np.divmod(tree[rows, 1], size)
            right = next_pos[rows, left]
            symbols[rows, left], symbols[rows, right] = self._merged[ranks], _DELETED
            next_pos[rows, left] = next_pos[rows, right]
            prev_pos[rows, next_pos[rows, left]] = left
            changed = np.hstack([prev_pos[rows, left], left, right])
            update_leaves(changed)
            for height in range(1, size.bit_length()):
                update_internal_nodes(size + changed >> height)
