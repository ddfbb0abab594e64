"""Apply byte-pair merges with a segment tree over the ranks of adjacent pairs.

Leaf `i` stores the rank of the pair starting at symbol `i`, with `i` packed into the low bits. Each
internal node stores the minimum of its children, so the root identifies the leftmost lowest-rank
pair. Each merge updates three leaves in O(log n) time. Merging stops when no pair matches a rule.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

# Marks a position that was removed by a merge or lies past the end of a piece.
TOMBSTONE = -1

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_LEAF_BATCH_SIZE = 2**16
# Below this many trees, a vectorised step costs more than processing each tree individually.
_MIN_VECTORISED_BATCH = 16


class MergeRules:
    """BPE merge rules `(left, right, merged)` over token ids, ordered by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        # Duplicate pairs take the rank of their last occurrence.
        self._rank_of = {
            _encode_pair(left, right): rank
            for rank, (left, right, _) in enumerate(rules)
        }
        self._no_rank = len(rules)
        self._pairs = pd.Index(np.array(list(self._rank_of), np.int64))
        self._ranks = np.array([*self._rank_of.values(), self._no_rank])
        self._merged = np.array([merged for _, _, merged in rules], np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules to a batch of pieces and return the resulting tokens and offsets."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        heights = np.frexp(np.maximum(lengths - 1, 0))[1]
        for height in np.unique(heights[heights > 0]).tolist():
            pieces = np.flatnonzero(heights == height)
            batch_size = max(_LEAF_BATCH_SIZE >> height, 1)
            for batch in np.split(pieces, range(batch_size, len(pieces), batch_size)):
                if len(batch) >= _MIN_VECTORISED_BATCH:
                    positions = concat_ranges(offsets[batch], lengths[batch])
                    symbols[positions] = self._merge_in_step(
                        symbols[positions], lengths[batch], height
                    )
                    continue
                for start, end in zip(offsets[batch], offsets[batch + 1]):
                    symbols[start:end] = self._merge_one(
                        symbols[start:end].tolist(), height
                    )
        is_live = symbols != TOMBSTONE
        return symbols[is_live], lengths_to_offsets(is_live)[offsets]

    def _merge_one(self, symbols: list[int], height: int) -> list[int]:
        length, n_leaves = len(symbols), 2**height
        get_rank = self._rank_of.get
        no_rank = self._no_rank
        # One sentinel covers both ends: after the last symbol and, as index -1, before the first.
        symbols.append(TOMBSTONE)
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))

        def encode_leaf(pos: int) -> int:
            rank = get_rank(_encode_pair(symbols[pos], symbols[next_pos[pos]]), no_rank)
            return rank << _POSITION_BITS | pos

        tree = [no_rank << _POSITION_BITS] * (2 * n_leaves)
        tree[n_leaves : n_leaves + length] = map(encode_leaf, range(length))
        for node in range(n_leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while (rank := tree[1] >> _POSITION_BITS) < no_rank:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged.item(rank), TOMBSTONE
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (right, left, max(prev_pos[left], 0)):
                node, min_value = n_leaves + pos, encode_leaf(pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols[:length]

    def _merge_in_step(
        self, flat_symbols: np.ndarray, lengths: np.ndarray, height: int
    ) -> np.ndarray:
        """Vectorised `_merge_one` for trees of equal height, applying one merge per piece per step."""
        n_pieces, n_leaves = len(lengths), 2**height
        # A piece and its tree have the same stride, so all arrays share one base index.
        bases = np.arange(n_pieces) * 2 * n_leaves
        positions = concat_ranges(bases, lengths)
        symbols = np.full(n_pieces * 2 * n_leaves, TOMBSTONE)
        symbols[positions] = flat_symbols
        next_pos = np.arange(len(symbols)) + 1
        prev_pos = np.arange(len(symbols)) - 1

        def encode_leaf(base: np.ndarray, pos: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(
                _encode_pair(symbols[pos], symbols[next_pos[pos]])
            )
            return self._ranks[pair_indices] << _POSITION_BITS | pos - base

        trees = np.full((n_pieces, 2 * n_leaves), self._no_rank << _POSITION_BITS)
        tree = trees.ravel()
        tree[positions + n_leaves] = encode_leaf(np.repeat(bases, lengths), positions)
        for level_start in 2 ** np.arange(height)[::-1]:
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(bases := bases[tree[bases + 1] >> _POSITION_BITS < self._no_rank]):
            roots = tree[bases + 1]
            left = bases + (roots & _POSITION_MASK)
            right = next_pos[left]
            symbols[left], symbols[right] = (
                self._merged[roots >> _POSITION_BITS],
                TOMBSTONE,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left

            base = np.tile(bases, 3)
            pos = np.concatenate([right, left, np.maximum(prev_pos[left], bases)])
            node = pos - base + n_leaves
            tree[base + node] = encode_leaf(base, pos)
            for _ in range(height):
                min_value = np.minimum(tree[base + node], tree[base + (node ^ 1)])
                node >>= 1
                tree[base + node] = min_value
        return symbols[positions]


def _encode_pair(left, right):
    """Pack two symbols into one key. If either is a tombstone, the key is negative and matches no rule."""
    return left << 32 | right
