"""Vectorized BPE merging using contiguous rank arrays.

Each word is stored as a row of parts and a row of adjacent-pair ranks. Each step merges the pair
with the lowest rank and recomputes the two neighboring ranks. Words with the same number of parts
are batched into one matrix; after a merge, they join the batch of words with one part fewer.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

SHORT_WORD = 64
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules as ``(left, right, merged)`` token ids, highest priority first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = merged.astype(np.int32)
        self._rank_of = dict(zip(pairs.tolist(), range(len(pairs)), strict=True))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    def _merge_at(self, parts: np.ndarray, ranks: np.ndarray, pos: np.ndarray) -> tuple:
        """Merge each word's pair at ``pos``. ``ranks[:, i]`` is the rank of parts i and i + 1."""
        words = np.arange(len(parts))
        width = parts.shape[1] - 1
        merged = self._merged[ranks[words, pos]]
        is_prefix = np.arange(width) < pos[:, None]
        parts = np.where(is_prefix, parts[:, :-1], parts[:, 1:])
        ranks = np.where(is_prefix, ranks[:, :-1], ranks[:, 1:])
        parts[words, pos] = merged
        for left in (pos - 1, pos):
            in_bounds = (left >= 0) & (left < width - 1)
            rows, columns = words[in_bounds], left[in_bounds]
            ranks[rows, columns] = self._rank(
                parts[rows, columns], parts[rows, columns + 1]
            )
        return parts, ranks

    def _merge_long(self, parts: list[int]) -> list[int]:
        """Apply the merges to a long word using a heap, as repeated scans would be quadratic."""
        get_rank, end = self._rank_of.get, len(parts)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        candidates = (
            (get_rank(a << 32 | b), pos) for pos, (a, b) in enumerate(pairwise(parts))
        )
        heap = sorted(rank << 32 | pos for rank, pos in candidates if rank is not None)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            right = next_pos[pos]
            if right == end or get_rank(parts[pos] << 32 | parts[right]) != rank:
                continue
            parts[pos], parts[right] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    rank = get_rank(parts[left] << 32 | parts[next_pos[left]])
                    if rank is not None:
                        heapq.heappush(heap, rank << 32 | left)
        return [part for part in parts if part >= 0]

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words in a flat symbol array; return flat token ids and per-word counts."""
        starts = np.cumsum(lengths) - lengths
        tokens = np.full(len(symbols), -1, np.int32)
        counts = np.zeros(len(lengths), np.int64)

        for word in np.flatnonzero(lengths > SHORT_WORD):
            merged = self._merge_long(
                symbols[starts[word] : starts[word] + lengths[word]].tolist()
            )
            tokens[starts[word] : starts[word] + len(merged)], counts[word] = (
                merged,
                len(merged),
            )

        max_width = min(SHORT_WORD, lengths.max(initial=0))
        words = np.empty(0, np.int64)
        parts = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_parts = symbols[starts[new_words, None] + np.arange(width)]
            new_ranks = np.full(new_parts.shape, _NO_MERGE, np.int32)
            new_ranks[:, :-1] = self._rank(new_parts[:, :-1], new_parts[:, 1:])
            words = np.concatenate([words, new_words])
            parts = np.vstack([parts, new_parts])
            ranks = np.vstack([ranks, new_ranks])

            pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(words)), pos] == _NO_MERGE
            tokens[starts[words[done], None] + np.arange(width)] = parts[done]
            counts[words[done]] = width
            words = words[~done]
            parts, ranks = self._merge_at(parts[~done], ranks[~done], pos[~done])
        return tokens[tokens >= 0], counts
