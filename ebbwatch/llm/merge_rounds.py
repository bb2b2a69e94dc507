"""Vectorised byte-pair encoding (BPE) merges over words stored in flat arrays."""

import heapq
from collections.abc import Mapping

import numpy as np

from ebbwatch.llm.arrays import (
    lengths_to_offsets,
    owners_of,
    concat_ranges,
    is_run_start,
)

_NO_MERGE = (1 << 30) - 1
# A word needs up to one round per symbol, so round-based merging is quadratic in word length.
_MAX_LENGTH_FOR_ROUNDS = 128


class MergeTable:
    """BPE merge rules mapping symbol pairs to a rank and merged symbol. Lower ranks apply first."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self._merges = merges
        rows = sorted(
            (left << 32 | right, *merge) for (left, right), merge in merges.items()
        )
        rows.append((np.iinfo(np.int64).max, _NO_MERGE, 0))
        self._pairs, self._ranks, self._results = np.array(rows, np.int64).T.copy()

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word until none match. Return the new symbols and word lengths."""
        word_ids = owners_of(lengths)
        offsets = lengths_to_offsets(lengths)
        is_short = (lengths <= _MAX_LENGTH_FOR_ROUNDS)[word_ids]
        finished = self._merge_in_rounds(
            symbols[is_short].astype(np.int64), word_ids[is_short]
        )
        for word_id in np.flatnonzero(lengths > _MAX_LENGTH_FOR_ROUNDS):
            merged = self._merge_by_heap(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            finished.append(
                (np.array([word_id]), np.array([len(merged)]), np.array(merged))
            )

        new_lengths = np.zeros(len(lengths), np.int64)
        for finished_ids, sizes, _ in finished:
            new_lengths[finished_ids] = sizes
        new_offsets = lengths_to_offsets(new_lengths)
        result = np.empty(new_offsets[-1], np.int32)
        for finished_ids, sizes, merged in finished:
            result[concat_ranges(new_offsets[finished_ids], sizes)] = merged
        return result, new_lengths

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple]:
        """Merge each word's lowest-ranked pair per round, removing words with no merges left.

        Returns one (word ids, lengths, symbols) tuple per round for the words that finished in it.
        """
        finished = []
        entries = self._entries(symbols, word_ids, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(is_run_start(word_ids))
            sizes = np.diff(starts, append=len(symbols))
            # Pack the position into the low bits so rank ties go to the leftmost pair.
            best = np.minimum.reduceat(
                self._ranks[entries] << 32 | np.arange(len(symbols)), starts
            )
            is_done = best >> 32 == _NO_MERGE
            drop_mask = np.repeat(is_done, sizes)
            finished.append(
                (word_ids[starts[is_done]], sizes[is_done], symbols[drop_mask])
            )

            pos = best[~is_done] & 0xFFFFFFFF
            symbols[pos] = self._results[entries[pos]]
            entries[pos] = entries[pos - 1] = -1
            drop_mask[pos + 1] = True
            keep_idx = np.flatnonzero(~drop_mask)
            symbols = symbols[keep_idx]
            word_ids = word_ids[keep_idx]
            entries = entries[keep_idx]
            stale_idx = np.flatnonzero(entries < 0)
            entries[stale_idx] = self._entries(symbols, word_ids, stale_idx)
        return finished

    def _entries(
        self, symbols: np.ndarray, word_ids: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Look up the entry index of the pair at each position, defaulting to the last entry."""
        next_pos = np.minimum(pos + 1, len(symbols) - 1)
        pairs = symbols[pos] << 32 | symbols[next_pos]
        entries = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[entries] == pairs)
            & (word_ids[pos] == word_ids[next_pos])
            & (next_pos > pos)
        )
        return np.where(can_merge, entries, len(self._pairs) - 1)

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long word in O(n log n), in the same order as `_merge_in_rounds`."""
        symbols = [*symbols, -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[int] = []

        def lookup_merge(pos: int) -> tuple[int, int] | None:
            return (
                self._merges.get((symbols[pos], symbols[next_pos[pos]]))
                if pos >= 0
                else None
            )

        def push_candidate(pos: int) -> None:
            if merge := lookup_merge(pos):
                heapq.heappush(heap, merge[0] << 32 | pos)

        for pos in range(len(symbols) - 1):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            merge = lookup_merge(pos)
            if merge and merge[0] == rank:
                symbols[pos], symbols[next_pos[pos]] = merge[1], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol >= 0]
