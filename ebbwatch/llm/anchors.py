"""Split texts into passages so that identical windows always get the same anchor.

A window is a fixed-length sequence of symbols. Its anchor is its minimizer (Roberts et al., 2004):
the smallest n-gram in a pseudo-random order, where n is a quarter of the window length. The anchor
depends only on the window's content. Consecutive windows usually share one and form a passage.

More frequent n-grams sort later (Chikhi et al., 2014). This avoids skew: text around a frequent
line is anchored on its distinctive content instead of all being grouped under that line.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ebbwatch.llm.arrays import is_run_start, sliding_hashes, sliding_minima
from ebbwatch.llm.batches import count_prior_duplicates
from ebbwatch.llm.symbols import Bytes

# Windows are scanned in tiles that fit in the CPU cache.
_TILE_SIZE = 1 << 15
_POSITION_BITS = 20
MAX_WINDOW_LENGTH = (1 << _POSITION_BITS) - _TILE_SIZE
_COMMON_GRAM_SLOTS = 1 << 21
_COUNTER_SLOTS = 1 << 21


class Passages(NamedTuple):
    """Symbol spans, each with the hash and position of the anchor shared by its windows."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray


def gram_length(window: int) -> int:
    return max(1, window // 4)


@dataclass(frozen=True)
class AnchorSelector:
    """Select anchors given a window length and the hashes and counts of frequent n-grams."""

    window: int
    common_grams: np.ndarray
    counts: np.ndarray

    @cached_property
    def _commonness(self) -> np.ndarray:
        """Lookup table of 4-bit log2 n-gram counts, indexed by the low bits of the n-gram hash."""
        levels = np.zeros(_COMMON_GRAM_SLOTS, np.uint8)
        log_counts = np.minimum(np.log2(self.counts), 15).astype(np.uint8)
        np.maximum.at(levels, self.common_grams & (_COMMON_GRAM_SLOTS - 1), log_counts)
        return levels

    def passages(self, symbols: Bytes) -> Iterator[Passages]:
        """Yield bounded batches of passages that cover each window of the texts exactly once."""
        offsets = range(0, len(symbols) - self.window + 1, _TILE_SIZE)
        tiles, count = [], 0
        for offset in offsets:
            tiles.append(self._tile(symbols, offset))
            count += len(tiles[-1].start)
            if count >= _TILE_SIZE or offset == offsets[-1]:
                yield Passages(*map(np.concatenate, zip(*tiles, strict=True)))
                tiles, count = [], 0

    def _tile(self, symbols: Bytes, offset: int) -> Passages:
        window = self.window
        gram_size = gram_length(self.window)
        bounds = symbols.bounds
        hashes = sliding_hashes(
            symbols.values(offset, offset + _TILE_SIZE + window - 1), gram_size
        )
        level = self._commonness[
            (hashes & (_COMMON_GRAM_SLOTS - 1)).view(np.int64)
        ].astype(np.uint64)
        positions = np.arange(len(hashes), dtype=np.uint64)
        keys = (
            level << 60 | hashes >> (_POSITION_BITS + 4) << _POSITION_BITS | positions
        )
        min_pos = sliding_minima(keys, window - gram_size + 1).view(np.int64) & (
            (1 << _POSITION_BITS) - 1
        )

        # Windows that cross a text boundary form separate runs, which are dropped.
        is_start = is_run_start(min_pos)
        splits = np.concatenate([bounds, bounds - window + 1]) - offset
        is_start[splits[(splits >= 0) & (splits < len(is_start))]] = True
        first = np.flatnonzero(is_start)
        start = offset + first
        end = offset + np.append(first[1:], len(is_start)) + window - 1
        in_bounds = end <= bounds[np.searchsorted(bounds, start, "right")]
        pos = min_pos[first[in_bounds]]
        return Passages(
            start[in_bounds], end[in_bounds], hashes[pos].view(np.int64), offset + pos
        )


class AnchorCounter:
    """A fixed-size hash table of per-task anchor counts that saturate at two.

    A slot collision evicts the previous anchor, so it may undercount but never overcounts.
    """

    def __init__(self, slots: int = _COUNTER_SLOTS) -> None:
        self._anchors = np.zeros(slots, np.int64)
        self._counts = np.zeros(slots, np.uint8)

    def met_twice_before(self, anchors: np.ndarray) -> np.ndarray:
        """Update the counts and flag anchors with at least two known prior occurrences."""
        slots = anchors % len(self._anchors)
        stored_counts = np.where(
            self._anchors[slots] == anchors, self._counts[slots], 0
        )
        prior_counts = stored_counts + count_prior_duplicates(pa.array(anchors))
        last_in_slot = len(slots) - 1 - np.unique(slots[::-1], return_index=True)[1]
        self._anchors[slots[last_in_slot]] = anchors[last_in_slot]
        self._counts[slots[last_in_slot]] = np.minimum(
            prior_counts[last_in_slot] + 1, 2
        )
        return prior_counts >= 2


def is_excess_duplicate(symbols: Bytes, passages: Passages) -> np.ndarray:
    """Flag each passage that is the third or later byte-identical copy in `passages`."""
    _, group_ids, group_sizes = np.unique(
        passages.anchor, return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(group_sizes[group_ids] > 2)
    contents = symbols.excerpts(passages.start[candidates], passages.end[candidates])
    is_excess = np.zeros(len(group_ids), dtype=bool)
    is_excess[candidates] = count_prior_duplicates(contents) >= 2
    return is_excess
