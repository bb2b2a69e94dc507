"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

Text is factored greedily against an indexed reference block: each factor is the longest word
sequence that also occurs elsewhere in the block. A factor at least one window long is a duplicate
span. A greedy parse can split a duplicate window, so windows crossing factor boundaries are
checked too.

Each passage must be parsed against every block that could contain one of its windows; `repeats`
partitions the corpus so that there is only one such block.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ebbwatch.llm.arrays import concat_ranges, is_run_start
from ebbwatch.llm.repeats import SkewConfig, Block, RepeatSearch
from ebbwatch.llm.symbols import Words


def remove_repeated_words(
    docs: DataFrame, window: int = 35, balance: SkewConfig = SkewConfig()
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    Adds `n_words`, `n_removed`, `removed_spans` (maximal half-open ranges of word indices) and
    `kept_text`, which preserves the whitespace around each removed span. Words are compared
    exactly, ignoring the whitespace between them. Duplicates are detected on the original input
    and all occurrences are removed, including those within a single document.

    Null or empty texts have zero words and an empty `kept_text`. Texts shorter than a window are
    unchanged, and long texts are not truncated. Ids may be null or duplicated: each row is its own
    document, so duplicate rows match each other. Empty input yields empty output. Other columns
    pass through unless they share a name with an output column.
    """
    search = RepeatSearch(Words, window, duplicate_spans, balance)
    deduped = search.remove(docs, "n_words", "kept_text")
    return deduped.withColumn("kept_text", col("kept_text").cast("string"))


class ReferenceBlock:
    """A suffix array over texts of symbol ids, built by prefix doubling.

    Each text is followed by a unique separator, so no match crosses texts. Positions include
    the separators: text i occupies the half-open range from `starts[i]` to `ends[i]`.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        text_idx = np.arange(len(offsets) - 1)
        self.starts = offsets[:-1] + text_idx
        self.ends = offsets[1:] + text_idx
        ranks = np.insert(ids.astype(np.int64), offsets[1:], len(ids) + text_idx)
        size = len(ranks)

        # Level k ranks the 2^k-symbol substring at each position; equal substrings share a rank.
        self._levels = []
        while not self._levels or 1 << len(self._levels) <= np.diff(offsets).max():
            rank_pairs = ranks * size + np.roll(ranks, -(1 << len(self._levels)))
            self._levels.append(ranks)
            self._suffixes = np.argsort(rank_pairs)
            ranks = np.empty(size, np.int64)
            ranks[self._suffixes] = (
                np.cumsum(is_run_start(rank_pairs[self._suffixes])) - 1
            )
        self._places = np.empty(size, np.int64)
        self._places[self._suffixes] = np.arange(size)

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest substring at each position that occurs elsewhere."""
        ranks = self._places[positions]
        pred, succ = (
            self._suffixes.take(ranks + step, mode="wrap") for step in (-1, 1)
        )
        return np.maximum(
            self._common_length(positions, pred), self._common_length(positions, succ)
        )

    def factor(self) -> tuple[np.ndarray, np.ndarray]:
        """Parse all texts greedily; return sorted factor starts and lengths (0 for literals)."""
        lengths = np.full(len(self._places), -1)
        positions, ends = self.starts, self.ends
        while (is_active := positions < ends).any():
            positions = positions[is_active]
            ends = ends[is_active]
            lengths[positions] = self.longest_match(positions)
            positions = positions + np.maximum(lengths[positions], 1)
        starts = np.flatnonzero(lengths >= 0)
        return starts, lengths[starts]

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            length += (ranks[left + length] == ranks[right + length]) << level
        return length


def duplicate_spans(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word spans covering exactly the windows that occur more than once in the block."""
    reference = ReferenceBlock(block.symbols.ids(), block.symbols.bounds)
    starts, lengths = reference.factor()
    ends = starts + lengths

    # Any suffix of a duplicate window is also a duplicate, so the factor after a boundary reaches
    # the window's end. Only windows that start in one factor and end in the next need a lookup.
    first = np.maximum(starts[:-1], starts[1:] - window) + 1
    last = np.minimum(ends[:-1] - 1, ends[1:] - window)
    crossing = concat_ranges(
        first, np.where(ends[:-1] == starts[1:], np.maximum(last - first + 1, 0), 0)
    )
    crossing = crossing[reference.longest_match(crossing) >= window]

    is_long = lengths >= window
    starts = np.append(starts[is_long], crossing)
    ends = np.append(ends[is_long], crossing + window)
    separators_before = np.searchsorted(reference.ends, starts)
    return starts - separators_before, ends - separators_before
