"""Exact substring deduplication over bytes using a suffix array (Lee et al., 2022).

A substring is duplicated if and only if an adjacent suffix in the suffix array also starts with it.
`repeats` partitions the suffixes so that such neighbours land in the same bucket, and
`deep_shallow` builds the suffix array for each bucket.
"""

import numpy as np
from pyspark.sql import DataFrame

from ebbwatch.llm.arrays import owners_of, concat_ranges, is_run_start
from ebbwatch.llm.deep_shallow import is_tied, rank_suffixes
from ebbwatch.llm.repeats import SkewConfig, Block, RepeatSearch
from ebbwatch.llm.symbols import Bytes, CharacterBytes


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    balance: SkewConfig = SkewConfig(),
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal half-open byte ranges) and `kept_bytes`.
    Matches are computed on the original input and never cross document boundaries. All occurrences
    are removed, including overlapping ones and those within a single document. With
    `whole_characters`, spans are expanded to character boundaries so the output is valid UTF-8.

    Null or empty text has zero input and output bytes. Text shorter than `length` is unchanged, and
    long text is searched in full. IDs may be null or duplicated: each row is a separate document,
    so duplicate rows match each other and the text is removed from all of them. Empty input returns
    an empty result. Other columns are preserved unless they collide with an output column.
    """
    symbol_cls = CharacterBytes if whole_characters else Bytes
    return RepeatSearch(symbol_cls, length, tied_suffixes, balance).remove(
        docs, "n_bytes", "kept_bytes"
    )


def tied_suffixes(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return byte spans covering exactly the `length`-byte substrings duplicated in the block."""
    bounds = block.symbols.bounds
    counts = np.diff(bounds) - length + 1
    starts = concat_ranges(bounds[:-1], counts)
    # Equal substrings have the same anchor at the same offset, which defines the initial buckets.
    anchor_offsets = np.repeat(bounds[:-1] + block.lead, counts) - starts
    buckets = (
        np.repeat(np.cumsum(is_run_start(block.anchor)) - 1, counts) * length
        + anchor_offsets
    )
    tied_idx = np.flatnonzero(
        is_tied(rank_suffixes(block.symbols.data, starts, buckets, length))
    )
    is_span_start = is_run_start(tied_idx - np.arange(len(tied_idx))) | is_run_start(
        owners_of(counts)[tied_idx]
    )
    return (
        starts[tied_idx[is_span_start]],
        starts[tied_idx[np.roll(is_span_start, -1)]] + length,
    )
