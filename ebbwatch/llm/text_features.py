"""Hashed binary features for whole documents: tokens, word stems and style.

Features record token presence rather than frequency, so a few abusive words carry the same weight
in a long document as in a short one. Style is measured as ratios, each thermometer-encoded with one
feature per threshold exceeded.
"""

import string

import numpy as np
import pyarrow as pa

from ebbwatch.llm.arrays import lengths_to_offsets, owners_of, is_run_start, mix64
from ebbwatch.llm.batches import flatten_bytes
from ebbwatch.llm.symbols import span_hashes, token_spans

STEM_BYTES = (4, 5)
# Character classes measured as a fraction of each text, and the thresholds applied to each ratio.
STYLE_CHARACTERS = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,",
    "!?",
    "#$%&*+<=>@^_|~",
)
SHARE_THRESHOLDS = (
    0.001,
    0.003,
    0.01,
    0.02,
    0.04,
    0.07,
    0.1,
    0.15,
    0.2,
    0.3,
    0.5,
    0.7,
    0.8,
    0.9,
)


def _byte_lookup_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_STYLE_TABLES = [_byte_lookup_table(characters) for characters in STYLE_CHARACTERS]
# Whitespace separates tokens, and a run of punctuation is a separate token.
_TOKEN_KINDS = (~_byte_lookup_table(string.whitespace)).astype(
    np.uint8
) + _byte_lookup_table(string.punctuation)


def hashed_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct 31-bit feature hashes. Only null or blank texts have none."""
    data, byte_bounds = flatten_bytes(texts)
    starts, ends = token_spans(_TOKEN_KINDS[data], byte_bounds)
    bounds = np.searchsorted(starts, byte_bounds)
    token_counts = np.diff(bounds)
    doc_idx = owners_of(token_counts)
    lowercased = _LOWER_CASE[data]
    hashes = span_hashes(lowercased, starts, ends)
    keys = _pack_feature_keys(doc_idx, hashes)
    key_arrays = [_distinct(keys)]
    for length in STEM_BYTES:
        long_idx = np.flatnonzero(ends - starts > length)
        key_arrays.append(
            _pack_feature_keys(
                doc_idx[long_idx],
                span_hashes(lowercased, starts[long_idx], starts[long_idx] + length),
            )
        )

    text_lengths = np.maximum(np.diff(byte_bounds), 1)
    cumulative_counts = (
        np.searchsorted(np.flatnonzero(t[data]), byte_bounds) for t in _STYLE_TABLES
    )
    distinct_counts = np.bincount(key_arrays[0] >> 31, minlength=len(texts))
    run_counts = np.diff(lengths_to_offsets(is_run_start(keys))[bounds])
    ratios = [np.diff(counts) / text_lengths for counts in cumulative_counts]
    ratios += [
        (token_counts - n) / np.maximum(token_counts, 1)
        for n in (distinct_counts, run_counts)
    ]
    above_threshold = np.column_stack(ratios)[:, :, None] > SHARE_THRESHOLDS
    style_doc_idx, feature_idx = np.nonzero(
        above_threshold.reshape(len(texts), -1) & (token_counts > 0)[:, None]
    )
    key_arrays.append(
        _pack_feature_keys(style_doc_idx, mix64(feature_idx.astype(np.uint64) + 1))
    )

    keys = _distinct(np.concatenate(key_arrays))
    offsets = np.searchsorted(keys >> 31, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, (keys & 0x7FFFFFFF).astype(np.int32))


def _pack_feature_keys(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return texts << 31 | (hashes >> 33).view(np.int64)


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[is_run_start(keys)]
