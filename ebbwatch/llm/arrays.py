"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np

# The multipliers of the SplitMix64 finalizer, and 2^64 divided by the golden ratio.
_MIX64_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners_of(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Flag the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of consecutive equal values."""
    index = np.arange(len(values))
    return index - np.maximum.accumulate(np.where(is_run_start(values), index, 0))


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding their last item, is under `limit`."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def merge_spans(
    sequence_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each sequence's half-open spans and merge those that overlap or are adjacent."""
    if not len(sequence_ids):
        return sequence_ids, starts, ends
    base = sequence_ids.astype(np.int64) << 32
    order = np.argsort(base + starts)
    low = (base + starts)[order]
    high = np.maximum.accumulate((base + ends)[order])
    is_last = np.append(low[1:] > high[:-1], True)
    low = low[np.roll(is_last, 1)]
    high = high[is_last]
    return low >> 32, low & 0xFFFFFFFF, high & 0xFFFFFFFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX64_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX64_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` 64-bit values, in log2(width) passes."""
    for covered, step in _doubling_steps(width):
        values = (
            values[:-step] * np.uint64(pow(GOLDEN_RATIO_64, covered, 1 << 64))
            + values[step:]
        )
    return mix64(values)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of `width` values, in log2(width) passes."""
    for _, step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a strided view with a uint64 at each byte offset of a zero-padded copy of `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def _doubling_steps(width: int) -> Iterator[tuple[int, int]]:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield covered, step
        covered += step
