"""Representations of a batch of texts as one flat sequence of symbols (bytes or words)."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from ebbwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    uint64_view,
    concat_ranges,
    mix64,
)
from ebbwatch.llm.batches import split_bytes, flatten_bytes


class Bytes:
    """Byte-level symbol sequence in which text `i` spans `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_bounds = flatten_bytes(texts)
        self.bounds = self.byte_bounds

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def values(self, start: int, end: int) -> np.ndarray:
        """Return a 64-bit value for each symbol in the span. Equal symbols have equal values."""
        return self.data[start:end].astype(np.uint64)

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty symbol spans to start and end byte offsets into `data`."""
        return starts, ends

    def widen(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each span to the smallest enclosing span that can be safely removed."""
        return starts, ends

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each symbol span. Spans may overlap."""
        data, (starts, ends) = memoryview(self.data), self.byte_spans(starts, ends)
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        return pa.array(
            [data[start:end].tobytes() for start, end in spans], pa.binary()
        )


class CharacterBytes(Bytes):
    """Byte-level symbol sequence that aligns removed spans to UTF-8 character boundaries."""

    def widen(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_continuation = np.append(self.data & 0xC0 == 0x80, False)
        is_continuation[self.bounds] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        return starts, ends


class Words(Bytes):
    """Word-level symbol sequence, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = token_spans(in_word, self.byte_bounds)
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def values(self, start: int, end: int) -> np.ndarray:
        return self._hashes[start:end]

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.ends[ends - 1]

    def ids(self) -> np.ndarray:
        """Return dictionary-encoded word IDs, which are equal if and only if the words are equal."""
        with_separators = split_bytes(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        return with_separators[::2].dictionary_encode().indices.to_numpy()

    @cached_property
    def _hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def token_spans(
    byte_classes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets for runs of the same nonzero byte class, split at `bounds`."""
    is_boundary = np.ones(len(byte_classes) + 1, dtype=bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[bounds] = True
    in_token = byte_classes.astype(bool, copy=False)
    return (
        np.flatnonzero(is_boundary[:-1] & in_token),
        np.flatnonzero(is_boundary[1:] & in_token) + 1,
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span, eight bytes at a time. Spans must be non-empty."""
    chunk_counts = (ends - starts + 7) >> 3
    chunk_idx = concat_ranges(0, chunk_counts)
    offsets = np.repeat(starts, chunk_counts) + (chunk_idx << 3)
    excess_bits = np.maximum(offsets + 8 - np.repeat(ends, chunk_counts), 0) << 3
    values = uint64_view(data, "<")[offsets] << excess_bits.view(np.uint64)
    values = mix64(
        values + (chunk_idx + 1).view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    )
    return np.diff(
        np.append(np.uint64(0), np.cumsum(values))[lengths_to_offsets(chunk_counts)]
    )
