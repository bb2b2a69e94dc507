"""Utilities for splitting Arrow batches by size and viewing them as flat NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.arrays import slices_by_size, positions_in_runs, is_run_start


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of `data` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(flatten_bytes(texts)[1])


def count_prior_duplicates(values: pa.Array) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    codes = values.dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    counts = np.empty(len(codes), np.int64)
    counts[order] = positions_in_runs(codes[order])
    return counts


def text_chunks(columns: Iterable[pa.Array], chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield texts in chunks of about `chunk_bytes` bytes. An oversized text is never split."""
    for texts in columns:
        yield from (
            texts[chunk] for chunk in slices_by_size(byte_lengths(texts), chunk_bytes)
        )


def row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield rows in chunks whose `text` column holds about `chunk_bytes` bytes."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slices_by_size(byte_lengths(batch["text"]), chunk_bytes)
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `rows` rows without splitting any key across batches.

    The input must be sorted by the numeric column `key`.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if pending and batch[key][-1] == pending[-1][key][-1]:
            pending.append(batch)
            continue
        batch = pa.concat_batches([*pending, batch])
        offsets = np.append(
            np.flatnonzero(is_run_start(batch[key].to_numpy())), len(batch)
        )
        *complete_chunks, last_chunk = slices_by_size(np.diff(offsets), rows)
        yield from (
            batch[offsets[chunk.start] : offsets[chunk.stop]]
            for chunk in complete_chunks
        )
        pending = [batch[offsets[last_chunk.start] :]]
    if pending:
        yield pa.concat_batches(pending)
