"""Per-document token counts, computed without materializing the full token sequence.

Texts are split at boundaries the tokenizer cannot merge across, so a text's token count is the sum
of its segment counts. Each distinct segment is encoded once, in batches sized by bytes, and only
its token count is cached. Words repeat so often in natural text that this avoids most encoding.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ebbwatch.llm.arrays import lengths_to_offsets, slices_by_size
from ebbwatch.llm.batches import split_bytes, flatten_bytes, text_chunks
from ebbwatch.llm.columns import text_or_empty

_CHUNK_BYTES = 4 << 20
_MAX_CACHED_SEGMENTS = 600_000
_MAX_CACHED_SEGMENT_BYTES = 32
# Synthetic texts covering contexts in which a tokenizer might merge across whitespace.
_PROBE_TEXTS = [
    f"{before}{separator}{after}"
    for before, after in (
        ("of", "the"),
        ("we", "'re"),
        ("1", "23"),
        ("...", "<s>"),
        ("é", "漢"),
    )
    for separator in (" ", "  ", "\t", "\n", "\n\n", "\r\n", " \n ")
]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = 32 << 10
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` to each row, without a shuffle.

    `tokenizer_path` points to a Hugging Face tokenizers .json file or a SentencePiece .model file.
    It is read on the driver and shipped with the tasks. No special tokens are added, truncation and
    padding are disabled, and special token strings in the text follow the library's own handling.

    Null or empty text has zero bytes and tokens. Long text is counted in full, `batch_bytes` at a
    time; only a segment with no safe split point is encoded in one piece. Duplicate rows each get a
    count, and empty input returns an empty result. Other columns, null or not, are preserved unless
    they collide with an output column.
    """
    model = Path(tokenizer_path).read_bytes()
    kind = Path(tokenizer_path).suffix
    if kind not in (".json", ".model"):
        raise ValueError(f"{tokenizer_path} is neither a .json nor a .model file")

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _get_worker_counter(model, kind, batch_bytes)
        return (
            pa.array(counter.count(texts))
            for texts in text_chunks(batches, _CHUNK_BYTES)
        )

    n_bytes = octet_length(text_or_empty()).cast("long")
    n_tokens = token_count(make_valid_utf8(text_or_empty()))
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


class TokenCounter:
    """Counts tokens per text, using a bounded cache of segment token counts."""

    def __init__(self, model: bytes, kind: str, batch_bytes: int) -> None:
        self._batch_bytes = batch_bytes
        self._known: dict[bytes, int] = {}
        if kind == ".json":
            tokenizer = Tokenizer.from_buffer(model)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = partial(
                tokenizer.encode_batch_fast, add_special_tokens=False
            )
        else:
            processor = SentencePieceProcessor(model_proto=model)
            self._encode = partial(processor.encode, num_threads=1)
        # SentencePiece prepends a space to each input, so skip the one at the split point.
        self._skipped_at_cut = int(kind == ".model")
        # Try splitting on all whitespace, on spaces only, then not at all. Use the first strategy
        # that gives correct counts for the probe texts.
        for separators in (b" \t\n\r", b" ", b""):
            self._gaps = separators
            if self.count(pa.array(_PROBE_TEXTS)).tolist() == list(
                map(len, self._encode(_PROBE_TEXTS))
            ):
                break

    def count(self, texts: pa.Array) -> np.ndarray:
        data, bounds = flatten_bytes(texts)
        split_points = find_safe_split_points(data, bounds, self._gaps)
        first_split_idx = np.searchsorted(split_points, bounds)
        starts = np.insert(
            split_points + self._skipped_at_cut, first_split_idx[:-1], bounds[:-1]
        )
        ends = np.insert(split_points, first_split_idx[1:], bounds[1:])
        segments = split_bytes(data, np.column_stack([starts, ends]).ravel())[
            ::2
        ].dictionary_encode()
        lengths = self._lengths(segments.dictionary.to_numpy(zero_copy_only=False))
        token_offsets = lengths_to_offsets(lengths[segments.indices.to_numpy()])
        return np.diff(token_offsets[first_split_idx + np.arange(len(bounds))])

    def _lengths(self, segments: Sequence[bytes]) -> np.ndarray:
        if len(self._known) > _MAX_CACHED_SEGMENTS:
            self._known.clear()
        lengths = np.array([self._known.get(segment, -1) for segment in segments])
        uncached_idx = np.flatnonzero(lengths < 0)
        uncached = [segments[index] for index in uncached_idx.tolist()]
        for batch in slices_by_size(
            np.fromiter(map(len, uncached), np.int64), self._batch_bytes
        ):
            counts = [
                len(tokens)
                for tokens in self._encode([s.decode() for s in uncached[batch]])
            ]
            lengths[uncached_idx[batch]] = counts
            pairs = zip(uncached[batch], counts, strict=True)
            self._known.update(
                pair for pair in pairs if len(pair[0]) <= _MAX_CACHED_SEGMENT_BYTES
            )
        return lengths


@lru_cache(maxsize=1)
def _get_worker_counter(model: bytes, kind: str, batch_bytes: int) -> TokenCounter:
    return TokenCounter(model, kind, batch_bytes)


def find_safe_split_points(
    data: np.ndarray, bounds: np.ndarray, separators: bytes
) -> np.ndarray:
    """Return the offsets inside each text where one of `separators` follows non-whitespace.

    All non-ASCII whitespace and SentencePiece's space marker fall in U+0080 to U+00BF or
    U+1000 to U+3000, so a text is never split after a character in those ranges.
    """
    is_separator = np.append(np.isin(np.arange(256), list(separators))[data], False)
    is_separator[bounds] = is_separator[bounds - 1] = False
    candidates = np.flatnonzero(is_separator)
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    maybe_unicode_space = (
        (prev3 == 0xE1) | (prev3 == 0xE2) | ((prev3 == 0xE3) & (prev1 == 0x80))
    )
    return candidates[(prev1 > 0x20) & (prev2 != 0xC2) & ~maybe_unicode_space]
