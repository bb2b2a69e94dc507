"""Spark job shared by word-level and byte-level substring deduplication.

An index of a large corpus does not fit on one machine, and comparing all pairs of blocks is
quadratic. Instead, the corpus is bucketed so that identical windows are co-located (see `anchors`),
and a matcher indexes and searches one block of complete buckets at a time:

1. Shuffle only the anchors. Passages with a unique anchor have no duplicates and are pruned.
2. Shuffle the remaining passages by anchor and run the matcher to find duplicate spans.
3. Join the spans back to their documents and remove them.

Hashes are only used for partitioning. Matching compares the text itself, so results are exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ebbwatch.functions.joins import skew_aware_join
from ebbwatch.llm.anchors import (
    MAX_WINDOW_LENGTH,
    AnchorSelector,
    AnchorCounter,
    gram_length,
    is_excess_duplicate,
)
from ebbwatch.llm.arrays import (
    lengths_to_offsets,
    slices_by_size,
    merge_spans,
    owners_of,
    concat_ranges,
    sliding_hashes,
)
from ebbwatch.llm.batches import (
    split_bytes,
    count_prior_duplicates,
    row_chunks,
    rebatch_by_key,
)
from ebbwatch.llm.columns import pack_columns, quoted, row_key, shuffle_partitions
from ebbwatch.llm.symbols import Bytes
from ebbwatch.sources.scratch import materialize

_CHUNK_BYTES = 2 << 20
_BLOCK_PASSAGES = 2048
_SPAN = "key binary, start int, end int"
_LOCATION = f"{_SPAN}, anchor long, lead int"
_SIGHTING = f"{_LOCATION}, has_company boolean"
_PASSAGE = f"{_LOCATION}, content binary"
_CUT = "n_symbols long, n_removed long, removed_spans array<struct<start:int,end:int>>, kept binary"

Batches = Iterator[pa.RecordBatch]


class Block(NamedTuple):
    """Passages sorted by anchor; `lead` is the anchor's symbol offset within each passage."""

    symbols: Bytes
    anchor: np.ndarray
    lead: np.ndarray


@dataclass(frozen=True)
class SkewConfig:
    """Skew mitigation settings. They affect performance only, never results.

    Frequent n-grams are estimated from about `sample_documents` documents. A bucket that still has
    more than `bucket_passages` passages is split into single windows and repartitioned.
    """

    sample_documents: int = 4096
    bucket_passages: int = 8192


@dataclass(frozen=True)
class RepeatSearch:
    """Distributed search for duplicate spans.

    `matcher` returns the starts and ends of spans that cover a block's duplicate windows.
    """

    unit: type[Bytes]
    window: int
    matcher: Callable[[Block, int], tuple[np.ndarray, np.ndarray]]
    balance: SkewConfig = SkewConfig()

    def remove(self, docs: DataFrame, size_col: str, deduped_col: str) -> DataFrame:
        """Add the symbol count, `n_removed`, `removed_spans` and the deduplicated bytes."""
        if not 1 <= self.window <= MAX_WINDOW_LENGTH:
            raise ValueError(
                f"the window must be from 1 to {MAX_WINDOW_LENGTH} symbols long"
            )
        output_cols = (size_col, "n_removed", "removed_spans", deduped_col)
        text = col("text").cast("string")
        keyed_docs = pack_columns(
            docs, (*output_cols, "text"), key=row_key(), text=text
        )
        locations = materialize(
            self._locations_with_company(keyed_docs.select("key", "text"))
        )

        is_excess = col("anchor").isNull()
        spans = locations.filter(is_excess).select("key", "start", "end")
        candidates = locations.filter(~is_excess)
        is_hot_key = col("count") > self.balance.bucket_passages
        hot_keys = materialize(
            candidates.groupBy("anchor").count().filter(is_hot_key).drop("count")
        )
        if hot_keys.isEmpty():
            passages = self._fetch(keyed_docs, candidates)
        else:
            unskewed, skewed = (
                skew_aware_join(candidates, hot_keys, ["anchor"], how)
                for how in ("anti", "semi")
            )
            capped, excess_spans = _cap_duplicate_passages(
                self._fetch(keyed_docs, skewed)
            )
            windows, excess_window_spans = _cap_duplicate_passages(
                capped.mapInArrow(self._single_windows, _PASSAGE)
            )
            passages = self._fetch(keyed_docs, unskewed).unionByName(windows)
            spans = spans.unionByName(excess_spans).unionByName(excess_window_spans)

        buckets = passages.repartition(shuffle_partitions(docs), "anchor")
        matches = buckets.sortWithinPartitions("anchor").mapInArrow(self._match, _SPAN)
        schema = StructType(
            [*keyed_docs.select("row", "text").schema, *StructType.fromDDL(_CUT)]
        )
        deduped = _with_spans(
            keyed_docs, spans.unionByName(matches), "left"
        ).mapInArrow(self._cut, schema)
        renamed = deduped.toDF("row", "text", *output_cols).select(
            "row.*", "text", *output_cols
        )
        return renamed.select(
            *map(quoted, docs.drop(*output_cols).columns), *output_cols
        )

    def _locations_with_company(self, texts: DataFrame) -> DataFrame:
        """Return the locations of passages whose anchor is not unique.

        Two occurrences prove that an anchor is shared, so each task sends only its first two to be
        counted, however frequent the anchor is. Likewise, the matcher needs only two copies of a
        passage: excess copies get a null anchor and are not assigned to a bucket.

        Which two come first depends on row order. A task retried with a different order could send
        a passage to a reducer that has already finished, so occurrences are materialized before
        the shuffle unless the input is a file scan, whose order is deterministic.
        """
        selector = self._anchoring(texts)

        def find_occurrences(batches: Batches) -> Batches:
            counter = AnchorCounter()
            for chunk in row_chunks(batches, _CHUNK_BYTES):
                yield from _locate_passages(
                    chunk["key"], self.unit(chunk["text"]), selector, counter
                )

        is_known_shared = col("has_company")
        partition_key = when(is_known_shared, xxhash64("key", "start")).otherwise(
            col("anchor")
        )
        anchor_count = F.count("*").over(Window.partitionBy(partition_key))
        occurrences = texts.mapInArrow(find_occurrences, _SIGHTING)
        if not _is_file_scan(texts):
            occurrences = materialize(occurrences)
        counted = occurrences.withColumn("company", anchor_count)
        return counted.filter(is_known_shared | (col("company") > 1)).drop(
            "has_company", "company"
        )

    def _anchoring(self, texts: DataFrame) -> AnchorSelector:
        """Build an anchor selector from the most frequent n-grams (up to 2^17) in a sample."""
        ngram_size = gram_length(self.window)

        def count_frequent_ngrams(batches: Batches) -> Batches:
            for chunk in row_chunks(batches, _CHUNK_BYTES):
                symbols = self.unit(chunk["text"])
                for start in range(0, len(symbols) - ngram_size + 1, _CHUNK_BYTES):
                    hashes = sliding_hashes(
                        symbols.values(start, start + _CHUNK_BYTES), ngram_size
                    )
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {"gram": ngrams[counts > 2], "n": counts[counts > 2]}
                    )

        fraction = min(1.0, self.balance.sample_documents / max(texts.count(), 1))
        # Use few partitions so that each task sees enough of the sample to detect frequent n-grams.
        sample = texts.select("text").sample(fraction, seed=0).repartition(4)
        counts = (
            sample.mapInArrow(count_frequent_ngrams, "gram long, n long")
            .groupBy("gram")
            .sum("n")
        )
        top_ngrams = counts.orderBy(desc("sum(n)")).limit(1 << 17).toArrow()
        return AnchorSelector(
            self.window, *(column.to_numpy() for column in top_ngrams.columns)
        )

    def _fetch(self, keyed_docs: DataFrame, locations: DataFrame) -> DataFrame:
        """Join `locations` to their documents and extract each passage's `content`."""

        def extract_passages(batches: Batches) -> Batches:
            for rows in row_chunks(batches, _CHUNK_BYTES):
                # Duplicate rows have the same key and spans, so two copies are enough to match.
                chunk = rows.filter(count_prior_duplicates(rows["key"]) < 2)
                symbols = self.unit(chunk["text"])
                row_idx, starts, ends = _flatten_spans(chunk["spans"], symbols)
                columns = [
                    chunk["key"].take(row_idx),
                    *chunk["spans"].flatten().flatten(),
                ]
                yield _to_record_batch(
                    _PASSAGE, *columns, symbols.excerpts(starts, ends)
                )

        spans = locations.select("key", "start", "end", "anchor", "lead")
        return _with_spans(keyed_docs, spans, "inner").mapInArrow(
            extract_passages, _PASSAGE
        )

    def _single_windows(self, batches: Batches) -> Batches:
        """Explode passages into one passage per window, anchored by the hash of the full window."""
        for batch in batches:
            for chunk_slice in slices_by_size(
                np.full(len(batch), self.window**2), 4 * _CHUNK_BYTES
            ):
                rows = batch[chunk_slice]
                symbols = self.unit(rows["content"])
                counts = np.diff(symbols.bounds) - self.window + 1
                positions = concat_ranges(symbols.bounds[:-1], counts)
                start = concat_ranges(rows["start"].to_numpy(), counts)
                hashes = sliding_hashes(symbols.values(0, len(symbols)), self.window)
                spans = _span_columns(
                    rows["key"], owners_of(counts), start, start + self.window
                )
                anchors = hashes[positions].view(np.int64), np.zeros(
                    len(positions), np.int32
                )
                yield _to_record_batch(
                    _PASSAGE,
                    *spans,
                    *anchors,
                    symbols.excerpts(positions, positions + self.window),
                )

    def _match(self, batches: Batches) -> Batches:
        for rows in rebatch_by_key(batches, "anchor", _BLOCK_PASSAGES):
            symbols = self.unit(rows["content"])
            block = Block(symbols, rows["anchor"].to_numpy(), rows["lead"].to_numpy())
            row_idx, starts, ends = _spans_by_text(
                symbols, *self.matcher(block, self.window)
            )
            offset = rows["start"].to_numpy()[row_idx]
            yield _to_record_batch(
                _SPAN,
                *_span_columns(rows["key"], row_idx, starts + offset, ends + offset),
            )

    def _cut(self, batches: Batches) -> Batches:
        for chunk in row_chunks(batches, _CHUNK_BYTES):
            symbols = self.unit(chunk["text"])
            _, *flat_spans = _flatten_spans(chunk["spans"], symbols)
            row_idx, starts, ends = _spans_by_text(symbols, *symbols.widen(*flat_spans))
            span_offsets = np.searchsorted(row_idx, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            spans = _to_record_batch(
                "start, end", starts.astype(np.int32), ends.astype(np.int32)
            )

            base = symbols.bounds[row_idx]
            byte_starts, byte_ends = symbols.byte_spans(base + starts, base + ends)
            boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
            run_lengths = np.diff(boundaries, prepend=0, append=len(symbols.data))
            output_bytes = symbols.data[
                np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            ]
            output_offsets = (
                symbols.byte_bounds
                - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
            )
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "text": chunk["text"],
                    "n_symbols": np.diff(symbols.bounds),
                    "n_removed": np.diff(
                        lengths_to_offsets(ends - starts)[span_offsets]
                    ),
                    "removed_spans": pa.ListArray.from_arrays(
                        span_offsets, spans.to_struct_array()
                    ),
                    "kept": split_bytes(output_bytes, output_offsets).cast(pa.binary()),
                }
            )


def _is_file_scan(rows: DataFrame) -> bool:
    """Check whether the plan only scans, projects and filters files, so row order is stable."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_relation = plan.nodeName() == "LogicalRelation"
    return (
        is_relation and plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def _locate_passages(
    keys: pa.Array, symbols: Bytes, selector: AnchorSelector, counter: AnchorCounter
) -> Batches:
    """Yield passage locations for a chunk of texts; excess duplicate spans get a null anchor."""
    for passages in selector.passages(symbols):
        is_excess = is_excess_duplicate(symbols, passages)
        start, end, anchor, anchor_pos = (column[~is_excess] for column in passages)
        row_idx = np.searchsorted(symbols.bounds, start, "right") - 1
        base = symbols.bounds[row_idx]
        spans = _span_columns(keys, row_idx, start - base, end - base)
        anchor_offset = (anchor_pos - start).astype(np.int32)
        yield _to_record_batch(
            _SIGHTING, *spans, anchor, anchor_offset, counter.met_twice_before(anchor)
        )

        excess_spans = _spans_by_text(
            symbols, passages.start[is_excess], passages.end[is_excess]
        )
        count = len(excess_spans[0])
        null_cols = (pa.nulls(count, dtype) for dtype in (pa.int64(), pa.int32()))
        yield _to_record_batch(
            _SIGHTING,
            *_span_columns(keys, *excess_spans),
            *null_cols,
            np.ones(count, bool),
        )


def _cap_duplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return at most two passages per distinct `content`, and the spans of the excess copies.

    A first pass caps copies within 64 salted groups, so no task receives every copy of a hot key.
    """
    excess_spans = []
    for partition_cols in (
        ["content", pmod(xxhash64("key", "start"), lit(64))],
        ["content"],
    ):
        row_num = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("key", "start")
        )
        marked = materialize(
            passages.withColumn("content", when(row_num <= 2, col("content")))
        )
        excess_spans.append(
            marked.filter(col("content").isNull()).select("key", "start", "end")
        )
        passages = marked.filter(col("content").isNotNull())
    return passages, excess_spans[0].unionByName(excess_spans[1])


def _with_spans(keyed_docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each document to its `spans`. All such joins reuse one shuffle of the documents."""
    span_set = collect_set(struct(*spans.drop("key").columns)).alias("spans")
    return keyed_docs.join(spans.groupBy("key").agg(span_set), "key", how)


def _flatten_spans(span_lists: pa.ListArray, symbols: Bytes) -> tuple[np.ndarray, ...]:
    """Flatten per-text span lists into row indices and absolute starts and ends in `symbols`."""
    row_idx = owners_of(span_lists.value_lengths().fill_null(0).to_numpy())
    spans = span_lists.flatten()
    base = symbols.bounds[row_idx]
    return (
        row_idx,
        base + spans.field("start").to_numpy(),
        base + spans.field("end").to_numpy(),
    )


def _spans_by_text(
    symbols: Bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert absolute spans in `symbols` to row indices and merged spans relative to each text."""
    row_idx = np.searchsorted(symbols.bounds, starts, "right") - 1
    return merge_spans(
        row_idx, starts - symbols.bounds[row_idx], ends - symbols.bounds[row_idx]
    )


def _span_columns(
    keys: pa.Array, row_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple:
    return keys.take(row_idx), start.astype(np.int32), end.astype(np.int32)


def _to_record_batch(schema: str, *columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), [field.split()[0] for field in schema.split(",")]
    )
