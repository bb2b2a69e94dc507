"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from ebbwatch.functions.joins import skew_aware_join
from ebbwatch.llm.arrays import lengths_to_offsets, owners_of, concat_ranges
from ebbwatch.llm.ball_hashing import CELL_VARIANTS, find_hamming_edges
from ebbwatch.llm.batches import text_chunks
from ebbwatch.llm.columns import pack_columns, row_key, text_or_empty
from ebbwatch.llm.symbols import Words
from ebbwatch.operators.components import connected_components
from ebbwatch.sources.scratch import materialize

HASH_SEED = 42
_CHUNK_BYTES = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 3,
    cell_variants: int = CELL_VARIANTS,
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of each input row.

    Fingerprints within Hamming distance `radius` are connected, and `component_id` is the minimum
    document ID in each connected component. Text is read once and never shuffled, and fingerprints
    are deduplicated before the search.

    Null, empty or blank text has fingerprint 0, which is matched like any other. Long text is not
    truncated. Duplicate rows each produce an output row. Null IDs are ignored in the minimum, so
    `component_id` is null only if every ID in the component is null. Empty input returns an empty
    result. Other columns are ignored.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint(shingle).alias("fingerprint"))
    )
    min_ids_df = _min_per_component(fingerprints_df, "doc_id", radius, cell_variants)
    labelled_df = skew_aware_join(
        fingerprints_df, materialize(min_ids_df), ["fingerprint"], "inner"
    )
    return labelled_df.select(
        "doc_id", "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`.

    Keeps the row with the minimum ID (nulls last), breaking ties by row hash. Identical rows are
    also deduplicated. Null, empty and blank texts count as duplicates of each other, and long text
    is not truncated. Empty input returns an empty result. Other columns may have any name.
    """
    sort_key = struct(col("doc_id").isNull(), "doc_id", row_key().alias("key")).alias(
        "claim"
    )
    fingerprints_df = materialize(
        docs.select(sort_key, fingerprint(shingle).alias("fingerprint"))
    )
    min_keys_df = _min_per_component(fingerprints_df, "claim", radius, CELL_VARIANTS)
    canonical_keys_df = min_keys_df.filter(col("own") == col("least")).select(
        "least.key"
    )
    # Spark also applies the window group limit map-side, so each task shuffles one copy of a row.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    )
    deduped_df = (
        pack_columns(docs, (), key=row_key())
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )
    return deduped_df.join(canonical_keys_df, "key", "left_semi").select("row.*")


def fingerprint(shingle: int = 3) -> Column:
    """Return the SimHash of `text`, the bitwise strict majority of its shingles' XXH64 hashes.

    Each shingle is `shingle` consecutive words, ASCII-lowercased and joined by single spaces.
    A text with fewer words forms a single shingle.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = text_chunks(batches, _CHUNK_BYTES)
        return (
            pa.array(_compute_fingerprints(Words(texts), shingle)) for texts in chunks
        )

    return simhash(text_or_empty())


def _compute_fingerprints(words: Words, shingle: int) -> np.ndarray:
    lengths = words.ends - words.starts + 1
    offsets = lengths_to_offsets(lengths)
    buffer = words.data.take(concat_ranges(words.starts, lengths), mode="clip")
    buffer[offsets[1:] - 1] = 0x20
    text = buffer.tobytes().lower()

    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle + 1, word_counts > 0)
    doc_idx = owners_of(shingle_counts)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.minimum(word_counts, shingle)[doc_idx]] - 1
    hashes = np.empty(len(starts), "<u8")
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
        hashes[batch] = [
            xxh64_intdigest(text[start:end], HASH_SEED) for start, end in spans
        ]

    # A histogram of one hash byte gives the set-bit counts for eight bit positions at once.
    fingerprints = np.empty((len(shingle_counts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            doc_idx * 256 + values, minlength=256 * len(shingle_counts)
        )
        is_set = (
            2 * (histogram.reshape(-1, 256) @ _BYTE_TO_BITS) > shingle_counts[:, None]
        )
        fingerprints[:, byte_idx] = np.packbits(is_set, bitorder="little")
    return fingerprints.view("<i8").ravel()


def _min_per_component(
    fingerprints_df: DataFrame, col_name: str, radius: int, cell_variants: int
) -> DataFrame:
    """Return the minimum `col_name` for each distinct fingerprint (`own`) and its component (`least`)."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(col_name).alias("own"))
    )
    edges_df = find_hamming_edges(
        distinct_df.select("fingerprint"), radius, cell_variants
    )
    members_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    by_component = members_df.join(distinct_df, "fingerprint").groupBy("component")
    component_min_df = materialize(by_component.agg(F.min("own").alias("min")))
    connected_df = skew_aware_join(members_df, component_min_df, ["component"], "inner")
    labelled_df = distinct_df.join(connected_df, "fingerprint", "left")
    return labelled_df.select(
        "fingerprint", "own", coalesce("min", "own").alias("least")
    )
