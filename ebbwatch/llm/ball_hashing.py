"""Find edges between 64-bit fingerprints within a Hamming radius by meet-in-the-middle search.

Each fingerprint emits all variants within ceil(radius / 2) bits. Two fingerprints within the radius
share a variant that is within floor(radius / 2) bits of one of them (an inner variant). All
fingerprints that collide on a variant are linked to one such hub, which avoids emitting all pairs.

Variants are partitioned into cells keyed by a block of their bits. All variants of one fingerprint
in one cell are shuffled as a single row and expanded after the shuffle.

A larger table needs a wider block, and each flip mask within it would add a row. To avoid this,
there are radius + 1 blocks and a variant is keyed by one that it leaves unchanged; two fingerprints
within the radius match on at least one block. At radius 3 this takes four rows for the 2,081
variants, and more only in an oversized cell. An even radius has no outer variants to distribute
across blocks, so each block would repeat the whole Hamming ball. It therefore uses a single block
with one row per flip mask.
"""

import math
from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    explode,
    lit,
    shiftrightunsigned,
)

from ebbwatch.functions.joins import skew_aware_join
from ebbwatch.llm.batches import rebatch_by_key
from ebbwatch.llm.columns import shuffle_partitions
from ebbwatch.sources.scratch import materialize

CELL_VARIANTS = 1 << 23
_VARIANTS_AT_ONCE = 1 << 19
_CELL = ("cell", "block")

# The XOR masks still to apply to a row, indexed by the number of bits already flipped.
FlipMasks = list[np.ndarray]


def find_hamming_edges(
    hashes: DataFrame, radius: int, cell_variants: int = CELL_VARIANTS
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `radius`.

    `hashes` must be unique on `fingerprint`. A cell with more than `cell_variants` variants, such
    as one around a large cluster of near-duplicates, is split on additional bits until it fits.
    """
    if not 0 <= radius <= 6:
        raise ValueError("the radius must be from 0 to 6 bits")

    def compute_split_bits(num_variants: int) -> int:
        # Target a quarter of the limit to leave headroom for uneven cell sizes.
        return max(1, math.ceil(math.log2(1 + 4 * num_variants / cell_variants)))

    max_flips = (radius + 1) // 2
    num_blocks = radius + 1 if radius % 2 else 1
    width = min(
        64 // num_blocks,
        compute_split_bits(hashes.count() * len(_flip_masks(64, max_flips))),
    )
    edges, free = [], 64 - width
    # Rotate each row's block into the high bits; rotation preserves Hamming distance.
    rotated = _rotate_left("fingerprint", col("block") * width)
    rows = hashes.withColumn("block", explode(lit(list(range(num_blocks)))))
    rows = rows.select("block", rotated.alias("fingerprint"), rotated.alias("variant"))
    if num_blocks == 1:
        rows = _explode_variants(rows, width, free, max_flips)
    while True:
        flips = [
            _block_flip_masks(block, width, free, radius) for block in range(num_blocks)
        ]
        size = lit([list(map(len, masks)) for masks in flips])[col("block")][
            _flipped_bit_count()
        ]
        rows = rows.filter(size > 0).withColumn(
            "cell", shiftrightunsigned("variant", free)
        )
        cells = rows.groupBy(*_CELL).agg(F.sum(size).alias("size"))
        oversized_cells = materialize(cells.filter(col("size") > cell_variants))
        max_size = oversized_cells.agg(F.max("size")).first()[0]
        if max_size is None or free == 0:
            edges.append(_links_in_cells(rows, flips, free, radius))
            break
        hot_keys = oversized_cells.select(*_CELL)
        edges.append(
            _links_in_cells(
                skew_aware_join(rows, hot_keys, _CELL, "anti"), flips, free, radius
            )
        )
        step = min(free, compute_split_bits(max_size))
        free -= step
        rows = _explode_variants(
            materialize(skew_aware_join(rows, hot_keys, _CELL, "semi")),
            step,
            free,
            max_flips,
        )
    endpoints = (
        _rotate_left(name, -col("block") * width).alias(name) for name in ("a", "b")
    )
    return reduce(lambda a, b: a.unionByName(b), edges).select(*endpoints).distinct()


def _rotate_left(column: str, bits: Column) -> Column:
    """Rotate a 64-bit column left by `bits`, or right if `bits` is negative."""
    left = call_function("shiftleft", column, bits)
    return left.bitwiseOR(call_function("shiftrightunsigned", column, -bits))


def _flipped_bit_count() -> Column:
    return bit_count(col("fingerprint").bitwiseXOR(col("variant")))


def _explode_variants(
    rows: DataFrame, bits: int, free: int, max_flips: int
) -> DataFrame:
    """Emit a row per variant within `max_flips`, flipping only the `bits` above the `free` bits."""
    flips = lit((_flip_masks(bits, max_flips) << free).tolist()).cast("array<long>")
    return (
        rows.withColumn("flip", explode(flips))
        .select(
            "block",
            "fingerprint",
            col("variant").bitwiseXOR(col("flip")).alias("variant"),
        )
        .filter(_flipped_bit_count() <= max_flips)
    )


def _links_in_cells(
    rows: DataFrame, flips: list[FlipMasks], free: int, radius: int
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_group in rebatch_by_key(batches, "cell", rows=1):
            for cell in rebatch_by_key([cell_group], "block", rows=1):
                hashes = cell["fingerprint"].to_numpy()
                bases = cell["variant"].to_numpy()
                roots = _cluster_by_collisions(
                    hashes, bases, flips[cell["block"][0].as_py()], free, radius
                )
                non_roots = np.flatnonzero(roots != np.arange(len(roots)))
                endpoints = {"a": hashes[roots[non_roots]], "b": hashes[non_roots]}
                yield pa.record_batch(
                    {"block": cell["block"].take(non_roots), **endpoints}
                )

    cells = rows.repartition(shuffle_partitions(rows), *_CELL)
    cells = cells.sortWithinPartitions(*_CELL, "fingerprint")
    return cells.mapInArrow(find_edges, "block int, a long, b long")


def _cluster_by_collisions(
    hashes: np.ndarray,
    base_variants: np.ndarray,
    flips: FlipMasks,
    free: int,
    radius: int,
) -> np.ndarray:
    """Cluster a cell by variant collisions and return the lowest index in each row's component."""
    roots = np.arange(len(hashes))
    inner_flips = [
        _flip_masks(free, radius // 2 - flipped) for flipped in range(radius // 2 + 1)
    ]
    inner_batches = list(_generate_variants(hashes, base_variants, inner_flips))
    if not inner_batches:
        return roots
    hubs, inner_variants = map(np.concatenate, zip(*inner_batches, strict=True))
    inner_variants = pa.array(inner_variants)
    for row_indices, variants in _generate_variants(hashes, base_variants, flips):
        match_indices = (
            pc.index_in(variants, value_set=inner_variants).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        a = row_indices[hits]
        b = hubs[match_indices[hits]]
        a, b = np.divmod(np.unique((a * len(hashes) + b)[a != b]), len(hashes))
        within_radius = (
            np.bitwise_count((hashes[a] ^ hashes[b]).view(np.uint64)) <= radius
        )
        roots = _union_pairs(roots, a[within_radius], b[within_radius])
    return roots


def _generate_variants(
    hashes: np.ndarray, base_variants: np.ndarray, flips: FlipMasks
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply `flips` to each row's base variant and yield batches of (row indices, variants)."""
    flip_counts = np.bitwise_count((hashes ^ base_variants).view(np.uint64))
    for flipped, masks in enumerate(flips):
        rows = np.flatnonzero(flip_counts == flipped)
        batch_size = max(1, _VARIANTS_AT_ONCE // max(1, len(masks)))
        for offset in range(0, len(rows), batch_size):
            batch = rows[offset : offset + batch_size]
            yield np.repeat(batch, len(masks)), (
                base_variants[batch, None] ^ masks
            ).ravel()


def _block_flip_masks(block: int, width: int, free: int, radius: int) -> FlipMasks:
    """Return the masks over the `free` low bits that expand one block's rows into variants.

    A pair not linked by any earlier block differs in each of those blocks. An outer variant (one
    beyond half the radius) is therefore needed only if it flips a bit in as many earlier blocks as
    possible. After rotation, those blocks occupy the lowest bits.
    """
    max_flips = (radius + 1) // 2
    masks_by_flip_count = []
    for flipped in range(max_flips + 1):
        masks = _flip_masks(free, max_flips - flipped).view(np.uint64)
        is_inner = flipped + np.bitwise_count(masks) <= radius // 2
        is_needed = np.ones(len(masks), bool)
        for prior_block in range(min(block, max_flips, free // width)):
            is_needed &= (masks >> (prior_block * width)) % (1 << width) > 0
        masks_by_flip_count.append(masks[is_inner | is_needed].view(np.int64))
    return masks_by_flip_count


@cache
def _flip_masks(bits: int, most: int) -> np.ndarray:
    """Return all masks that set up to `most` of the lowest `bits` bits."""
    bit_sets = (
        combo for count in range(most + 1) for combo in combinations(range(bits), count)
    )
    return np.array([sum(1 << bit for bit in c) for c in bit_sets], np.uint64).view(
        np.int64
    )


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the pairs, mapping each element to its set's lowest index."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
