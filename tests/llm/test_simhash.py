import random
from itertools import combinations

import pytest
from pyspark.sql.functions import xxhash64

from ebbwatch.llm import ball_hashing
from ebbwatch.llm.ball_hashing import CELL_VARIANTS, find_hamming_edges
from ebbwatch.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import sort_rows, make_df, rows


def expected_groups(records):
    """Return (ID, signed fingerprint, minimum ID in group, group number) for each record."""
    fingerprints = {
        n: brute_force.simhash(record[1]) for n, record in enumerate(records)
    }
    components = brute_force.connected_components(
        list(fingerprints), brute_force.hamming_pairs(fingerprints, 3)
    )
    ids_by_group = {
        g: [records[n][0] for n in components if components[n] == g]
        for g in set(components.values())
    }
    min_ids = {
        g: min((i for i in ids if i is not None), default=None)
        for g, ids in ids_by_group.items()
    }
    signed = {n: (value + 2**63) % 2**64 - 2**63 for n, value in fingerprints.items()}
    return [
        (record[0], signed[n], min_ids[components[n]], components[n])
        for n, record in enumerate(records)
    ]


@pytest.fixture(scope="module")
def records():
    base_text = random_text(20, 900)
    near_duplicates = [(100 + n, f"{base_text} {random_text(n, n)}") for n in range(25)]
    case_variants = [
        (200, "One  TWO\nthree É"),
        (201, "one two three É"),
        (202, "one two three é"),
    ]
    return [
        *edge_case_rows(),
        *near_duplicates,
        *case_variants,
        (203, "two words"),
        (204, "a b c d"),
    ]


def test_groups_match_brute_force(spark, as_if_large, records):
    docs = with_clashing_columns(documents(spark, records), "component_id")
    actual = rows(near_duplicate_groups(docs))
    assert actual == sort_rows(row[:3] for row in expected_groups(records))
    components = {row[0]: row[2] for row in actual}
    assert (components[3], components[101], components[201], components[202]) == (
        1,
        100,
        200,
        202,
    )


def test_deduplication_keeps_one_row_per_group(spark, records):
    docs = with_clashing_columns(documents(spark, records))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    min_ids = {row[3]: row[2] for row in expected_groups(records)}
    assert rows(deduped_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in min_ids.values()
    )
    assert_clashing_columns_survive(deduped_df.collect())


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("radius", "cell_variants"),
    [(0, 50), (1, 4000), (2, 4000), (3, CELL_VARIANTS), (3, 20_000)],
)
def test_chains_are_connected_only_within_hamming_radius(spark, radius, cell_variants):
    rng, values = random.Random(radius), {0, 2**63, 2**64 - 1}
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            values.add(value)
    # Near-duplicates with the same leading bits fall into one cell, creating skew.
    values |= {sum(1 << bit for bit in rng.sample(range(40), 4)) for _ in range(150)}
    signed = [(value + 2**63) % 2**64 - 2**63 for value in values]

    fingerprints_df = make_df(spark, [(value,) for value in signed], "fingerprint long")
    edges = rows(find_hamming_edges(fingerprints_df, radius, cell_variants))
    all_pairs = brute_force.hamming_pairs(dict(zip(signed, signed)), radius)
    assert brute_force.connected_components(
        signed, edges
    ) == brute_force.connected_components(signed, all_pairs)


@pytest.mark.parametrize(
    ("radius", "cell_variants"), [(3, 1 << 19), (3, 40_000), (5, 1 << 26)]
)
def test_pairs_are_connected_regardless_of_which_bits_differ(
    spark, radius, cell_variants
):
    bit_positions = (
        [*range(63, 20, -2), 1, 0] if radius == 3 else [*range(63, 43, -2), 0]
    )
    rng, values = random.Random(radius), set()
    for pair_index, bits in enumerate(combinations(bit_positions, radius)):
        # Every other pair starts from the same leading bits, creating skew in those cells.
        value = rng.getrandbits(64 if pair_index % 2 else 24)
        values |= {value, value ^ sum(1 << bit for bit in bits)}
    signed = [(value + 2**63) % 2**64 - 2**63 for value in values]

    fingerprints_df = make_df(spark, [(value,) for value in signed], "fingerprint long")
    edges = rows(find_hamming_edges(fingerprints_df, radius, cell_variants))
    all_pairs = brute_force.hamming_pairs(dict(zip(signed, signed)), radius)
    assert brute_force.connected_components(
        signed, edges
    ) == brute_force.connected_components(signed, all_pairs)


@pytest.mark.parametrize("count", [2000, 200_000])
def test_shuffles_four_rows_per_fingerprint_at_any_input_size(
    spark, monkeypatch, count
):
    find_edges = ball_hashing._links_in_cells
    shuffled_row_counts = []

    def find_edges_spy(cells_df, *args):
        shuffled_row_counts.append(cells_df.count())
        return find_edges(cells_df, *args)

    monkeypatch.setattr(ball_hashing, "_links_in_cells", find_edges_spy)
    find_hamming_edges(
        spark.range(count).select(xxhash64("id").alias("fingerprint")), radius=3
    )
    assert shuffled_row_counts == [4 * count]
