import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from ebbwatch.llm.bit_code_search import BitCoder, nearest_by_cosine
from ebbwatch.llm.kd_search import MIN_SCORE, KdTree, largest_inner_products
from ebbwatch.llm.vector_blocks import BlockSizes, TopK, as_matrix, search_in_blocks
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df

SMALL_BLOCKS = BlockSizes(row_bytes=4000, query_bytes=1000)
MULTI_PASS_BLOCKS = BlockSizes(row_bytes=20_000, query_bytes=8000)
INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def table(spark, records):
    vectors_df = make_df(
        spark, records, "vec_id long, embedding array<float>"
    ).repartition(3)
    return with_clashing_columns(vectors_df, "query_id", "code")


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def random_vectors(count, dim, copies=0):
    vectors = (
        np.random.default_rng(dim).standard_normal((count, dim)).astype(np.float32)
    )
    vectors[:copies] = vectors[0]
    return dict(enumerate(vectors.astype(np.float64)))


@pytest.mark.parametrize("width", [2, 16])
def test_kd_tree_search_is_exact_with_many_duplicate_vectors(spark, width):
    vectors = {n: v / 16 for n, v in random_vectors(600, width, copies=200).items()}
    vectors_df = table(spark, [(n, v.tolist()) for n, v in vectors.items()])
    queries_df = vectors_df.filter(col("vec_id") % 20 == 0)
    result = largest_inner_products(vectors_df, queries_df, 20, 64, 25, 4, SMALL_BLOCKS)
    expected = brute_force.top_k(
        vectors, range(0, 600, 20), 20, brute_force.integer_product
    )
    assert collect_sorted(result) == expected


def test_kd_tree_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, -0.01]),
        (1, [1.0, -0.01]),
        (1, [2.0, 0.0]),
        (2, [0.5]),
        (3, []),
    ]
    valid_rows.append((4, [2.0**24, 2.0**24 - 1]))
    invalid_rows = [
        *enumerate([*INVALID_VECTORS, [1e30, 0.0]], start=10),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(spark, [*valid_rows, *invalid_rows])
    vectors = {1: [1.0, -0.01], 2: [0.5, 0], 3: [0, 0], 4: [2.0**24, 2.0**24 - 1]}
    vectors = {n: np.array(v) for n, v in vectors.items()}
    expected = brute_force.top_k(
        vectors, list(vectors), 20, brute_force.integer_product
    )
    assert (
        collect_sorted(largest_inner_products(vectors_df, vectors_df, 20)) == expected
    )


def test_bounding_boxes_and_propagated_threshold_prune_most_leaves():
    points = np.random.default_rng(0).integers(-(2**30), 2**30, (8192, 3))
    ids, queries = np.arange(8192), points[:50]
    top_k = TopK(ids[:50], 5, MIN_SCORE)
    first_tree, second_tree = (
        KdTree(ids[mask], points[mask], 16) for mask in (ids < 4096, ids >= 4096)
    )
    assert first_tree.search(queries, top_k) < 0.05 * 50 * 256
    assert second_tree.search(queries, top_k) < second_tree.search(
        queries, TopK(ids[:50], 5, MIN_SCORE)
    )
    expected = brute_force.top_k(
        dict(enumerate(points)), range(50), 5, lambda a, b: int(a @ b)
    )
    assert [tuple(row.values()) for row in top_k.table().to_pylist()] == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_top_k_keeps_row_at_threshold_for_id_tiebreak():
    top_k = TopK(np.array([0]), 3, MIN_SCORE, floors=np.array([7]))
    top_k.offer(np.zeros(3, int), np.array([1, 2, 3]), np.array([6, 7, 8]))
    assert top_k.kth(np.array([0])).tolist() == [7]
    assert top_k.table()["vec_id"].to_pylist() == [3, 2]


def test_later_passes_prune_rows_below_current_kth_score(spark):
    num_vectors = 4000
    num_blocks = 200
    k = 5
    query_ids = range(10)
    points = np.random.default_rng(2).integers(-1000, 1000, (num_vectors, 4))
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "vec_id long, vector array<long>"
    )
    candidate_count = spark.sparkContext.accumulator(0)

    def scan_block(block, query_vectors, top_k):
        scores = query_vectors @ as_matrix(block["vector"], 4).T
        query_index, row_index = np.indices(scores.shape).reshape(2, -1)
        top_k.offer(query_index, block["vec_id"].to_numpy()[row_index], scores.ravel())
        candidate_count.add(len(top_k.table()))

    block_sizes = BlockSizes(
        row_bytes=points.nbytes // num_blocks, query_bytes=points[:3].nbytes
    )
    queries_df = vectors_df.filter(col("vec_id").isin(*query_ids))
    result = collect_sorted(
        search_in_blocks(vectors_df, queries_df, k, scan_block, MIN_SCORE, block_sizes)
    )
    assert result == brute_force.top_k(
        dict(enumerate(points)), query_ids, k, lambda a, b: int(a @ b)
    )
    assert candidate_count.value < 0.25 * num_blocks * len(query_ids) * k


@pytest.mark.parametrize(
    ("width", "shift", "blocking"),
    [
        (3, 0, BlockSizes()),
        (64, 0, BlockSizes()),
        (100, 2, BlockSizes()),
        (64, 0, MULTI_PASS_BLOCKS),
    ],
)
def test_bit_code_search_has_high_recall_and_exact_scores(
    spark, width, shift, blocking
):
    vectors = random_vectors(1500, width, copies=500)
    vectors = {
        n: (v + shift).astype(np.float32).astype(np.float64) for n, v in vectors.items()
    }
    vectors_df = table(spark, [(n, v.tolist()) for n, v in vectors.items()])
    queries_df = vectors_df.filter(col("vec_id") % 25 == 0)
    result = collect_sorted(
        nearest_by_cosine(vectors_df, queries_df, 5, blocking=blocking)
    )
    expected = brute_force.top_k(vectors, range(0, 1500, 25), 5, brute_force.cosine)
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    true_positives = {row[::2] for row in result} & {row[::2] for row in expected}
    assert len(true_positives) >= 0.97 * len(expected)
    assert [row[2] for row in result[:10]] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4]
    for query_id, _, vec_id, score in result:
        assert (
            abs(score - brute_force.cosine(vectors[query_id], vectors[vec_id])) < 1e-14
        )


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    vectors, queries = rng.standard_normal((2, 300, 128))
    coder = BitCoder(np.zeros(128), np.linalg.qr(rng.standard_normal((128, 128))).Q)
    code, gain, deviation = coder.encode(vectors).flatten()
    assert len(code[0].as_py()) == 16
    cosines = [
        [brute_force.cosine(query, vector) for vector in vectors] for query in queries
    ]
    errors = (
        coder.estimate(queries, code, gain.to_numpy()) - cosines
    ) / deviation.to_numpy()
    assert abs(errors.mean()) < 0.02 and (errors < -2.5).mean() < 0.01


def test_cosine_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3.0]),
        (3, [0.0, 1e-30]),
        (4, [-1e30, 0.0]),
    ]
    invalid_rows = [
        *enumerate([*INVALID_VECTORS, [], [0.0, -0.0]], start=10),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(spark, [*valid_rows, *invalid_rows])
    result = collect_sorted(
        nearest_by_cosine(vectors_df, vectors_df, 5, blocking=BlockSizes(16, 16))
    )
    assert result[:3] == [(1, 1, 2, 1.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)]
    assert len(result) == 12


@pytest.mark.parametrize("search", [largest_inner_products, nearest_by_cosine])
def test_empty_or_single_row_input_returns_empty_result(spark, search):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0, 2.0])])
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert search(vectors_df, queries_df, 5).collect() == []
