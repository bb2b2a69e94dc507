"""Test word- and byte-level substring deduplication against brute-force window counts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import repeats
from ebbwatch.llm.anchors import AnchorSelector, AnchorCounter, gram_length
from ebbwatch.llm.arrays import lengths_to_offsets, merge_spans, sliding_hashes
from ebbwatch.llm.batches import rebatch_by_key
from ebbwatch.llm.deep_shallow import rank_suffixes
from ebbwatch.llm.relative_lz import (
    ReferenceBlock,
    duplicate_spans,
    remove_repeated_words,
)
from ebbwatch.llm.repeats import SkewConfig, Block
from ebbwatch.llm.suffix_dedup import remove_repeated_bytes
from ebbwatch.llm.symbols import Bytes, Words
from ebbwatch.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

PARAMETRIZE_REMOVERS = pytest.mark.parametrize(
    "remove", [remove_repeated_words, remove_repeated_bytes]
)
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)


def assert_matches_brute_force(remove, docs, window, **options):
    actual = remove(docs, window, **options).collect()
    assert len(actual) == docs.count()
    if remove is remove_repeated_words:
        texts = [tuple(brute_force.words(row.text)) for row in actual]
        outputs = [
            (row.n_words, tuple(brute_force.words(row.kept_text))) for row in actual
        ]
    else:
        texts = [(row.text or "").encode() for row in actual]
        outputs = [(row.n_bytes, bytes(row.kept_bytes)) for row in actual]
    expected = brute_force.removed_spans(texts, window)
    assert [list(map(tuple, row.removed_spans)) for row in actual] == expected
    assert [row.n_removed for row in actual] == [
        sum(b - a for a, b in s) for s in expected
    ]
    assert outputs == [
        (len(t), brute_force.remove_spans(t, s)) for t, s in zip(texts, expected)
    ]
    return actual


@pytest.mark.parametrize(
    ("remove", "window"), [(remove_repeated_words, 35), (remove_repeated_bytes, 200)]
)
def test_edge_case_rows_and_clashing_columns(spark, remove, window):
    docs = with_clashing_columns(documents(spark, edge_case_rows()), "n_removed")
    actual = assert_matches_brute_force(remove, docs, window)
    assert_clashing_columns_survive(actual)
    assert {row.doc_id for row in actual if row.n_removed} >= {4, 5, 6, 8, 9}


@PARAMETRIZE_REMOVERS
def test_empty_input_returns_empty_result(spark, remove):
    assert remove(documents(spark, [])).collect() == []


@PARAMETRIZE_REMOVERS
@pytest.mark.parametrize("window", [1, 13])
def test_small_alphabet_texts_match_brute_force(spark, as_if_large, remove, window):
    rng = random.Random(window)
    separator = " " if remove is remove_repeated_words else ""
    texts = [separator.join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(60)]
    assert_matches_brute_force(
        remove, documents(spark, enumerate([*texts, "c"])), window
    )


@PARAMETRIZE_REMOVERS
def test_skewed_buckets_are_repartitioned_without_losing_matches(
    spark, as_if_large, remove
):
    texts = [
        f"{random_text(n % 70, 9)} {random_text(-1, 14)} {random_text(1000 + n, 9)}"
        for n in range(90)
    ]
    docs = documents(spark, enumerate([*texts, *[random_text(500, 40)] * 45]))
    assert_matches_brute_force(
        remove, docs, 20, balance=SkewConfig(sample_documents=0, bucket_passages=3)
    )


@PARAMETRIZE_REMOVERS
def test_handles_heavily_duplicated_row(spark, remove):
    records = [(n, random_text(n, 50)) for n in range(200)]
    actual = assert_matches_brute_force(
        remove, documents(spark, [*records, *records[:1] * 100]), 30
    )
    assert [row.doc_id for row in actual if row.n_removed] == [0] * 101


@PARAMETRIZE_REMOVERS
def test_single_occurrence_matches_duplicates_in_another_partition(spark, remove):
    def make_partition(ids):
        texts = [
            (
                n,
                f"{random_text(n, 30)} {random_text(-1, 25)} {random_text(1000 + n, 30)}",
            )
            for n in ids
        ]
        return documents(spark, texts).coalesce(1)

    actual = assert_matches_brute_force(
        remove, make_partition(range(2, 60)).union(make_partition([99])), 20
    )
    assert all(row.n_removed for row in actual)


@pytest.mark.parametrize("is_shuffled", [False, True])
def test_occurrences_are_materialized_unless_row_order_is_deterministic(
    spark, monkeypatch, is_shuffled
):
    materialized_columns = []

    def materialize_spy(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr(repeats, "materialize", materialize_spy)
    texts = [(n, f"{random_text(n, 30)} {random_text(-1, 25)}") for n in range(20)]
    docs = materialize(documents(spark, texts)).filter("doc_id > 2")
    assert_matches_brute_force(
        remove_repeated_words, docs.distinct() if is_shuffled else docs, 20
    )
    assert ("has_company" in materialized_columns) == is_shuffled


def test_removed_spans_can_expand_to_character_boundaries(spark):
    docs = documents(spark, [(1, "1ä-same-é1"), (2, "2Ĥ-same-è2")])
    unaligned_df, aligned_df = (
        remove_repeated_bytes(docs, 8, align).sort("doc_id") for align in (False, True)
    )
    assert [row.kept_bytes for row in unaligned_df.collect()] == [
        b"1\xc3\xa91",
        b"2\xc4\xa82",
    ]
    assert [row.kept_bytes for row in aligned_df.collect()] == [b"11", b"22"]


@PARAMETRIZE_REMOVERS
def test_documents_are_shuffled_only_once(
    spark, sample_folder, as_if_large, capsys, remove
):
    result = remove(spark.read.parquet(f"{sample_folder}/documents.parquet")).select(
        "n_removed"
    )
    result.collect()
    result.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and plan.count("documents.parquet") == 1


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b"a" * 9, b"ab" * 8]),
        min_size=1,
        max_size=30,
    ),
    st.integers(1, 40),
    st.sampled_from([0, 8, 16, 64]),
)
def test_deep_shallow_sort_matches_builtin_sort(chunks, depth, shallow_depth):
    data = b"".join(chunks) + b"z" * depth
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 2, depth, shallow_depth
    )
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("abc", min_size=1, max_size=33), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_lz_factors_and_boundaries_cover_repeated_windows(texts, window):
    words = Words(pa.array([" ".join(text) for text in texts]))
    starts, ends = duplicate_spans(Block(words, None, None), window)
    doc_index = np.searchsorted(words.bounds, starts, "right") - 1
    actual = merge_spans(
        doc_index, starts - words.bounds[doc_index], ends - words.bounds[doc_index]
    )
    expected = brute_force.removed_spans(texts, window)
    assert list(zip(*actual)) == [
        (n, *span) for n, spans in enumerate(expected) for span in spans
    ]


def test_lz_factorization_is_greedy_and_excludes_self_matches():
    texts = ["abcdefg", "abc", "bcdef"]
    ids = np.array([ord(letter) - ord("a") for letter in "".join(texts)])
    starts, lengths = ReferenceBlock(
        ids, lengths_to_offsets([len(text) for text in texts])
    ).factor()
    assert list(zip(starts, lengths))[:3] == [(0, 3), (3, 3), (6, 0)]


def test_anchor_selection_avoids_bucket_skew_from_common_line():
    line = random_text(0, 30)
    texts = Bytes(
        pa.array(
            [
                f"{random_text(n, 40)} {line} {random_text(-n - 500, 40)}"
                for n in range(1, 300)
            ]
        )
    )
    all_hashes = sliding_hashes(texts.values(0, len(texts)), gram_length(200))
    hashes, counts = np.unique(all_hashes, return_counts=True)

    def get_max_bucket_size(is_common):
        passages = AnchorSelector(200, hashes[is_common], counts[is_common]).passages(
            texts
        )
        anchors = np.concatenate([batch.anchor for batch in passages])
        return np.unique(anchors, return_counts=True)[1].max()

    assert get_max_bucket_size(counts < 0) >= 299
    assert get_max_bucket_size(counts > 5) < 30


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(-4, 4), max_size=12), min_size=1, max_size=6))
def test_anchor_counter_is_exact_with_enough_slots_and_never_overcounts(batches):
    anchors = sum(batches, [])
    expected = np.array(
        [anchors[:n].count(anchor) >= 2 for n, anchor in enumerate(anchors)], bool
    )

    def get_seen_twice_mask(counter):
        return np.concatenate(
            [counter.met_twice_before(np.array(b, np.int64)) for b in batches]
        )

    assert (get_seen_twice_mask(AnchorCounter(slots=16)) == expected).all()
    assert (get_seen_twice_mask(AnchorCounter(slots=2)) <= expected).all()


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9), st.integers(1, 9))
def test_rebatch_by_key_never_splits_groups(keys, batch_rows, block_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    blocks = [
        block["key"].to_pylist() for block in rebatch_by_key(batches, "key", block_rows)
    ]
    assert sum(blocks, []) == sorted(keys)
    assert all(
        previous[-1] < current[0] for previous, current in zip(blocks, blocks[1:])
    )
    assert all(block.index(block[-1]) < block_rows for block in blocks)
