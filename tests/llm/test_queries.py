"""Test the built-in corpus queries on the sample corpus."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ebbwatch.llm import queries, queries_sql
from tests.llm import brute_force
from tests.support import assert_matches_sql, rows


@pytest.fixture(scope="module")
def texts(sample_folder):
    table = (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


@pytest.mark.parametrize("name", ["substring_dedup", "exact_neighbours"])
def test_query_matches_sql(spark, sample_folder, name):
    result = getattr(queries, name)(spark, sample_folder)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), sample_folder)


def test_suffix_array_dedup(spark, sample_folder, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = [
        (doc_id, len(text), len(text) - len(deduped), len(spans), sha256(deduped))
        for doc_id, text, spans in zip(
            texts, encoded_texts, brute_force.removed_spans(encoded_texts, 200)
        )
        for deduped in [brute_force.remove_spans(text, spans)]
    ]
    assert rows(queries.suffix_array_dedup(spark, sample_folder)) == expected


def test_simhash_groups(spark, sample_folder, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.connected_components(
        list(texts), brute_force.hamming_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    ]
    assert rows(queries.simhash_groups(spark, sample_folder)) == expected


def test_token_counts(spark, sample_folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    expected = [(i, len(texts[i].encode()), n, n > 2048) for i, n in zip(texts, counts)]
    assert rows(queries.token_counts(spark, sample_folder)) == expected


def test_piece_round_trip(spark, sample_folder, texts):
    processor = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in zip(texts, processor.encode(list(texts.values())))
    ]
    assert rows(queries.piece_round_trip(spark, sample_folder)) == expected


def test_quality_grades(spark, sample_folder, texts):
    keep_by_id = dict(
        rows(queries.quality_grades(spark, sample_folder), "doc_id", "keep")
    )
    labels = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    is_correct = [
        keep_by_id[row["doc_id"]] == (row["quality"] > row["toxic"]) for row in labels
    ]
    assert keep_by_id.keys() == texts.keys() and np.mean(is_correct) > 0.97


def test_source_mix(spark, sample_folder, texts):
    mixed = queries.source_mix(spark, sample_folder).collect()
    sizes = {doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in mixed} == sizes
    source_groups = brute_force.group_by_key(mixed, lambda row: row.source).values()
    assert sum(group[0].target for group in source_groups) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for group in source_groups:
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)
        size_error = sum(row.taken for row in group) - group[0].target
        assert abs(size_error) <= max(row.size for row in group) / 2


def test_hilbert_shards(spark, sample_folder, texts):
    result = queries.hilbert_shards(spark, sample_folder)
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes", None)
        for i, text in encoded_texts.items()
    ]
    assert (
        rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard") == expected
    )
    shards, sizes = zip(*rows(result.groupBy("shard").sum("size")))
    assert shards == tuple(range(8))
    assert np.abs(sizes - np.mean(sizes)).max() <= max(row[1] for row in expected)


def test_approximate_neighbours_recall(spark, large_sample_folder):
    table = pq.read_table(f"{large_sample_folder}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], map(np.array, table["embedding"])))
    exact = brute_force.top_k(
        vectors, [n for n in vectors if n % 50 == 0], 5, brute_force.cosine
    )
    actual = rows(
        queries.approximate_neighbours(spark, large_sample_folder), "query_id", "vec_id"
    )
    assert len(actual) == len(exact)
    assert len(set(actual) & {row[::2] for row in exact}) >= 0.97 * len(exact)
