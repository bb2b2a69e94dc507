"""Test the pipeline on the sample corpus plus injected cases, and on edge-case and empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ebbwatch.llm.queries import PIECE_MODEL, tokenizer_path
from ebbwatch.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import rows

PARAMETRIZE_STAGES = pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.STAGES]
)


def test_each_stage_processes_previous_stage_output(spark, sample_folder, tmp_path):
    table, labels = (
        pq.read_table(f"{sample_folder}/{n}.parquet") for n in ("documents", "labels")
    )
    text_by_id = dict(zip(*table.select(["doc_id", "text"]).to_pydict().values()))
    clean_ids = [
        row["doc_id"] for row in labels.to_pylist() if row["quality"] > row["toxic"]
    ]
    first_words, second_words, *_ = (
        text_by_id[n].split() for n in clean_ids if 3000 < len(text_by_id[n]) < 6000
    )
    # Synthetic data: reversed text is not in the corpus, and the insults mark a document as toxic.
    new_text = " ".join(reversed(first_words))
    passage = " ".join(reversed(first_words[:80]))
    other_text = " ".join(reversed(second_words))
    injected = {
        -1: new_text,
        -2: new_text,
        -3: f"{passage} é {other_text}",
        -4: f"{other_text} idiot scum loser",
    }
    extra_rows = [
        dict(doc_id=n, text=t, source="src0", n_chars=len(t))
        for n, t in injected.items()
    ]
    table = pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)])
    pq.write_table(table, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == table.column_names
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs.append(docs.collect())
    filtered, deduped, trimmed, _ = (
        {row.doc_id: row.text for row in output} for output in outputs[:4]
    )
    *_, mixed, encoded = outputs

    assert filtered.keys() & injected.keys() == {-1, -2, -3}
    assert len(filtered.keys() & clean_ids) > 0.97 * len(clean_ids)
    fingerprints = {n: brute_force.simhash(text) for n, text in filtered.items()}
    components = brute_force.connected_components(
        list(fingerprints), brute_force.hamming_pairs(fingerprints, 3)
    )
    assert (
        deduped == {n: filtered[n] for n in components.values()} and -1 not in deduped
    )
    assert (
        passage not in trimmed[-2]
        and trimmed[-3].endswith(other_text)
        and trimmed.keys() <= deduped.keys()
    )
    assert all(
        row.text == trimmed[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed
    )
    input_word_count = sum(len(brute_force.words(text)) for text in trimmed.values())
    mixed_word_count = sum(len(brute_force.words(row.text)) for row in mixed)
    assert mixed_word_count == pytest.approx(1.5 * input_word_count, rel=0.02)
    processor = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    assert len(encoded) == len(mixed)
    assert all(
        r.token_ids == processor.encode(trimmed[r.doc_id]) and r.is_lossless
        for r in encoded
    )

    pipeline_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows(pipeline_df, "doc_id", "ids_sha256") == rows(
        docs, "doc_id", "ids_sha256"
    )


@PARAMETRIZE_STAGES
def test_edge_case_rows_and_clashing_columns(spark, tmp_path, stage):
    labels = {
        "doc_id": [1, 4, 4, 5, 6, 7, 9, None],
        "quality": [1, 1, 1, 1, 1, None, 0, 0],
    }
    pq.write_table(pa.table({**labels, "toxic": [0] * 8}), tmp_path / "labels.parquet")
    output_columns = (
        "keep",
        "size",
        "copies",
        "copy",
        "n_removed",
        "kept_bytes",
        "token_ids",
        "decoded",
    )
    docs = with_clashing_columns(documents(spark, edge_case_rows()), *output_columns)
    result = stage(spark, docs, str(tmp_path))
    actual = result.collect()
    if stage is not corpus_pipeline.encode_pieces:
        assert result.dtypes == docs.dtypes
        assert_clashing_columns_survive(actual)
        assert all(row[name] == name for row in actual for name in output_columns)

    ids = [row.doc_id for row in actual]
    null_text_count, allowed_duplicate_counts = {
        corpus_pipeline.keep_clean: (0, {2}),
        corpus_pipeline.keep_one_of_each_group: (1, {1}),
        corpus_pipeline.cut_repeated_passages: (1, {0}),
        corpus_pipeline.mix_to_weights: (0, {2, 4}),
        corpus_pipeline.encode_pieces: (1, {2}),
    }[stage]
    assert ids.count(1) == null_text_count and ids.count(4) in allowed_duplicate_counts


@PARAMETRIZE_STAGES
def test_empty_input_returns_empty_result(spark, sample_folder, stage):
    assert (
        materialize(stage(spark, documents(spark, []), sample_folder)).collect() == []
    )
