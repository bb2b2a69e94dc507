import random

import pytest
from pyspark.sql.functions import avg

from ebbwatch.llm.mixing import cyclic_weights, mix_sources, explode_copies
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import make_df, rows

# Sorted by code point, nulls last.
SOURCES = ["", "Z", "a", "hot", "é", "\uffff", "\U0001f4c1", None]
WEIGHTS = dict(zip(SOURCES, [3, 1, 2] * 3))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    sources = rng.choices(SOURCES, [1, 4, 6, 14, 3, 2, 5, 4], k=3000)
    records = [
        (n, "w " * rng.randint(1, 60), "en", source) for n, source in enumerate(sources)
    ]
    return documents(spark, records)


def test_weights_cycle_over_sources_in_code_point_order(docs):
    assert dict(rows(cyclic_weights(docs, (3, 1, 2)))) == WEIGHTS


@pytest.mark.parametrize("budget", [0.3, 1.5, 2.5])
def test_each_source_meets_its_target_within_half_a_document(docs, as_if_large, budget):
    mixed_rows = mix_sources(
        docs, cyclic_weights(docs, (3, 1, 2)), budget, length_bias=0.1
    ).collect()
    by_source = brute_force.group_by_key(mixed_rows, lambda row: row.source)
    sizes = {
        s: sum(len(brute_force.words(r.text)) for r in group)
        for s, group in by_source.items()
    }
    assert len(mixed_rows) == 3000
    for source, target in brute_force.allocate_budget(
        sizes, WEIGHTS, budget, 2
    ).items():
        source_rows, full_copies = by_source[source], int(target // sizes[source])
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target, rel=1e-12)
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 30
        assert {row.copies for row in source_rows} <= {
            full_copies,
            min(full_copies + 1, 2),
        }


def test_sampling_depends_on_seed_not_partitioning(docs):
    weights = cyclic_weights(docs, (3, 1, 2))

    def sample_copies(df, seed):
        mixed = mix_sources(df, weights, 0.9, length_bias=0.1, seed=seed)
        return rows(mixed, "doc_id", "copies")

    assert (
        sample_copies(docs, 1)
        == sample_copies(docs.repartition(7), 1)
        != sample_copies(docs, 2)
    )


def test_sampling_probability_reflects_length_bias(spark):
    docs = documents(
        spark, [(n, "w " * (1, 4, 100)[min(n // 2000, 2)]) for n in range(4010)]
    )
    mixed = mix_sources(docs, cyclic_weights(docs, (1,)), budget=0.4, length_bias=0.5)
    observed_rates = dict(rows(mixed.groupBy("size").agg(avg("copies"))))
    odds = {size: observed_rates[size] / (1 - observed_rates[size]) for size in (1, 4)}
    target_rates = {size: 4400 * size**0.5 / 28_000 for size in (1, 4)}
    assert observed_rates[100] == 1
    assert odds[4] / odds[1] == pytest.approx(
        2 * (1 - target_rates[1]) / (1 - target_rates[4]), rel=0.2
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()), "size", "copies")
    weights = [("web", 1.0), (None, 1.0), ("gone", 9.0)]
    mixed = mix_sources(
        docs, make_df(spark, weights, "source string, weight double"), 1.5
    )
    mixed_rows = mixed.collect()
    assert len(mixed_rows) == len(edge_case_rows())
    assert all(row.size == len(brute_force.words(row.text)) for row in mixed_rows)
    assert all(
        row.copies == 0 for row in mixed_rows if row.size == 0 or row.source == "books"
    )
    assert all(row.copies == 2 for row in mixed_rows if row.size and row.source is None)
    assert len({row.copies for row in mixed_rows if row.doc_id == 4}) == 1
    assert explode_copies(mixed).count() == sum(row.copies for row in mixed_rows)
    assert_clashing_columns_survive(mixed_rows)


@pytest.mark.parametrize("records", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus_yields_zero_copies(spark, records):
    docs = documents(spark, records)
    mixed = mix_sources(docs, cyclic_weights(docs, (3, 1, 2)), budget=1.5)
    assert rows(mixed, "target", "copies") == [(0.0, 0)] * len(records)
