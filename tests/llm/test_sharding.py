import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from ebbwatch.llm.sharding import assign_shards, with_hilbert_index, write_shards
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import make_df, rows

DIMENSIONS = ("source", "lang", "n_chars")


def validate_and_group_shards(assigned_rows):
    """Assert that shards and slots follow Hilbert curve order and return rows grouped by shard."""
    sorted_rows = sorted(assigned_rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in assigned_rows
    )
    shards = brute_force.group_by_key(sorted_rows, lambda row: row.shard)
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{n}" for n in range(dimensions)]
    grid = [
        (list(cell), *cell)
        for cell in itertools.product(range(2**bits), repeat=dimensions)
    ]
    cells = make_df(
        spark, grid, ", ".join(["cell array<int>", *(f"{a} long" for a in axes)])
    )
    index, path = zip(
        *rows(with_hilbert_index(cells, axes, bits), "curve_index", "cell")
    )
    assert list(index) == list(range(len(grid)))
    assert all(
        sum(abs(a - b) for a, b in zip(*step)) == 1 for step in itertools.pairwise(path)
    )


def test_shards_are_balanced_with_heavily_duplicated_row(spark, as_if_large, capsys):
    rng = random.Random(2)
    records = [
        (n, "x" * rng.randint(0, 99), rng.choice("abc"), f"s{n % 9}")
        for n in range(667)
    ]
    docs = documents(spark, [*records, *[records[0]] * 334])
    unweighted_shards = validate_and_group_shards(
        assign_shards(docs, DIMENSIONS, 8).collect()
    )
    assert sorted(map(len, unweighted_shards.values())) == [125] * 7 + [126]

    sharded_df = assign_shards(docs, DIMENSIONS, 8, weight="n_chars")
    sizes = [
        sum(row.n_chars for row in shard)
        for shard in validate_and_group_shards(sharded_df.collect()).values()
    ]
    assert len(sizes) == 8 and all(abs(size - sum(sizes) / 8) <= 99 for size in sizes)
    assert rows(sharded_df) == rows(
        assign_shards(docs.repartition(5), DIMENSIONS, 8, "n_chars")
    )
    sharded_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    columns = ("id AS doc_id", "id % 64 AS x", "format_string('%02d', id div 64) AS y")
    grid = spark.range(4096).selectExpr(*columns)
    write_shards(assign_shards(grid, ("x", "y"), 16), str(tmp_path / "shards"))
    files = [
        pq.ParquetFile(file).read().to_pydict() for file in tmp_path.rglob("*.parquet")
    ]
    assert sorted(sum((file["doc_id"] for file in files), [])) == list(range(4096))
    for column, value in (("x", 20), ("y", "41")):
        scanned_files = [
            file for file in files if min(file[column]) <= value <= max(file[column])
        ]
        assert sum(len(file[column]) for file in scanned_files) <= 4096 / 4


def test_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()), "shard", "slot")
    actual = assign_shards(docs, DIMENSIONS, 40, weight="n_chars").collect()
    assert len(actual) == len(edge_case_rows()) and set(
        validate_and_group_shards(actual)
    ) <= set(range(40))
    first_slot, second_slot = sorted(row.slot for row in actual if row.doc_id == 4)
    assert second_slot == first_slot + 1
    assert_clashing_columns_survive(actual)


@pytest.mark.parametrize("records", [[], [(None, None, None, None)] * 2])
def test_empty_or_all_null_input(spark, records):
    sharded_df = assign_shards(
        documents(spark, records), DIMENSIONS, 8, weight="n_chars"
    )
    assert rows(sharded_df, "shard", "slot") == [
        (0, slot) for slot in range(len(records))
    ]
