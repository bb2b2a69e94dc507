"""Tests for keyed tables, partition overwrites, report files and scratch tables."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from ebbwatch.sources.files import Folder
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.partitions import replace_partitions
from ebbwatch.sources.report_files import read_reports, save_reports
from ebbwatch.sources.scratch import Scratch, create_scratch_folder, get_scratch_root
from tests.support import file_mtimes, sort_rows, make_df, rows

KEY_VALUE_SCHEMA = "key int, value int"


@pytest.mark.parametrize("buckets", [1, 4])
def test_upserts_and_compaction_match_dict_model(spark, tmp_path, buckets):
    rng, keys = random.Random(3), [None, *range(6)]
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        KEY_VALUE_SCHEMA,
        compact_after=3,
        buckets=buckets,
    )
    expected, history = {}, []
    assert rows(table.read()) == []
    for step in range(9):
        upsert_keys = rng.sample(keys, 2)
        upserts = [
            (key, step * 10 + n)
            for key in upsert_keys
            for n in range(rng.randint(1, 2))
        ]
        deletes = [(key, 0) for key in rng.sample(keys, 2)]
        table.upsert(
            make_df(spark, upserts, KEY_VALUE_SCHEMA),
            make_df(spark, deletes, KEY_VALUE_SCHEMA),
        )
        expected |= {
            key: [row for row in upserts if row[0] == key]
            for key, _ in upserts + deletes
        }
        history.append(
            sort_rows(row for key_rows in expected.values() for row in key_rows)
        )
        assert rows(table.read()) == history[-1]

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert rows(reopened.read(version=4)) == history[4]
    keys_df = make_df(spark, [(None,), (2,), (5,)], "key bigint")
    assert rows(reopened.read(matching=keys_df)) == [
        r for r in history[-1] if r[0] in (None, 2, 5)
    ]
    live_files = {
        *table.read().inputFiles(),
        *table.read(table.version - 1).inputFiles(),
    }
    superseded = table.superseded_folders()
    assert superseded and not any(
        folder in file for folder in superseded for file in live_files
    )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    def make_key_value_df(count):
        return spark.range(0, count, 1, 1).selectExpr("id AS key", "hash(id) AS value")

    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, compact_after=1)
    table.replace(make_key_value_df(20_000))
    table.upsert(make_key_value_df(3))
    assert len(list(tmp_path.glob("*-full-*"))) == 1
    table.upsert(make_key_value_df(10_000))
    assert len(list(tmp_path.glob("*-full-*"))) == 2
    assert table.read().count() == 20_000


def test_key_lookup_excludes_superseded_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_df(spark, [(1, 7), (2, 7), (3, 8)], KEY_VALUE_SCHEMA))
    table.upsert(make_df(spark, [(1, 8), (4, 7)], KEY_VALUE_SCHEMA))
    table.upsert(make_df(spark, [(4, 9), (3, 7)], KEY_VALUE_SCHEMA))
    keys_df = make_df(spark, [(1,), (2,), (4,), (4,), (5,)], "key int")
    assert rows(table.read(matching=keys_df)) == [(1, 8), (2, 7), (4, 9)]
    assert rows(table.read(1, matching=keys_df)) == [(1, 8), (2, 7), (4, 7)]


def test_rewriting_same_version_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, [(1, 1)], KEY_VALUE_SCHEMA), version=0)
    for _ in range(2):
        table.upsert(table.read(0).withColumn("value", col("value") + 1), version=1)
    assert rows(table.read()) == [(1, 2)]


def test_last_write_wins_for_same_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, [(1, 1)], KEY_VALUE_SCHEMA), version=0)
    table.replace(make_df(spark, [(9, 9)], KEY_VALUE_SCHEMA), version=1)
    for value in range(4):
        table.upsert(make_df(spark, [(2, value)], KEY_VALUE_SCHEMA), version=1)
        assert rows(table.read()) == [(1, 1), (2, value)]


def test_file_listings_do_not_grow_with_version_history(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA)
    find = Folder.find
    patterns = []
    for version in (99, 100, 9_999, 10_000):
        table.upsert(make_df(spark, [(version, 0)], KEY_VALUE_SCHEMA), version=version)
    counts = [table.read(version).count() for version in (98, 99, 150, 9_999, None)]
    assert counts == [0, 1, 2, 3, 4]
    for version in range(10_100, 12_100, 100):
        table.replace(make_df(spark, [(version, 0)], KEY_VALUE_SCHEMA), version)

    monkeypatch.setattr(
        Folder, "find", lambda *args: patterns.append(args[1]) or find(*args)
    )
    assert rows(table.read()) == [(12_000, 0)]
    assert len(patterns) == 4 and all(
        pattern.startswith("later/") for pattern in patterns
    )


def test_write_without_success_marker_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    writer = make_df(spark, [(1, 99)], KEY_VALUE_SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{tmp_path}/0000000001-full-abandoned")
    assert (table.version, rows(table.read())) == (0, [(1, 1)])
    table.upsert(make_df(spark, [(2, 2)], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [(1, 1), (2, 2)]


def test_overwrites_only_target_partitions_even_with_empty_input(spark, tmp_path):
    retained_day, rerun_day, emptied_day = days = [
        date(1998, month, 1) for month in (1, 2, 3)
    ]

    def overwrite(records, partitions):
        df = make_df(spark, records, "as_of date, segment string")
        return rows(
            replace_partitions(df, str(tmp_path / "table"), "as_of", partitions)
        )

    assert overwrite([], days) == []
    assert spark.read.parquet(str(tmp_path / "table")).columns == ["segment", "as_of"]
    overwrite(
        [
            (retained_day, ""),
            (retained_day, None),
            (rerun_day, "old"),
            (emptied_day, "old"),
        ],
        days,
    )
    mtimes_before = file_mtimes(tmp_path / "table" / f"as_of={retained_day}")
    retained_rows = [(retained_day, ""), (retained_day, None)]
    assert overwrite([(rerun_day, " new ")], [rerun_day, emptied_day]) == [
        *retained_rows,
        (rerun_day, " new "),
    ]
    assert overwrite([], [rerun_day, emptied_day]) == retained_rows
    assert file_mtimes(tmp_path / "table" / f"as_of={retained_day}") == mtimes_before


def test_reports_round_trip_and_rerun_overwrites_same_run_stamp(spark, tmp_path):
    text = "  café \U0001f4c1\r\n\nlast line \n"

    def round_trip(run_stamp, *reports):
        schema = "run_stamp string, c_nationkey bigint, report string"
        reports_df = make_df(
            spark, [(run_stamp, *report) for report in reports], schema
        )
        save_reports(reports_df, str(tmp_path), [run_stamp], ["c_nationkey"])
        saved_df = read_reports(spark, str(tmp_path), {"c_nationkey": "bigint"})
        return rows(saved_df, "run_stamp", "c_nationkey", "report")

    assert round_trip("08-00") == []
    round_trip("08-00", (1, "first"), (2, "only in the first run"))
    round_trip("09-00", (1, "another minute"))
    assert round_trip("08-00", (1, text), (None, "no territory")) == [
        ("08-00", 1, text),
        ("08-00", None, "no territory"),
        ("09-00", 1, "another minute"),
    ]
    file = tmp_path / "run_stamp=08-00" / "c_nationkey=1" / "churn_report_08-00.txt"
    assert file.read_bytes() == f"{text}\n".encode()
    assert round_trip("08-00") == [("09-00", 1, "another minute")]


def test_non_empty_unmanaged_folder_is_not_overwritten(spark, tmp_path):
    (tmp_path / "run_stamp=08-00").mkdir()
    (tmp_path / "run_stamp=08-00" / "part-0").write_text("not ours")
    mtimes_before = file_mtimes(tmp_path)
    reports_df = make_df(spark, [("08-00", "ours")], "run_stamp string, report string")
    with pytest.raises(ValueError, match="is not empty"):
        replace_partitions(reports_df, str(tmp_path), "run_stamp", ["08-00"])
    with pytest.raises(ValueError, match="is not empty"):
        save_reports(reports_df, str(tmp_path), ["08-00"])
    assert file_mtimes(tmp_path) == mtimes_before


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        files = scratch.materialize(spark.range(3)).inputFiles()
        assert files and all(str(checkpoint_dir) in file for file in files)
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_scratch_folder_is_marked_for_deletion_on_exit(spark):
    folder = Folder(spark, create_scratch_folder(spark, "copy"))
    assert folder.file_system.cancelDeleteOnExit(folder.hadoop_path)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=sc, conf={}))


def test_read_by_key_matches_read_with_single_scan(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, buckets=4)
    for batch in (
        [(None, 0), (1, 0), (1, 0), (2, 0), (3, 0), (4, 0), (5, -1)],
        [(None, 1), (2, -1), (3, -1), (4, 1)],
        [(3, None), (4, 2), (4, 2)],
    ):
        table.upsert(make_df(spark, batch, KEY_VALUE_SCHEMA), clearing=col("value") < 0)
    assert rows(table.read_by_key()) == [
        (1, 0),
        (1, 0),
        (3, None),
        (4, 2),
        (4, 2),
        (None, 1),
    ]
    assert all(rows(table.read_by_key(n)) == rows(table.read(n)) for n in range(-1, 3))
    table.read_by_key().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan
