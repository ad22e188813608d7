"""Tests for batch tables with exactly-once write semantics."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextread.sources import batch_tables, files
from nextread.sources.batch_tables import AppendTable, KeyedTable
from tests.support import create_df, stop_at_commit, collect_sorted

SCHEMA = "key bigint, value bigint"


def add(table, batch_id, rows):
    total = F.sum("value").alias("value")
    table.merge(
        batch_id,
        create_df(table.spark, rows, SCHEMA),
        total,
        delete_where=col("value") == 0,
    )


def test_merge_applies_inserts_updates_and_deletes_exactly_once(spark, tmp_path):
    add(KeyedTable(spark, tmp_path, SCHEMA, ["key"]), "first", [(1, 1), (2, 1), (3, 1)])
    for _ in range(2):
        table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
        add(table, "second", [(2, 5), (3, -1), (4, 2), (4, 2)])
    assert collect_sorted(table.read()) == [(1, 1), (2, 6), (4, 4)]
    assert collect_sorted(table.read_before("second")) == [(1, 1), (2, 1), (3, 1)]
    actions = collect_sorted(table.audit("second").select("key", "action"))
    assert actions == [(1, "kept"), (2, "updated"), (3, "deleted"), (4, "inserted")]


def test_uncommitted_batch_is_invisible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    add(table, "first", [(1, 1)])
    with stop_at_commit(tmp_path.name, 1):
        add(table, "second", [(1, 10)])
    reopened = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    assert collect_sorted(reopened.read()) == [(1, 1)]
    add(reopened, "second", [(1, 10)])
    assert collect_sorted(reopened.read()) == [(1, 11)]


def get_input_folders(df):
    return {Path(path).parent for path in df.inputFiles()}


def test_rebucketing_on_table_growth_preserves_all_changes(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], bucket_rows=1)
    expected = Counter()
    batches = [{1: 1, 2: 1, 3: 1}, {1: -1}, {1: 7}, {2: -1, 4: 1}, {3: -1}, {}, {4: 2}]
    for batch_number, deltas in enumerate(batches):
        add(table, str(batch_number), list(deltas.items()))
        expected.update(deltas)
    assert dict(table.read().collect()) == +expected
    actions = collect_sorted(table.audit("3").select("key", "action"))
    assert actions == [(1, "kept"), (2, "deleted"), (3, "kept"), (4, "inserted")]
    active_folders = {folder.parent.name for folder in get_input_folders(table.read())}
    unused_folders = {
        path.name for path in (tmp_path / "data").iterdir()
    } - active_folders
    assert {Path(path).name for path in table.superseded_folders()} == unused_folders


def test_single_key_batch_reads_and_rewrites_one_bucket(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], bucket_rows=25)
    scanned = set()
    table.load("all", spark.range(200).selectExpr("id AS key", "1 AS value"))
    before = get_input_folders(table.read())
    original_scan = table._scan
    with monkeypatch.context() as patch:
        patch.setattr(
            table, "_scan", lambda parts: scanned.update(parts) or original_scan(parts)
        )
        add(table, "one", [(7, 2)])
    assert (
        len(before),
        len(scanned),
        len(get_input_folders(table.read()) - before),
    ) == (8, 1, 1)
    matched_df = table.read(matching=spark.range(7, 8).selectExpr("int(id) AS key"))
    assert (
        collect_sorted(matched_df) == [(7, 3)]
        and len(get_input_folders(matched_df)) == 1
    )
    assert (
        collect_sorted(table.changed_keys("one")) == [(7,)]
        and table.read().count() == 200
    )


def count_rows_written(table, batch_number):
    (folder,) = Path(table.path, "data").glob(f"{batch_number:09d}-*")
    return table.spark.read.parquet(str(folder)).count()


def test_small_batch_spanning_many_buckets_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], bucket_rows=21_000)
    table.load("all", spark.range(500_000).selectExpr("id AS key", "1 AS value"))
    add(table, "few", [(key, 2) for key in range(499_900, 500_100)])
    assert count_rows_written(table, 1) == 200
    assert collect_sorted(table.read().groupBy("value").count()) == [
        (1, 499_900),
        (2, 100),
        (3, 100),
    ]


def test_patches_preserve_all_changes_and_are_compacted(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, tmp_path, SCHEMA, ["key"], bucket_rows=190, rewrite_rows=0
        )

    keys, rng = [None, *range(12)], random.Random(0)
    expected = Counter(dict.fromkeys([None, *range(200)], 1))
    open_table().load("all", create_df(spark, list(expected.items()), SCHEMA))
    for batch_number, batch_size in enumerate([13, 2, 2, 5, 1]):
        previous_snapshot = dict(+expected)
        deltas = {
            key: rng.choice([1, -expected[key]]) for key in rng.sample(keys, batch_size)
        }
        add(open_table(), str(batch_number), list(deltas.items()))
        expected.update(deltas)
        assert sorted(open_table().read().collect(), key=str) == sorted(
            create_df(spark, list((+expected).items()), SCHEMA).collect(), key=str
        )
    table = open_table()
    assert 2 < len(get_input_folders(table.read())) <= 6
    assert dict(table.read_before("4").collect()) == previous_snapshot
    add(table, "large", [(key, 1) for key in range(20, 200)])
    expected.update(range(20, 200))
    assert dict(table.read().collect()) == +expected
    assert count_rows_written(table, 6) == len(+expected)


def test_patch_upserts_and_deletes_apply_to_all_read_paths(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], rewrite_rows=0)
    table.load("all", spark.range(50).selectExpr("id AS key", "1 AS value"))
    table.upsert(
        "few", create_df(spark, [(1, 5), (2, 0), (70, 7)], SCHEMA), col("value") == 0
    )
    keys_df = create_df(spark, [(0,), (1,), (2,), (70,)], "key bigint")
    assert count_rows_written(table, 1) == 3
    assert collect_sorted(table.read(matching=keys_df)) == [(0, 1), (1, 5), (70, 7)]
    assert collect_sorted(table.changed_keys("few")) == [(1,), (70,)]
    actions = collect_sorted(
        table.audit("few").filter("action != 'kept'").select("key", "action")
    )
    assert actions == [(1, "updated"), (2, "deleted"), (70, "inserted")]


def test_manifest_size_is_bounded_and_replayed_batches_are_skipped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "_BATCHES_PER_MANIFEST", 2)
    for day in [*range(5), 0, 2, 4]:
        table = AppendTable(spark, tmp_path, SCHEMA)
        table.append(f"day/{day}", create_df(spark, [(day, 1)], SCHEMA))
    assert table.batches == [f"day/{day}" for day in range(5)] and not table.has(
        "day/5"
    )
    assert collect_sorted(table.read()) == [(day, 1) for day in range(5)]
    assert (
        collect_sorted(table.read_before("day/1")) == [(0, 1)]
        and not table.superseded_folders()
    )
    manifest = json.loads((tmp_path / "commits" / "000000004.json").read_text())
    assert (len(manifest["batches"]), len(manifest["parts"])) == (2, 2)


def test_timestamp_lookup_reads_only_the_bucket_for_that_day(spark, tmp_path):
    hourly_df = spark.range(-500, 500).selectExpr(
        "timestamp_seconds(3600 * id) AS time", "id AS value"
    )
    table = KeyedTable(spark, tmp_path, hourly_df.schema, ["time"], bucket_rows=100)
    table.load("all", hourly_df)
    matched_df = table.read(
        matching=hourly_df.filter("value IN (-24, -7, -1)").select("time")
    )
    assert collect_sorted(matched_df.select("value")) == [(-24,), (-7,), (-1,)]
    assert len(get_input_folders(matched_df)) == 1


def test_opening_a_table_reads_one_manifest(spark, tmp_path, monkeypatch):
    for batch_number in range(5):
        AppendTable(spark, tmp_path, SCHEMA).append(
            str(batch_number), create_df(spark, [(1, 1)], SCHEMA)
        )
    calls, original_read = [], files.read_json
    monkeypatch.setattr(
        files, "read_json", lambda *args: calls.append(args) or original_read(*args)
    )
    assert AppendTable(spark, tmp_path, SCHEMA).read().count() == 5 and len(calls) == 1


def test_concurrent_writer_fails_instead_of_overwriting_a_commit(spark, tmp_path):
    first_writer, second_writer = (
        AppendTable(spark, tmp_path, SCHEMA) for _ in range(2)
    )
    first_writer.append("ours", create_df(spark, [(1, 1)], SCHEMA))
    with pytest.raises(FileExistsError):
        second_writer.append("theirs", create_df(spark, [(2, 2)], SCHEMA))
    assert collect_sorted(AppendTable(spark, tmp_path, SCHEMA).read()) == [(1, 1)]
