"""Tests for exports, stored tables and the shared checkpoint directory."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from musterbook import storage
from musterbook.storage import RowCountMismatch, StoredTable, tables
from tests.support import day, make_df, sort_rows, collect_rows, settings, stopping_at

MID_MONTH = day("2022-03-15")
MONTH_END = day("2022-03-31")

NAME_VALUE_SCHEMA = "name string, value string"


@pytest.mark.parametrize("file_format", storage.EXPORT_FORMATS)
def test_export_round_trips_edge_case_labels_and_values(spark, tmp_path, file_format):
    labels = [
        "A/B, C",
        "A B C",
        "a b c",
        "Élan",
        "Èlan",
        "",
        "..",
        "x=%2F",
        "long " * 99,
    ]
    values = [None, "", " padded ", 'a "quote",\r\nand a \\ line', "✓"]
    rows = [(label, value) for label in labels for value in [*values, None]]
    df = make_df(spark, NAME_VALUE_SCHEMA, [*rows, (None, "written nowhere")])
    storage.export_by_group(df, "name", str(tmp_path), MONTH_END, file_format)
    result_df = storage.read_month_folder(
        spark, str(tmp_path), MONTH_END, df.schema, file_format
    )
    assert collect_rows(result_df) == sort_rows((MONTH_END, *row) for row in rows)
    output_dirs = {path.name.lower() for path in tmp_path.glob("March-2022/*/output=*")}
    assert len(output_dirs) == len(labels)


def test_export_overwrites_only_matching_date_and_label_partitions(spark, tmp_path):
    def export_and_read(as_of, rows):
        df = make_df(spark, NAME_VALUE_SCHEMA, rows)
        storage.export_by_group(df, "name", str(tmp_path), as_of)
        return collect_rows(
            storage.read_month_folder(spark, str(tmp_path), as_of, df.schema)
        )

    assert export_and_read(MID_MONTH, []) == []
    export_and_read(MID_MONTH, [("a", "early")])
    export_and_read(MONTH_END, [("a", "old"), ("b", "kept")])
    assert export_and_read(MONTH_END, [("a", "new")]) == [
        (MID_MONTH, "a", "early"),
        (MONTH_END, "a", "new"),
        (MONTH_END, "b", "kept"),
    ]


def test_failed_export_preserves_previous_outputs_and_is_marked_incomplete(
    spark, tmp_path
):
    root = str(tmp_path)
    df = spark.range(9).withColumn("name", F.col("id") % 3)
    storage.export_by_group(df, "name", root, MONTH_END)
    assert storage.is_exported(spark, root, MONTH_END)
    failing_df = df.filter(F.assert_true(F.col("id") < 8, "made-up failure").isNull())
    with pytest.raises(Exception, match="made-up failure"):
        storage.export_by_group(failing_df, "name", root, MONTH_END)
    assert not storage.is_exported(spark, root, MONTH_END)
    assert storage.read_month_folder(spark, root, MONTH_END, df.schema).count() == 9


def test_export_splits_large_group_across_tasks(spark, tmp_path):
    df = spark.range(60_000, numPartitions=6).withColumn("name", F.lit("crowded"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        storage.export_by_group(df, "name", str(tmp_path), MONTH_END)
    assert len(list(tmp_path.glob("*/*/output=crowded-*/part-*"))) > 1


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    df = make_df(
        spark, NAME_VALUE_SCHEMA, [("a", "1"), ("a", "2"), ("b", "1"), (None, "1")]
    )
    table = StoredTable(spark, str(tmp_path), df.schema, key=["name"])
    assert table.read().dtypes == df.dtypes and table.read().isEmpty()
    table.upsert(df, progress=0)
    return table


def test_upsert_replaces_all_rows_with_matching_keys(spark, table):
    snapshot_df = table.read()
    deleted_keys_df = make_df(spark, "name string", [("b",)])
    table.upsert(
        make_df(spark, NAME_VALUE_SCHEMA, [("a", "3"), (None, "2"), ("c", "1")]),
        1,
        deleted_keys_df,
    )
    reopened = StoredTable(spark, table.path)
    assert collect_rows(reopened.read()) == [(None, "2"), ("a", "3"), ("c", "1")]
    assert reopened.has_reached(1) and not reopened.has_reached(2)
    lookup_keys_df = make_df(spark, "name string", [(None,), ("a",), ("a",), ("b",)])
    assert collect_rows(reopened.read(among=lookup_keys_df)) == [
        (None, "2"),
        ("a", "3"),
    ]
    assert snapshot_df.count() == 4


def test_compaction_merges_small_deltas_without_rewriting_large_base(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table.overwrite(
        spark.range(9000).selectExpr("string(id) AS name", "md5(string(id)) AS value")
    )
    base_files = set(table.read().inputFiles())
    table.upsert(
        make_df(spark, NAME_VALUE_SCHEMA, []),
        removed=make_df(spark, "name string", [("2",)]),
    )
    for value in "abc":
        table.upsert(make_df(spark, NAME_VALUE_SCHEMA, [("1", value)]))
    assert collect_rows(table.read().filter("name IN ('1', '2')")) == [("1", "c")]
    assert table.read().count() == 8999 and table.progress == 0
    current_files = set(table.read().inputFiles())
    assert (
        base_files < current_files
        and len({Path(file).parent for file in current_files}) == 3
    )
    assert len(table.unused_folders()) == 5


def test_opening_table_with_mismatched_schema_raises(spark, table):
    with pytest.raises(ValueError, match="other columns or another key"):
        StoredTable(spark, table.path, spark.range(1).schema, key=["name"])


def test_write_is_not_committed_after_interruption_or_row_count_mismatch(spark, table):
    expected = collect_rows(table.read())
    updates_df = make_df(spark, NAME_VALUE_SCHEMA, [("a", "9")])
    with stopping_at("publish_text"):
        table.upsert(updates_df, progress=1)
    with pytest.raises(RowCountMismatch, match="wrote 1 of 2 rows"):
        table.overwrite(updates_df, expected_rows=2)
    reopened = StoredTable(spark, table.path)
    assert (collect_rows(reopened.read()), reopened.progress) == (expected, 0)


def test_upsert_from_stale_snapshot_raises(spark, table):
    updates_df = make_df(spark, NAME_VALUE_SCHEMA, [("a", "9")])
    StoredTable(spark, table.path).upsert(updates_df)
    with pytest.raises(FileExistsError):
        table.upsert(updates_df)


def test_append_requires_unkeyed_table_and_upsert_requires_key(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    df = make_df(spark, NAME_VALUE_SCHEMA, [("a", "1")])
    unkeyed_table = StoredTable(spark, str(tmp_path / "plain"), df.schema)
    for _ in range(4):
        unkeyed_table.append(df)
    assert collect_rows(unkeyed_table.read()) == [("a", "1")] * 4
    with pytest.raises(ValueError, match="has no key"):
        unkeyed_table.upsert(df)
    with pytest.raises(ValueError, match="has a key"):
        table.append(df)
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "nothing"))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert collect_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_single_key_lookup_prunes_other_buckets(spark, tmp_path, capsys):
    df = spark.range(200).withColumn("value", F.lit("old"))
    table = storage.StoredTable(
        spark, str(tmp_path), df.schema, ["id"], storage.Buckets("id")
    )
    table.upsert(df)
    table.upsert(df.filter("id % 2 = 1").withColumn("value", F.lit("new")))
    result_df = storage.StoredTable(spark, str(tmp_path)).read(
        among=make_df(spark, "id int", [(7,)])
    )
    result_df.explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert scans and all(
        re.search(r"PartitionFilters: .*key_bucket#\d+ = ", scan) for scan in scans
    )
    assert collect_rows(result_df) == [(7, "new")] and table.read().count() == 200


def test_lookup_of_100_keys_skips_most_files_in_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage.tables, "ROWS_PER_BUCKET", 10)
    df = spark.range(4000)
    buckets = storage.Buckets.for_rows("id", 4000)
    table = storage.StoredTable(spark, str(tmp_path), df.schema, ["id"], buckets)
    table.upsert(df)
    matching_files_df = table.read().filter("id < 100").select(F.input_file_name())
    required_buckets = {name.split("/")[-2] for (name,) in matching_files_df.collect()}
    pruned_files = [
        path
        for path in tmp_path.rglob("part-*")
        if path.parent.name not in required_buckets
    ]
    for path in pruned_files:
        path.write_text("made-up damage, which a reader would stumble over")
    assert len(pruned_files) > 3 * len(required_buckets)
    assert collect_rows(table.read(among=spark.range(100))) == collect_rows(
        spark.range(100)
    )


def test_sorted_scratch_tables_join_without_shuffle_and_are_cleaned_up(spark, capsys):
    initial_tables = spark.catalog.listTables()
    with storage.Scratch(spark) as scratch:
        left_df, right_df = (
            scratch.sorted_table(spark.range(n), "id", buckets=3) for n in (50, 20)
        )
        joined_df = left_df.join(right_df.hint("merge"), "id")
        joined_df.explain()
        assert "Exchange" not in capsys.readouterr().out and joined_df.count() == 20
        scratch_files = left_df.inputFiles() + scratch.table(joined_df).inputFiles()
    assert scratch_files and not any(
        storage.files.exists(spark, path) for path in scratch_files
    )
    assert spark.catalog.listTables() == initial_tables
