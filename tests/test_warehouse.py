"""Tests for warehouse tables, catalog entries, exports and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nestmill.functions.parsing import parse
from nestmill.functions.readers import as_int
from nestmill.session import scratch_path
from nestmill.sources.exports import Export
from nestmill.sources.filesystem import Files
from nestmill.sources.warehouse import Batch, Warehouse
from tests import awkward
from tests.inputs import assert_rows
from tests.spies import rows_written, written_frames


def ids(*values):
    return [(value,) for value in values]


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.folder, warehouse.catalog.namespace)


def list_data_files(table):
    return set(Path(table.folder.removeprefix("file:")).rglob("*.parquet"))


def test_batch_append_is_idempotent_across_runs(spark, warehouse):
    warehouse.table("t").append(spark.range(2), Batch("feed", 1))
    table = reopen_warehouse(warehouse).table("t")
    table.append(spark.range(2), Batch("feed", 1))
    table.append(spark.range(5, 6), Batch("feed", 2))
    table.append(spark.range(7, 8), Batch("other", 1))
    assert_rows(table.read(), ids(0, 1, 5, 7))
    assert_rows(warehouse.catalog.read("t"), ids(0, 1, 5, 7))

    table.compact()
    assert table.has(Batch("feed", 2))
    assert_rows(warehouse.catalog.read("t"), ids(0, 1, 5, 7))


def test_failed_update_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(4))
    with pytest.raises(Exception, match="stopped"):
        table.update(
            lambda df: df.selectExpr("if(id = 3, raise_error('stopped'), 0) AS id")
        )
    assert_rows(reopen_warehouse(warehouse).read("t"), ids(0, 1, 2, 3))
    assert_rows(warehouse.catalog.read("t"), ids(0, 1, 2, 3))


def test_concurrent_write_conflict_fails_second_commit(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(1))

    def append_concurrently(df):
        reopen_warehouse(warehouse).table("t").append(
            spark.range(9, 10), Batch("rival")
        )
        return df

    with pytest.raises(FileExistsError):
        table.update(append_concurrently)
    assert_rows(table.read(), ids(0, 9))


def test_views_reflect_table_changes_and_are_dropped_with_tables(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(3))
    warehouse.catalog.save_view("doubled", "SELECT id * 2 AS id FROM {t}")
    table.delete(F.col("id") == 1)
    assert_rows(warehouse.catalog.read("doubled"), ids(0, 4))

    warehouse.drop_all()
    assert warehouse.table_names() == []
    assert [
        t.name
        for t in spark.catalog.listTables(warehouse.catalog.namespace)
        if not t.isTemporary
    ] == []


def test_tables_can_be_registered_in_another_catalog_namespace(spark, warehouse):
    warehouse.table("t").replace(spark.range(2))
    other_warehouse = Warehouse(
        spark, warehouse.folder, f"{warehouse.catalog.namespace}_again"
    )
    other_warehouse.register_tables()
    assert_rows(other_warehouse.catalog.read("t"), ids(0, 1))


def test_added_columns_read_as_null_without_rewriting_files(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(1))
    files_before = list_data_files(table)
    for _ in range(2):
        table.add_columns("note string")
    assert_rows(table.read(), [(0, None)])
    assert list_data_files(table) == files_before


def test_delete_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("t", partition_by="part")
    table.replace(spark.range(6).selectExpr("CAST(id % 3 AS int) AS part", "id"))
    files_before = list_data_files(table)
    table.delete((F.col("part") == 0) | (F.col("id") == 1))
    assert_rows(table.read(), [(1, 4), (2, 2), (2, 5)])
    assert {path.parent.name for path in list_data_files(table) - files_before} == {
        "part=1"
    }


def test_delete_by_partition_column_is_metadata_only(spark, warehouse):
    table = warehouse.table("t", partition_by="part")
    table.replace(spark.range(8).selectExpr("CAST(id % 4 - 1 AS int) AS part", "id"))
    for path in list_data_files(table):
        if path.parent.name == "part=-1":
            # Deliberately corrupt the file so that any read of this partition fails.
            path.write_bytes(b"no Parquet")
    with written_frames() as written_dfs:
        table.delete(F.nullif("part", F.lit(0)) < 2)
        table.delete(F.col("part") > 9)
    assert not written_dfs
    for df in (table.read(), warehouse.catalog.read("t")):
        assert_rows(df, [(0, 1), (0, 5), (2, 3), (2, 7)])
    table.delete(F.col("part") >= 0)
    assert table.read().isEmpty()


def test_delete_by_non_partition_column_keeps_other_rows_in_partition(spark, warehouse):
    table = warehouse.table("t", partition_by="part")
    table.replace(
        spark.createDataFrame([(0, 1), (0, 1), (0, None), (1, 2)], "part int, id int")
    )
    table.delete(F.col("id") == 1)
    assert_rows(table.read(), [(0, None), (1, 2)])


def test_run_removes_only_its_own_stale_directories(spark, warehouse):
    warehouse.table("t").replace(spark.range(1))
    table = reopen_warehouse(warehouse).table("t")
    previous_run_files = list_data_files(table)
    for _ in range(3):
        table.replace(spark.range(1))
    assert len(table.unused_folders()) == 2
    table.drop()
    assert list_data_files(table) == previous_run_files


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse, tmp_path):
    spark.range(2).write.saveAsTable(warehouse.catalog.name_of("theirs"))
    other_warehouse = Warehouse(
        spark, str(tmp_path / "elsewhere"), warehouse.catalog.namespace
    )
    with pytest.raises(ValueError, match="not an external table"):
        other_warehouse.table("theirs").replace(spark.range(1))
    assert_rows(warehouse.catalog.read("theirs"), ids(0, 1))


def test_stored_json_distinguishes_integers_from_decimals(spark, warehouse):
    json_df = spark.createDataFrame(
        [("5",), ("5.0",), ("7.5",)], "text string"
    ).coalesce(1)
    warehouse.table("t").replace(json_df.select(parse(F.col("text")).alias("value")))
    assert_rows(warehouse.read("t").select(as_int(F.col("value"))), ids(5, None, None))


def test_export_overwrites_previous_export_and_round_trips(spark, tmp_path):
    export = Export(spark, str(tmp_path / "export"))
    export.write_csv(spark.range(3))
    rows = [
        (text, text) for text in [*awkward.TEXTS, "\r", "\n", '\\"', "\\N", "\t", None]
    ]
    export.write_csv(spark.createDataFrame(rows, "first string, last string"))
    assert_rows(export.read_csv("first string, last string"), rows)
    assert all(
        path.read_text().startswith("first,last")
        for path in (tmp_path / "export").rglob("*.csv")
    )


def test_failed_final_rename_preserves_previous_export(spark, tmp_path, monkeypatch):
    export = Export(spark, str(tmp_path / "export"))
    original_rename = Files.rename
    export.write_csv(spark.range(2))

    def fail_on_draft_rename(files, path, new_path):
        if ".draft-" in path:
            raise OSError("stopped")
        original_rename(files, path, new_path)

    monkeypatch.setattr(Files, "rename", fail_on_draft_rename)
    with pytest.raises(OSError, match="stopped"):
        export.write_csv(spark.range(5))
    assert_rows(export.read_csv("id bigint"), ids(0, 1))


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Export(spark, str(tmp_path)).write_csv(spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_repeated_appends_keep_directory_count_bounded(spark, warehouse, monkeypatch):
    monkeypatch.setattr("nestmill.sources.warehouse._MOST_FOLDERS", 4)
    table = warehouse.table("t")
    for batch_id in range(11):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), Batch("feed", batch_id))
        assert len({Path(name).parent for name in table.read().inputFiles()}) <= 4
    assert_rows(warehouse.catalog.read("t"), ids(*range(11)))


def test_repeated_appends_keep_write_amplification_bounded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("nestmill.sources.warehouse._MOST_FOLDERS", 2)
    table = warehouse.table("t")
    df = spark.range(0, 2000, 1, 1)
    with rows_written(spark) as written_counts:
        for batch_id in range(20):
            table.append(
                df.select(F.xxhash64("id", F.lit(batch_id)).alias("id")),
                Batch("feed", batch_id),
            )
    assert table.read().distinct().count() == 40_000
    assert written_counts["t"] <= 5 * 40_000


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "x")


def test_merge_moves_keys_between_partitions_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    def get_max_part_per_key(df):
        return df.groupBy("key").agg(F.max("part").alias("part"))

    table = warehouse.table("t", partition_by="part")
    table.merge(
        spark.sql("VALUES ('a', 1), (NULL, 2), ('c', 2) AS t(key, part)"),
        ["key"],
        get_max_part_per_key,
        Batch("feed", 1),
    )
    files_before = list_data_files(table)
    table.merge(
        spark.sql("VALUES (NULL, 3), ('d', 3) AS t(key, part)"),
        ["key"],
        get_max_part_per_key,
        Batch("feed", 2),
    )
    assert_rows(table.read(), [("a", 1), ("c", 2), (None, 3), ("d", 3)])
    assert {path.parent.name for path in list_data_files(table) - files_before} == {
        "part=2",
        "part=3",
    }


def test_compaction_parallelizes_sort_of_many_narrow_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("nestmill.sources.warehouse._RANGE_ROWS", 200, raising=False)
    table = warehouse.table("t", sort_by=["id"])
    for batch_id in range(4):
        table.append(spark.range(batch_id, 400, 4), Batch("feed", batch_id))
    table.compact()
    assert len(table.file_sizes()) == 2
    assert_rows(table.read(), ids(*range(400)))
