"""Test JSON ingestion with schema inference and evolution, using synthetic files with deliberately malformed lines."""

import os
import time

from nestmill.cli import main
from nestmill.streaming.evolving import unpivot_records, load_json_files
from tests.inputs import assert_rows
from tests.test_recovery import stopped_before_commit_of
from tests.test_warehouse import list_data_files, reopen_warehouse


def test_columns_are_added_and_widened_as_files_arrive(spark, warehouse, tmp_path):
    source_dir = tmp_path / "drop"
    source_dir.mkdir()
    lines = (
        '{"n": 0.12345678901234567890123, "Status": 1, "status": null}',
        "{broken",
        '[7, {"": true}]',
        "[]",
    )
    (source_dir / "a").write_text("\n".join(lines))
    main(
        [
            "load_json_files",
            str(source_dir),
            "--warehouse",
            warehouse.folder,
            "--namespace",
            warehouse.catalog.namespace,
        ]
    )
    expected_dtypes = [
        ("value", "boolean"),
        ("status", "int"),
        ("n", "double"),
        ("status_2", "string"),
    ]
    assert warehouse.catalog.read("records").dtypes[3:] == expected_dtypes
    rejected_df = warehouse.read("stray_values").drop("file_path")
    assert_rows(
        rejected_df, [(3, 0, "not_an_object", "7"), (4, None, "empty_list", None)]
    )

    files_before = list_data_files(warehouse.table("records"))
    (source_dir / "b").write_text('{"pos": "2024-02-29", "n": 2}')
    os.utime(source_dir / "b", (time.time() - 30 * 86400,) * 2)
    assert len(
        load_json_files(
            spark, str(source_dir), reopen_warehouse(warehouse)
        ).inputFiles()
    ) > len(files_before)
    assert not warehouse.table("records").unused_folders()

    (source_dir / "c").write_text(
        '{"n": "many", "Status": 3000000000, "status": ["a"], "": {}}'
    )
    with stopped_before_commit_of("records"):
        load_json_files(spark, str(source_dir), reopen_warehouse(warehouse))
    assert warehouse.catalog.read("records").count() == 3
    assert_rows(
        unpivot_records(
            load_json_files(spark, str(source_dir), reopen_warehouse(warehouse))
        ).select("attr", "column_type", "text_value"),
        [("n", "string", text) for text in ("0.12345678901234567890123", "2", "many")]
        + [
            ("Status", "bigint", "1"),
            ("Status", "bigint", "3000000000"),
            ("status", "json", '["a"]'),
        ]
        + [("", "json", "true"), ("", "json", "{}"), ("pos", "date", "2024-02-29")],
    )
    changes_df = warehouse.read("column_changes").filter("attr = 'n'")
    assert_rows(
        changes_df, [(0, "n", "n", None, "double"), (2, "n", "n", "double", "string")]
    )
