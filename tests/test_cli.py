"""Tests for the command-line interface."""

import pytest

from nestmill.cli import discover_jobs, main
from nestmill.sources.warehouse import Warehouse
from tests.inputs import assert_rows
from tests.test_people import merged_people


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert {"rebuild_all_tables", "stream_key_drift"} <= set(discover_jobs())
    assert all(name in help_text for name in discover_jobs())


def test_job_accepts_options_and_writes_output(spark, inputs, tmp_path):
    warehouse_path = str(tmp_path / "tables")
    output_path = str(tmp_path / "result")
    main(
        [
            "people_merge_attributes",
            inputs.folder,
            "--warehouse",
            warehouse_path,
            "--batches",
            "1",
            "--output",
            output_path,
        ]
    )
    assert_rows(spark.read.parquet(output_path), merged_people(inputs.persons))
    assert Warehouse(spark, warehouse_path, "nestmill").table_names() == [
        "merged_people",
        "person_attributes",
    ]
