"""Test the job version history (SCD Type 2) against a full pure-Python recomputation from all captures."""

import itertools
import json
from datetime import timedelta

from nestmill.plans.job_history import jobs_as_of, jobs_version_history
from tests.inputs import (
    Inputs,
    assert_rows,
    group_by,
    latest_per_key,
    sound,
    write_tables,
)
from tests.test_jobs import MARCH_START, STORED_JOB_COLUMNS
from tests.test_recovery import stopped_before_commit_of
from tests.test_warehouse import reopen_warehouse


def versions(inputs):
    for job_id, captures in group_by(
        latest_per_key(sound(inputs.postings), "id captured_at"), lambda p: p.id
    ).items():
        sorted_captures = sorted(captures, key=lambda posting: posting.captured_at)
        runs = [
            list(run)
            for _, run in itertools.groupby(
                sorted_captures, lambda posting: posting(STORED_JOB_COLUMNS)
            )
        ]
        start_times = [run[0].captured_at for run in runs]
        for version_no, (run, valid_from, valid_to) in enumerate(
            zip(runs, start_times, [*start_times[1:], None]), start=1
        ):
            yield job_id, version_no, valid_from, valid_to, len(run), *run[0](
                STORED_JOB_COLUMNS
            )[1:]


def test_late_arriving_capture_splits_existing_version_after_restart(
    spark, inputs, warehouse, tmp_path
):
    def make_response(id_offset, day_offset, minimum):
        body = json.dumps([{"id": "watched", "minimum": minimum}])
        return {
            "response_id": 10**15 + id_offset,
            "response": body,
            "captured_at": MARCH_START + timedelta(days=day_offset),
        }

    input_dir = write_tables(
        tmp_path,
        job_responses=[
            *inputs.table("job_responses"),
            make_response(1, 0, 5),
            make_response(2, 2, 5),
        ],
    )
    initial_versions = list(versions(Inputs(input_dir)))
    assert_rows(
        jobs_version_history(spark, input_dir, warehouse, batches=2), initial_versions
    )

    write_tables(
        tmp_path, job_responses=[make_response(3, 1, 6), make_response(4, 1, None)]
    )
    with stopped_before_commit_of("job_history"):
        jobs_version_history(spark, input_dir, reopen_warehouse(warehouse), batches=1)
    assert_rows(warehouse.catalog.read("job_history").drop("bucket"), initial_versions)
    history_df = jobs_version_history(
        spark, input_dir, reopen_warehouse(warehouse), batches=1
    )
    assert_rows(history_df, versions(Inputs(input_dir)))
    snapshot_df = jobs_as_of(history_df, MARCH_START + timedelta(days=1)).filter(
        "id = 'watched'"
    )
    assert_rows(snapshot_df.select("version_no", "minimum"), [(2, None)])
