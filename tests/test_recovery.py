"""Tests that interrupted, resumed and incremental runs produce the same tables as a single full run."""

import itertools
import json
import random
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import pytest

from nestmill.plans import job_pay, job_upkeep, landing, people, weather_upkeep
from nestmill.plans.rebuild import rebuild_all_tables
from nestmill.sources.catalog import Catalog
from nestmill.sources.filesystem import Files
from nestmill.sources.inputs import stream_table
from nestmill.streaming import documents, jobs, runner, weather
from nestmill.streaming.people import stream_people_files
from tests import json_model as model
from tests.inputs import assert_rows, collect_rows, sound, write_tables
from tests.test_exploration import key_catalogue
from tests.test_jobs import MARCH_START, location_offers, expected_upserted_jobs
from tests.test_people import TYPED_COLUMNS, merged_people
from tests.test_searches import daily_matches
from tests.test_warehouse import reopen_warehouse
from tests.test_weather import (
    distinct_readings,
    group_forecast_conditions,
    hourly_figures,
    latest_readings,
)


@contextmanager
def stopped_before_commit_of(table, skip=0):
    """Inject a failure just before a commit to the table, after ``skip`` successful commits, and expect it to raise."""
    original_publish = Files.publish_text
    commit_attempts = []

    def publish_or_fail(files, path, text):
        if f"/{table}/_commits/" in path:
            commit_attempts.append(path)
            if len(commit_attempts) > skip:
                raise RuntimeError("stopped for the test")
        original_publish(files, path, text)

    with patch.object(Files, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def list_staging_tables(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("staging-*"))


def count_commits(warehouse, section, table):
    return len(
        list(
            Path(
                warehouse.folder.removeprefix("file:"), section, table, "_commits"
            ).glob("*.json")
        )
    )


def test_rebuild_skips_completed_tables_on_resume(spark, inputs, warehouse):
    observations = sound(inputs.observations)
    locations = [
        model.text(location)
        for posting in sound(inputs.postings)
        for location in posting.locations or []
    ]
    expected_counts = {
        "people": len(sound(inputs.persons)),
        "jobs": len(sound(inputs.postings)),
        "job_location_links": len(locations),
        "job_locations": len(set(locations)),
        "observations": len(observations),
        "cities": len(observations),
        "measures": sum(o.site is not None for o in observations),
        "city_forecast_links": sum(len(o.conditions) for o in observations),
        "forecasts": len(group_forecast_conditions(inputs)),
    }
    staging_before = list_staging_tables(spark)
    with stopped_before_commit_of("job_location_links"):
        rebuild_all_tables(spark, inputs.folder, warehouse)
    assert not warehouse.section("jobs").table("job_location_links").exists()

    assert_rows(
        rebuild_all_tables(spark, inputs.folder, reopen_warehouse(warehouse)),
        expected_counts.items(),
    )
    assert (
        count_commits(warehouse, "people", "people")
        == count_commits(warehouse, "jobs", "jobs")
        == 1
    )

    assert_rows(
        rebuild_all_tables(spark, inputs.folder, warehouse, start_over=True),
        expected_counts.items(),
    )
    assert count_commits(warehouse, "jobs", "jobs") == 3
    assert list_staging_tables(spark) == staging_before


def test_upsert_resumes_with_different_batch_boundaries(spark, inputs, warehouse):
    with stopped_before_commit_of("jobs", skip=1):
        job_upkeep.jobs_upsert_latest(spark, inputs.folder, warehouse, batches=3)
    for _ in range(2):
        merged_df = job_upkeep.jobs_upsert_latest(
            spark, inputs.folder, reopen_warehouse(warehouse), batches=2
        )
        assert_rows(merged_df, expected_upserted_jobs(inputs.postings))
    rejected_df = (
        warehouse.read("jobs_quarantine")
        .filter("reason IN ('misfit', 'no_id')")
        .select("response_id", "pos")
    )
    assert_rows(
        rejected_df,
        [p("response_id pos") for p in inputs.postings if not p.sound or p.id is None],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (job_upkeep.jobs_upsert_latest, "jobs"),
        (landing.landing_append_by_day, "responses"),
    ],
)
def test_catalog_tables_stay_consistent_at_every_failure_point(
    spark, warehouse, tmp_path, job, table
):
    def write_response(record_id):
        row = {
            "response_id": record_id,
            "response": f'[{{"id":{record_id}}}]',
            "captured_at": MARCH_START,
            "captured_by": "x",
        }
        return write_tables(tmp_path, job_responses=[row], weather_responses=[])

    original_run, remaining_calls = Catalog._run, []

    def run_or_fail(catalog, statement):
        if not remaining_calls:
            raise InterruptedError
        remaining_calls.pop()
        return original_run(catalog, statement)

    job(spark, write_response(0), warehouse)
    for previous_count in itertools.count(1):
        folder = write_response(previous_count)
        reopened_warehouse = reopen_warehouse(warehouse)
        result = None
        remaining_calls[:] = range(previous_count - 1)
        with patch.object(Catalog, "_run", run_or_fail), suppress(InterruptedError):
            result = job(spark, folder, reopened_warehouse)
        assert warehouse.catalog.read(table).count() in (
            previous_count,
            previous_count + 1,
        )
        job(spark, folder, reopen_warehouse(warehouse))
        assert warehouse.catalog.read(table).count() == previous_count + 1
        if result is not None:
            break


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (people.people_merge_attributes, "person_attributes"),
        (weather_upkeep.cities_incremental_merge, "cities"),
        (weather.stream_city_latest, "city_latest"),
        (documents.stream_key_drift, "key_catalogue"),
    ],
)
def test_single_key_batch_rewrites_one_partition(
    spark, warehouse, tmp_path, job, table
):
    def merge_batch(batch_id, keys):
        records = [
            {
                "id": key,
                "name": f"town {key}",
                "dt": batch_id,
                "coord": {"lat": 1, "lon": 2},
            }
            for key in keys
        ]
        response = {
            "response_id": batch_id,
            "response": json.dumps({"list": records}),
            "captured_at": MARCH_START,
        }
        line = {"line_id": batch_id, "text_json": json.dumps(records)}
        document = {
            "doc_id": batch_id,
            "response": json.dumps(dict.fromkeys(keys)),
            "captured_at": MARCH_START,
        }
        folder = write_tables(
            tmp_path,
            people_lines=[line],
            weather_responses=[response],
            api_documents=[document],
        )
        return collect_rows(job(spark, folder, reopen_warehouse(warehouse))), set(
            warehouse.read(table).inputFiles()
        )

    (old_rows, old_files), (new_rows, new_files) = merge_batch(
        1, range(200)
    ), merge_batch(2, [200])
    assert set(old_rows) < set(new_rows) and len(new_rows) == 201
    assert (
        len({Path(name).parent.name for name in old_files ^ new_files})
        == 1
        < len(old_files)
    )


def test_attribute_merge_processes_only_new_lines(spark, inputs, warehouse, tmp_path):
    lines = inputs.table("people_lines")
    for batch in (lines[:40], lines[40:]):
        folder = write_tables(tmp_path, people_lines=batch)
        merged_df = people.people_merge_attributes(
            spark, folder, reopen_warehouse(warehouse), batches=1
        )
    assert_rows(merged_df, merged_people(inputs.persons))


def test_strict_load_of_valid_input_is_idempotent(spark, warehouse, tmp_path):
    row = {
        "response_id": 1,
        "response": '[{"id":"a","minimum":"5"}]',
        "captured_at": MARCH_START,
        "captured_by": "x",
    }
    folder = write_tables(tmp_path, job_responses=[row])
    for _ in range(2):
        job_pay.jobs_strict_load(spark, folder, warehouse)
    assert_rows(warehouse.read("jobs").select("id", "minimum"), [("a", 5)])


def typed_people(inputs):
    return [
        person(f"line_id pos file_name {TYPED_COLUMNS}")
        for person in sound(inputs.persons)
    ]


@pytest.mark.parametrize(
    ("stream", "source", "last_table", "expected"),
    [
        (stream_people_files, "people_lines", "people_quarantine", typed_people),
        (
            jobs.stream_jobs_normalize,
            "job_responses",
            "job_location_links",
            location_offers,
        ),
        (
            weather.stream_weather_readings,
            "weather_responses",
            "readings",
            distinct_readings,
        ),
        (
            weather.stream_weather_hourly,
            "weather_responses",
            "hourly_weather",
            hourly_figures,
        ),
        (
            weather.stream_city_latest,
            "weather_responses",
            "city_latest",
            latest_readings,
        ),
        (documents.stream_key_drift, "api_documents", "key_catalogue", key_catalogue),
        (
            documents.stream_filter_matches,
            "api_documents",
            "daily_matches",
            daily_matches,
        ),
    ],
)
def test_stream_output_is_independent_of_arrival_order_file_age_and_restarts(
    spark, inputs, warehouse, tmp_path, stream, source, last_table, expected
):
    rows = inputs.table(source)
    staging_before = list_staging_tables(spark)
    random.Random(11).shuffle(rows)
    folder = write_tables(
        tmp_path, saved_filters=inputs.table("saved_filters"), **{source: rows[::2]}
    )
    initial_rows = collect_rows(stream(spark, folder, warehouse))

    write_tables(tmp_path, days_old=30, **{source: rows[1::2]})
    with stopped_before_commit_of(last_table):
        stream(spark, folder, reopen_warehouse(warehouse))
    final_df = stream(spark, folder, reopen_warehouse(warehouse))
    assert_rows(final_df.drop("location_id"), expected(inputs))
    assert list_staging_tables(spark) == staging_before
    if "location_id" in final_df.columns:
        assert {row[:2] for row in initial_rows} <= set(
            collect_rows(final_df.select("location_id", "loc"))
        )


def test_running_stream_processes_backlog_one_file_per_micro_batch(
    spark, inputs, warehouse, tmp_path
):
    rows = inputs.table("weather_responses")
    for offset in range(4):
        folder = write_tables(tmp_path, weather_responses=rows[offset::4])
    stream_df = stream_table(spark, folder, "weather_responses", bytes_per_batch=1)
    query = runner.start(
        stream_df, weather.merge_hours, warehouse, "hourly", every="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table("hourly_weather").progress("hourly") == 3
    assert_rows(
        weather.stream_weather_hourly(spark, folder, warehouse), hourly_figures(inputs)
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "people_lines.parquet").mkdir()
    assert stream_people_files(spark, str(tmp_path)).isEmpty()
