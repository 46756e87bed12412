"""Tests for API fetching and for landing raw responses and files."""

import os
import time
from datetime import UTC, datetime
from decimal import Decimal
from io import BytesIO
from unittest.mock import patch
from urllib.error import HTTPError
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from nestmill.plans import landing
from nestmill.sources.api import HttpApi, RecordedApi, fetch
from nestmill.sources.capture import CaptureMetadata
from nestmill.streaming.uploads import land_files
from tests import json_model as model
from tests.inputs import Inputs, assert_rows, collect_rows, write_tables
from tests.settings import session_settings
from tests.spies import with_read_counter, count_scanned_rows, rows_written
from tests.test_jobs import expected_analysis_rows
from tests.test_recovery import count_commits, stopped_before_commit_of
from tests.test_warehouse import reopen_warehouse
from tests.test_weather import expected_deduplicated_pairs

LOAD_METADATA = (datetime(2024, 3, 11, tzinfo=UTC), "loader")


def replayed(inputs, table):
    """Return a function that maps a URL to its expected outcome and recorded response body."""
    responses = {row.request_url: row.response for row in inputs.table(table)}

    def replay(url):
        body = responses.get(url)
        return (
            "failed"
            if body is None
            else "invalid" if model.load(body) is model.ABSENT else "landed"
        ), body

    return replay


def test_fetch_job_pages(spark, inputs):
    replay = replayed(inputs, "job_responses")
    expected = set()
    for s in inputs.table("job_searches"):
        if None not in s.values() and s.page_size > 0:
            query = quote_plus(s.search_text, safe="*").replace("~", "%7E")
            search_url = f"https://jobs.example/search.json?lat_lon={s.lat:.6f},{s.lon:.6f}&query={query}"
            for offset in range(0, s.wanted, s.page_size):
                url = f"{search_url}&size={s.page_size}&from={offset}"
                expected.add((url, offset, *replay(url), *LOAD_METADATA))
    assert_rows(landing.jobs_fetch_pages(spark, inputs.folder), expected)


def test_fetch_weather_points(spark, inputs):
    replay = replayed(inputs, "weather_responses")
    expected = set()
    for p in inputs.table("weather_points"):
        if None not in p("lat lon"):
            count = 1000 if p.cnt is None else p.cnt
            url = f"https://weather.example/find?lat={p.lat:.2f}&lon={p.lon:.2f}&cnt={count}"
            outcome, body = replay(url)
            cities = model.get(model.load(body), "list")
            expected.add(
                (
                    url,
                    outcome,
                    body,
                    len(cities) if isinstance(cities, list) else None,
                    *LOAD_METADATA,
                )
            )
    assert_rows(landing.weather_fetch_points(spark, inputs.folder), expected)


def test_fetch_rerun_skips_landed_requests(spark, warehouse, tmp_path):
    pages = {name: tmp_path / name for name in ("good", "cut", "gone")}
    pages["good"].write_text("[1]")
    pages["cut"].write_text("[1")
    requests = spark.createDataFrame(
        [(p.as_uri(), n) for n, p in pages.items()] * 2,
        "request_url string, name string",
    )
    api = HttpApi(connections=2, first_pause_seconds=0)
    start_time = datetime.now(UTC)

    first_run = fetch(requests, api, warehouse, "pages")
    assert_rows(
        first_run.select("name", "outcome"),
        [("good", "landed"), ("cut", "invalid"), ("gone", "failed")],
    )
    assert all(
        ts >= start_time and user
        for ts, user in collect_rows(first_run.select("captured_at", "captured_by"))
    )

    for page in pages.values():
        page.write_text("[2]")
    second_run = fetch(
        requests, api, warehouse, "pages", CaptureMetadata(by="retry"), wave_size=1
    )
    assert_rows(
        second_run.select("name", "response", F.col("captured_by") == "retry"),
        [("good", "[1]", False), ("cut", "[2]", True), ("gone", "[2]", True)],
    )
    assert warehouse.read("pages_failures").isEmpty()


def test_interrupted_fetch_preserves_committed_batches_and_failures(spark, warehouse):
    requests = spark.range(6).selectExpr("string(id) AS request_url")
    requested_urls = []

    def make_stub_api(body):
        def api(wave):
            requested_urls.extend(
                url for (url,) in collect_rows(wave.select("request_url"))
            )
            return wave.withColumn("response", F.lit(body))

        return api

    fetch(requests, make_stub_api("[cut"), warehouse, "pages")
    with stopped_before_commit_of("pages_failures"):
        fetch(
            requests,
            make_stub_api("[]"),
            reopen_warehouse(warehouse),
            "pages",
            wave_size=2,
        )
    first_batch = collect_rows(
        warehouse.read("pages").select("request_url", "response_id")
    )
    assert (len(first_batch), warehouse.read("pages_failures").count()) == (2, 6)

    result = fetch(
        requests, make_stub_api("[]"), reopen_warehouse(warehouse), "pages", wave_size=3
    )
    assert sorted(requested_urls[6:]) == list("012345")
    assert_rows(result.select("outcome"), [("landed",)] * 6)
    ids = dict(collect_rows(result.select("request_url", "response_id")))
    assert set(first_batch) < set(ids.items()) and len(set(ids.values())) == 6


def build_inputs_from_landing(warehouse, folder, input_table, landing_table):
    return Inputs(
        write_tables(
            folder / "landed",
            **{input_table: warehouse.read(landing_table).toArrow().to_pylist()},
        )
    )


def test_jobs_end_to_end_loads_new_searches_incrementally(
    spark, inputs, warehouse, tmp_path
):
    searches = inputs.table("job_searches")
    folder = write_tables(
        tmp_path,
        job_searches=searches[::2],
        job_responses=inputs.table("job_responses"),
    )
    initial_rows = collect_rows(
        landing.jobs_fetch_to_analysis(spark, folder, warehouse)
    )
    write_tables(tmp_path, job_searches=searches[1::2])
    for _ in range(2):
        rows = collect_rows(
            landing.jobs_fetch_to_analysis(spark, folder, reopen_warehouse(warehouse))
        )
    assert count_commits(warehouse, "", "jobs") == 2
    assert {row[:3] for row in initial_rows} < {row[:3] for row in rows}

    landed = build_inputs_from_landing(
        warehouse, tmp_path, "job_responses", "job_pages"
    )
    replay = replayed(inputs, "job_responses")
    assert all(
        replay(page.request_url) == ("landed", page.response)
        for page in landed.table("job_responses")
    )
    assert_rows(
        [row[3:] for row in rows],
        [(*row, *LOAD_METADATA) for row in expected_analysis_rows(landed)],
    )


def test_weather_end_to_end_with_custom_api(spark, inputs, warehouse, tmp_path):
    points = [
        point for point in inputs.table("weather_points") if None not in point.values()
    ]
    for point, envelope in zip(points, inputs.table("weather_responses")):
        (tmp_path / f"{point.lat}_{point.lon}_{point.cnt}").write_text(
            envelope.response or ""
        )
    api = HttpApi(connections=2, attempts=1)
    view = landing.weather_fetch_to_analysis(
        spark, inputs.folder, warehouse, api, f"{tmp_path.as_uri()}/%s_%s_%s"
    )
    landed = build_inputs_from_landing(
        warehouse, tmp_path, "weather_responses", "weather_envelopes"
    )
    expected = [
        (*o("response_id request_url pos"), n, key[0], copies)
        for n, o, key, copies in expected_deduplicated_pairs(landed)
    ]
    assert expected
    assert_rows(view.select(*view.columns[:5], "copies"), expected)


@pytest.mark.parametrize(
    ("statuses", "body"),
    [([503, 429, 200], "[]"), ([500, 500, 500], None), ([404], None)],
)
def test_retries_only_transient_errors(statuses, body):
    responses = [
        BytesIO(b"[]") if status == 200 else HTTPError("", status, "", None, None)
        for status in statuses
    ]
    with patch("urllib.request.urlopen", side_effect=responses) as mock_urlopen:
        assert HttpApi(first_pause_seconds=0).get("https://api.example/") == body
    assert mock_urlopen.call_count == len(statuses)


def test_append_by_day_is_idempotent(spark, inputs, warehouse):
    def get_common_fields(row):
        return *row("response captured_at captured_by"), row.captured_at.date()

    pages = inputs.table("job_responses")
    envelopes = inputs.table("weather_responses")
    expected = [
        (
            "jobs",
            *r("response_id search_id"),
            None,
            r.page_offset,
            *get_common_fields(r),
        )
        for r in pages
    ]
    expected += [
        ("weather", r.response_id, None, r.point_id, 0, *get_common_fields(r))
        for r in envelopes
    ]
    for _ in range(2):
        assert_rows(
            landing.landing_append_by_day(spark, inputs.folder, warehouse), expected
        )
    partition_df = warehouse.catalog.read("responses").filter(
        "capture_date = DATE '2024-02-19'"
    )
    files = collect_rows(partition_df.select(F.input_file_name()))
    assert len(files) == sum(str(row[-1]) == "2024-02-19" for row in expected)
    assert all("/capture_date=2024-02-19/" in name for (name,) in files)


def test_landing_rejects_null_capture_metadata(spark, warehouse, tmp_path):
    rows = [{"response_id": 1, "captured_at": LOAD_METADATA[0], "captured_by": None}]
    folder = write_tables(tmp_path, job_responses=rows, weather_responses=[])
    with pytest.raises(Exception, match="captured_by must not be NULL"):
        landing.landing_append_by_day(spark, folder, warehouse)
    assert warehouse.read("responses").isEmpty()


def test_files_are_validated_per_line_and_ingested_once(spark, warehouse, tmp_path):
    upload_dir = tmp_path / "drop"
    upload_dir.mkdir()
    # Synthetic data, deliberately malformed.
    (upload_dir / "a").write_bytes(
        b'\xef\xbb\xbf{"b":1,"a":2.0}\r\n \t\r\n"caf\xe9"\n[1,\r2]\n\xef\xbb\xbf1\n{\n}'
    )
    (upload_dir / "empty").write_bytes(b"")
    expected = [
        (1, "landed", '{"a":2,"b":1}'),
        (3, "bad_encoding", None),
        (4, "landed", "[1,2]"),
    ]
    expected += [(line_no, "bad_json", None) for line_no in (5, 6, 7)]
    assert_rows(
        land_files(spark, str(upload_dir), warehouse).drop("file_path"), expected
    )
    assert_rows(
        warehouse.read("rejected_lines").filter("line_no = 3").select("line_bytes"),
        [(b'"caf\xe9"',)],
    )

    (upload_dir / "b").write_bytes(b"\nnull\n")
    os.utime(upload_dir / "b", (time.time() - 30 * 86400,) * 2)
    assert_rows(
        land_files(spark, str(upload_dir), warehouse).drop("file_path"),
        [*expected, (2, "landed", "null")],
    )


def test_line_numbers_are_preserved_across_file_splits(spark, warehouse, tmp_path):
    upload_dir = tmp_path / "drop"
    upload_dir.mkdir()
    (upload_dir / "long").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 997}):
        landed = land_files(spark, str(upload_dir), warehouse)
    assert_rows(
        landed.select("line_no", "doc_json"),
        [(line_no, str(line_no)) for line_no in range(1, 3001)],
    )


def replay_in_batches(spark, folder, job, body):
    """Replay three requests through a job in two batches. Return the landed URLs and the count of log rows read."""
    coords = {"lat": Decimal(1), "lon": Decimal(2)}
    points = [{"point_id": n, **coords, "cnt": n} for n in (1, 2, 3)]
    searches = [
        {"search_id": n, **coords, "search_text": str(n), "page_size": 1, "wanted": 1}
        for n in (1, 2, 3)
    ]
    entries = spark.range(1, 4, 1, 1).selectExpr(
        "id AS response_id", "string(id) AS request_url"
    )
    log_df, read_counter = with_read_counter(
        entries.withColumn("response", F.lit(body))
    )
    input_dir = write_tables(folder, weather_points=points, job_searches=searches)
    result = job(
        spark, input_dir, api=RecordedApi(log_df), url_template="%3$s", wave_size=2
    )
    landed = (
        result.filter("outcome = 'landed'") if "outcome" in result.columns else result
    )
    return (
        sorted(url for (url,) in collect_rows(landed.select("request_url"))),
        read_counter.value,
    )


def test_weather_fetch_scans_response_log_once_across_batches(spark, tmp_path):
    assert replay_in_batches(spark, tmp_path, landing.weather_fetch_points, "{}") == (
        ["1", "2", "3"],
        3,
    )


def test_weather_view_scans_response_log_once(spark, tmp_path):
    body = '{"list":[{"name":"A"}]}'
    assert replay_in_batches(
        spark, tmp_path, landing.weather_fetch_to_analysis, body
    ) == (["1", "2", "3"], 3)


def test_jobs_fetch_scans_response_log_once_across_batches(spark, tmp_path):
    assert replay_in_batches(spark, tmp_path, landing.jobs_fetch_pages, "[]") == (
        ["1", "2", "3"],
        3,
    )


def test_jobs_view_scans_response_log_once(spark, tmp_path):
    assert replay_in_batches(
        spark, tmp_path, landing.jobs_fetch_to_analysis, '[{"id":"a"}]'
    ) == (["1", "2", "3"], 3)


def refusing(wave):
    return wave.withColumn("response", F.lit(None).cast("string"))


def test_batch_does_not_rewrite_earlier_failures(spark, warehouse):
    requests = spark.range(6).selectExpr("string(id) AS request_url")
    for writes_per_request in (1, 2):
        with rows_written(spark) as write_counts:
            result = fetch(
                requests, refusing, reopen_warehouse(warehouse), "pages", wave_size=2
            )
        assert write_counts["pages_failures"] == 6 * writes_per_request
        assert_rows(
            result.select("request_url", "outcome"),
            [(url, "failed") for url in "012345"],
        )


def test_failures_are_deduplicated_after_interrupted_retry(spark, warehouse):
    requests = spark.range(2).selectExpr("string(id) AS request_url")
    fetch(requests, refusing, warehouse, "pages", CaptureMetadata(by="first"))
    with stopped_before_commit_of("pages", skip=1):
        fetch(
            requests,
            refusing,
            reopen_warehouse(warehouse),
            "pages",
            CaptureMetadata(by="second"),
            wave_size=1,
        )
    result = fetch(requests.limit(0), refusing, reopen_warehouse(warehouse), "pages")
    assert_rows(result.select("request_url"), [("0",), ("1",)])
    assert_rows(result.select("captured_by"), [("first",), ("second",)])


def test_batch_scans_only_its_own_requests(spark, warehouse):
    scanned_counts = []

    def api(wave):
        scanned_counts.append(count_scanned_rows(wave))
        return refusing(wave)

    with session_settings(spark, {"spark.sql.parquet.enableVectorizedReader": "false"}):
        fetch(
            spark.range(5).selectExpr("string(id) AS request_url"),
            api,
            warehouse,
            "pages",
            wave_size=2,
        )
    assert scanned_counts == [2, 2, 1]
