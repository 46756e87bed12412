"""Test job posting loads, repairs and reports against pure-Python reference results."""

import csv
import math
import statistics
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from nestmill.plans import job_pay, job_reports, job_upkeep, jobs
from nestmill.plans.job_documents import jobs_tables_to_json
from nestmill.streaming.jobs import stream_jobs_normalize
from tests import json_model as model
from tests.inputs import (
    assert_rows,
    assert_sequential_ids,
    group_by,
    newest,
    latest_per_key,
    collect_rows,
    sound,
    min_max_mean,
)
from tests.json_model import canonical, get, split_location, text

JOB_FACT_COLUMNS = "id position_title minimum maximum start_date end_date"
STORED_JOB_COLUMNS = "id url position_title minimum maximum rate_interval_code start_date end_date locations_json"
PAY_COLUMNS = ("minimum", "maximum")
MARCH_START = datetime(2024, 3, 1, tzinfo=UTC)


def get_locations(posting):
    return [text(loc) for loc in posting.locations or []]


def get_distinct_locations(posting):
    return set(get_locations(posting)) - {None}


def get_states(posting):
    return {split_location(loc)[1] for loc in get_locations(posting)} - {None}


def get_latest_postings(inputs):
    return latest_per_key(sound(inputs.postings), "id")


def expected_analysis_rows(inputs):
    for job_id, captures in group_by(sound(inputs.postings), lambda p: p.id).items():
        locations = [
            split_location(loc)
            for capture in captures
            for loc in get_locations(capture)
            if job_id is not None
        ]
        for job in captures:
            for city, state in locations or [(None, None)]:
                yield *job(JOB_FACT_COLUMNS), city if state else None, state, job.url


def test_analysis_view_and_quarantine(spark, inputs, warehouse):
    assert_rows(
        jobs.jobs_api_to_analysis(spark, inputs.folder, warehouse),
        expected_analysis_rows(inputs),
    )
    quarantined_df = warehouse.read("jobs_quarantine").filter("reason = 'misfit'")
    expected = [
        (*p("response_id pos"), canonical(p.raw))
        for p in inputs.postings
        if not p.sound
    ]
    assert_rows(quarantined_df.select("response_id", "pos", "rejected"), expected)


def test_csv_export_is_sorted_and_lossless(spark, inputs, tmp_path):
    def sort_key(row):
        date_keys = [-day.toordinal() if day else -math.inf for day in (row[5], row[4])]
        return *date_keys, row[0] is None, row[0] or ""

    ranks, expected = {}, []
    for row_number, row in enumerate(
        sorted(expected_analysis_rows(inputs), key=sort_key), start=1
    ):
        expected.append((ranks.setdefault(sort_key(row), row_number), *row))
    assert_rows(
        jobs.jobs_analysis_csv_export(spark, inputs.folder, str(tmp_path)), expected
    )

    exported_ranks = []
    for path in sorted(tmp_path.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            exported_ranks += [int(row["sort_rank"]) for row in csv.DictReader(file)]
    assert exported_ranks == [row[0] for row in expected]


def test_corrected_view(spark, inputs):
    expected = [
        (*job(JOB_FACT_COLUMNS), *split_location(loc), job.url)
        for job in get_latest_postings(inputs)
        for loc in get_distinct_locations(job) or [None]
    ]
    assert_rows(jobs.jobs_analysis_corrected(spark, inputs.folder), expected)


def test_location_dimension(spark, inputs):
    actual = collect_rows(jobs.job_locations_dimension(spark, inputs.folder))
    expected = {
        (loc, *split_location(loc))
        for p in sound(inputs.postings)
        for loc in get_locations(p)
    }
    assert_rows([row[1:] for row in actual], expected)
    assert_sequential_ids((row[1], row[0]) for row in actual)


def test_location_bridge(spark, inputs):
    links = [
        (p.id, loc, split_location(loc)[1] is not None)
        for p in sound(inputs.postings)
        for loc in get_locations(p)
    ]
    actual = collect_rows(jobs.job_locations_bridge(spark, inputs.folder))
    assert_rows(
        [row[:4] for row in actual],
        [(n, *link) for n, link in enumerate(links, start=1)],
    )
    assert all(
        (location_id is not None) == matched for *_, matched, location_id in actual
    )
    pairs = {
        (loc, location_id) for _, _, loc, matched, location_id in actual if matched
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_strict_load_reports_every_posting(spark, inputs, warehouse):
    readers = dict.fromkeys(PAY_COLUMNS, model.to_int) | dict.fromkeys(
        ("start_date", "end_date"), model.to_date
    )
    readers["locations"] = model.to_list

    def expected_row(posting):
        values = {key: read(get(posting.raw, key)) for key, read in readers.items()}
        invalid_keys = [
            key
            for key in readers
            if values[key] is None and text(get(posting.raw, key)) is not None
        ]
        return (
            *posting("response_id pos id"),
            not invalid_keys,
            ",".join(invalid_keys) or None,
            *map(values.get, PAY_COLUMNS),
        )

    assert_rows(
        job_pay.jobs_strict_load(spark, inputs.folder, warehouse),
        map(expected_row, inputs.postings),
    )
    assert warehouse.read("jobs").isEmpty()


def test_decimal_salaries(spark, inputs):
    expected = []
    for posting in inputs.postings:
        values = [get(posting.raw, key) for key in ("id", *PAY_COLUMNS)]
        literals = [getattr(value, "spelling", value) for value in values[1:]]
        has_decimal_point = [
            isinstance(literal, str) and "." in literal for literal in literals
        ]
        if any(has_decimal_point):
            expected.append(
                (
                    *posting("response_id pos"),
                    *map(canonical, values),
                    *has_decimal_point,
                )
            )
    assert_rows(job_pay.jobs_decimal_salaries(spark, inputs.folder), expected)


def test_salary_repair(spark, inputs, warehouse):
    def expected_row(posting):
        amounts = [
            Decimal(model.spelling(get(posting.raw, key)) or 0) for key in PAY_COLUMNS
        ]
        is_truncated = any(amount != int(amount) for amount in amounts)
        return (
            *posting(f"response_id pos {STORED_JOB_COLUMNS} captured_at captured_by"),
            is_truncated,
        )

    assert_rows(
        job_pay.jobs_salary_repair(spark, inputs.folder, warehouse),
        map(expected_row, sound(inputs.postings)),
    )
    assert warehouse.table_names() == ["jobs", "jobs_quarantine"]
    quarantined_df = warehouse.read("jobs_quarantine").filter(
        "reason IN ('misfit', 'unrepairable_pay')"
    )
    assert_rows(
        quarantined_df.select("response_id", "pos"),
        [p("response_id pos") for p in inputs.postings if not p.sound],
    )


def expected_upserted_jobs(postings):
    for job_id, captures in group_by(sound(postings), lambda p: p.id).items():
        if job_id is not None:
            first_captured_at = min(capture.captured_at for capture in captures)
            yield *newest(captures)(
                f"{STORED_JOB_COLUMNS} captured_at captured_by"
            ), first_captured_at, len(captures)


def test_upsert_latest(spark, inputs):
    assert_rows(
        job_upkeep.jobs_upsert_latest(spark, inputs.folder),
        expected_upserted_jobs(inputs.postings),
    )


def test_backfill_revisions(spark, inputs):
    postings = sound(inputs.postings)
    revisions_by_id = {
        p.id: p
        for p in latest_per_key(
            [p for p in postings if p.captured_at >= MARCH_START], "id"
        )
    }

    def expected_row(job):
        revised = revisions_by_id.get(job.id, job)
        unchanged = job("response_id pos id position_title")
        return (
            *unchanged,
            revised.minimum,
            revised.maximum,
            job.start_date,
            revised.end_date,
            job.id in revisions_by_id,
        )

    expected = [expected_row(job) for job in postings if job.captured_at < MARCH_START]
    assert_rows(job_upkeep.jobs_backfill_revisions(spark, inputs.folder), expected)


def test_delete_expired(spark, inputs, warehouse):
    postings = sound(inputs.postings)
    link_counts = Counter(
        p.id for p in postings for _ in get_locations(p) if p.id is not None
    )
    unexpired = [
        p for p in postings if p.end_date is None or p.end_date >= MARCH_START.date()
    ]
    expected = [
        (*p("response_id pos id position_title end_date"), link_counts[p.id])
        for p in unexpired
    ]
    assert_rows(
        job_upkeep.jobs_delete_expired(spark, inputs.folder, warehouse), expected
    )
    assert warehouse.read("job_location_links").count() == sum(
        link_counts[job_id] for job_id in {p.id for p in unexpired}
    )


def test_posting_changes(spark, inputs):
    expected = []
    for captures in group_by(
        [p for p in inputs.postings if p.id is not None], lambda p: p.id
    ).values():
        captures.sort(key=lambda p: p("captured_at response_id pos"))
        for previous, current in zip(captures, captures[1:]):
            for attr in previous.raw.keys() | current.raw.keys():
                old = canonical(get(previous.raw, attr))
                new = canonical(get(current.raw, attr))
                change_type = (
                    "added" if old is None else "removed" if new is None else "changed"
                )
                if old != new:
                    expected.append(
                        (
                            *current("id response_id pos captured_at"),
                            attr,
                            change_type,
                            old,
                            new,
                        )
                    )
    assert_rows(job_upkeep.job_posting_changes(spark, inputs.folder), expected)


def test_locations_count(spark, inputs):
    values = [
        canonical(loc) for p in sound(inputs.postings) for loc in p.locations or []
    ]
    assert_rows(
        job_reports.job_locations_count(spark, inputs.folder),
        [(len(values), len(set(values)))],
    )


def test_frequent_locations(spark, inputs):
    counts = Counter(
        loc
        for p in sound(inputs.postings)
        for loc in get_locations(p)
        if loc is not None
    )
    total = counts.total()
    actual = collect_rows(job_reports.frequent_job_locations(spark, inputs.folder))
    assert {row[0] for row in actual} >= {
        loc for loc, n in counts.items() if n >= 0.005 * total
    }
    for loc, estimate, reported_total in actual:
        assert counts[loc] >= 0.0025 * total
        assert abs(estimate - counts[loc]) <= math.ceil(0.001 * total)
        assert reported_total == total


def test_pay_by_state(spark, inputs):
    state_jobs = [
        (state, job)
        for job in get_latest_postings(inputs)
        for state in get_states(job) or [None]
    ]
    expected = []
    for key, group in group_by(
        state_jobs, lambda pair: (pair[0], pair[1].rate_interval_code)
    ).items():
        minimums = [job.minimum for _, job in group if job.minimum is not None]
        lowest, _, mean_minimum = min_max_mean(minimums)
        _, highest, mean_maximum = min_max_mean(job.maximum for _, job in group)
        median = float(statistics.median(minimums)) if minimums else None
        expected.append(
            (*key, len(group), lowest, highest, mean_minimum, mean_maximum, median)
        )
    assert_rows(job_reports.job_pay_by_state(spark, inputs.folder), expected)


def test_open_jobs_by_day(spark, inputs):
    capture_dates = sorted(
        row.captured_at.date() for row in inputs.table("job_responses")
    )
    days = (
        [
            capture_dates[0] + timedelta(n)
            for n in range((capture_dates[-1] - capture_dates[0]).days + 1)
        ]
        if capture_dates
        else []
    )
    open_jobs = [
        (state, day, job)
        for job in get_latest_postings(inputs)
        for state in get_states(job)
        for day in days
        if job.start_date and job.start_date <= day <= (job.end_date or date.max)
    ]
    expected = [
        (
            state,
            day,
            len(group),
            *(
                sum(job[column] == day for *_, job in group)
                for column in ("start_date", "end_date")
            ),
        )
        for (state, day), group in group_by(open_jobs, lambda row: row[:2]).items()
    ]
    assert_rows(job_reports.open_jobs_by_day(spark, inputs.folder), expected)


def test_top_paying_jobs(spark, inputs):
    keyed_jobs = [
        ((*split_location(loc), job.rate_interval_code), job)
        for job in get_latest_postings(inputs)
        for loc in get_distinct_locations(job)
        if job.maximum is not None
    ]
    expected = []
    for key, group in group_by(
        [pair for pair in keyed_jobs if None not in pair[0]], lambda pair: pair[0]
    ).items():
        top_jobs = sorted(
            (job for _, job in group), key=lambda job: (-job.maximum, job.id)
        )[:3]
        expected += [
            (*key, rank, *job("id position_title minimum maximum"))
            for rank, job in enumerate(top_jobs, 1)
        ]
    assert_rows(job_reports.top_paying_jobs_per_city(spark, inputs.folder), expected)


def location_offers(inputs):
    jobs_by_location = group_by(
        [
            (loc, job)
            for job in get_latest_postings(inputs)
            for loc in get_distinct_locations(job)
        ],
        lambda pair: pair[0],
    )
    for loc in {
        loc
        for p in sound(inputs.postings)
        if p.id is not None
        for loc in get_distinct_locations(p)
    }:
        maximums = [job.maximum for _, job in jobs_by_location.get(loc, [])]
        yield loc, *split_location(loc), len(maximums), min_max_mean(maximums)[1]


def test_stream_jobs_normalize(spark, inputs):
    actual = collect_rows(stream_jobs_normalize(spark, inputs.folder))
    assert_rows([row[1:] for row in actual], location_offers(inputs))
    assert_sequential_ids((row[1], row[0]) for row in actual)


def test_tables_to_json_round_trip(spark, inputs, tmp_path):
    def normalize(key, value):
        return set(map(canonical, value)) if key == "locations" else canonical(value)

    expected = []
    for job in get_latest_postings(inputs):
        fields = {
            name: job[name]
            for name in STORED_JOB_COLUMNS.split()[:-1]
            if job[name] is not None
        }
        rebuilt = {
            name: model.Number(str(value)) if name in PAY_COLUMNS else str(value)
            for name, value in fields.items()
        }
        rebuilt["locations"] = sorted(get_distinct_locations(job))
        original = {key: value for key, value in job.raw.items() if value is not None}
        changed_keys = [
            key
            for key in original.keys() & rebuilt
            if normalize(key, original[key]) != normalize(key, rebuilt[key])
        ]
        expected.append(
            (
                job.id,
                *map(
                    canonical,
                    (rebuilt, sorted(original.keys() - rebuilt), sorted(changed_keys)),
                ),
            )
        )
    assert_rows(
        jobs_tables_to_json(spark, inputs.folder, target=str(tmp_path / "export")),
        expected,
    )
    lines = (
        b"".join(path.read_bytes() for path in (tmp_path / "export").glob("part-*"))
        .decode()
        .split("\n")
    )
    assert sorted(lines[:-1]) == sorted(row[1] for row in expected)
