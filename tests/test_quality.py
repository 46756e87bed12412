"""Tests comparing the data quality reports with brute-force reference implementations."""

from collections import Counter, defaultdict

from nestmill.plans import quality
from tests import json_model as model
from tests.inputs import assert_rows, group_by, sound, write_tables
from tests.json_model import ABSENT, get, text


def test_primary_keys(spark, inputs):
    by_json = group_by(
        [c for o in sound(inputs.observations) for c in o.conditions],
        lambda condition: condition.json,
    )
    conditions = [first for first, *_ in by_json.values()]
    key_counts = Counter(("people", p.id) for p in sound(inputs.persons))
    key_counts.update(("jobs", p.id) for p in sound(inputs.postings))
    key_counts.update(
        ("forecasts", None if c.id is None else str(c.id), c.icon) for c in conditions
    )
    expected = [
        (*(*key, None)[:3], "null_key" if None in key else "duplicate", count)
        for key, count in key_counts.items()
        if None in key or count > 1
    ]
    assert_rows(quality.check_primary_keys(spark, inputs.folder), expected)


def test_duplicate_conditions_use_key_of_first_occurrence(spark, tmp_path):
    conditions = '{"id":500,"icon":"a"},{"id":500.0,"icon":"a"},{"id":7.0,"icon":"b"},{"id":7,"icon":"b"}'
    envelope = {
        "response_id": 1,
        "response": f'{{"list":[{{"weather":[{conditions}]}}]}}',
    }
    folder = write_tables(
        tmp_path, people_lines=[], job_responses=[], weather_responses=[envelope]
    )
    assert_rows(
        quality.check_primary_keys(spark, folder),
        [("forecasts", None, "b", "null_key", 1)],
    )


def test_foreign_keys(spark, inputs):
    expected = []
    for child, parent, key in [
        ("job_responses", "job_searches", "search_id"),
        ("weather_responses", "weather_points", "point_id"),
    ]:
        valid_keys = {None} | {row[key] for row in inputs.table(parent)}
        expected += [
            (child, row.response_id, row[key])
            for row in inputs.table(child)
            if row[key] not in valid_keys
        ]
    assert_rows(quality.check_foreign_keys(spark, inputs.folder), expected)


def test_required_values(spark, inputs):
    expected = []
    for record_type, records, paths in [
        ("person", inputs.persons, "id email"),
        ("posting", inputs.postings, "id position_title start_date"),
        ("observation", inputs.observations, "id name dt coord.lat coord.lon"),
    ]:
        for path in paths.split():
            values = [get(record.raw, *path.split(".")) for record in records]
            missing_count = values.count(ABSENT)
            null_count = values.count(None)
            expected.append(
                (
                    record_type,
                    path,
                    len(records),
                    missing_count,
                    null_count,
                    missing_count + null_count == 0,
                )
            )
    assert_rows(quality.check_required_values(spark, inputs.folder), expected)


def test_code_lengths(spark, inputs):
    codes = [
        ("gender", p.line_id, p.pos, text(get(p.raw, "gender"))) for p in inputs.persons
    ]
    codes += [("country", o.response_id, o.pos, o.country) for o in inputs.observations]
    codes_with_length = [(*row, len((row[3] or "").rstrip(" "))) for row in codes]
    expected = [
        row for row in codes_with_length if row[4] > {"gender": 1, "country": 2}[row[0]]
    ]
    assert_rows(quality.check_code_lengths(spark, inputs.folder), expected)


def test_reconciliation(spark, inputs):
    counters = defaultdict(Counter)
    for api, table, path, records in [
        ("jobs", "job_responses", (), inputs.postings),
        ("weather", "weather_responses", ("list",), inputs.observations),
    ]:
        for row in inputs.table(table):
            body = model.load(row.response)
            elements = model.list_or_empty(get(body, *path))
            counters[api, row.captured_at.date(), row.captured_by].update(
                responses=1,
                unreadable=int(body is ABSENT),
                without_list=int(
                    body is not ABSENT and not isinstance(get(body, *path), list)
                ),
                elements=len(elements),
                strays=sum(not isinstance(element, dict) for element in elements),
            )
        for record in records:
            counters[api, record.captured_at.date(), record.captured_by][
                "loaded" if record.sound else "rejected"
            ] += 1
    metrics = (
        "responses unreadable without_list elements strays rejected loaded".split()
    )
    expected = [
        (*key, *(counts[metric] for metric in metrics))
        for key, counts in counters.items()
    ]
    assert_rows(quality.load_reconciliation(spark, inputs.folder), expected)


def test_page_gaps(spark, inputs):
    offsets = defaultdict(set)
    for search in inputs.table("job_searches"):
        if (search.page_size or 0) > 0:
            offsets[search.search_id].update(
                range(0, search.wanted or 0, search.page_size)
            )
    expected = []
    for key, pages in group_by(
        inputs.table("job_responses"), lambda r: (r.search_id, r.captured_at.date())
    ).items():
        for offset in offsets[key[0]]:
            bodies = [
                model.load(page.response)
                for page in pages
                if page.page_offset == offset
            ]
            if not any(isinstance(body, list) for body in bodies):
                expected.append((*key, offset, len(bodies)))
    assert_rows(quality.job_page_gaps(spark, inputs.folder), expected)


def test_type_mismatches(spark, inputs):
    records = {
        "person": inputs.persons,
        "posting": inputs.postings,
        "observation": inputs.observations,
    }
    mismatches = [
        (record_type, field, model.type_name(value), model.canonical(value))
        for record_type, group in records.items()
        for record in group
        for field, value in record.misfits.items()
    ]
    expected = [
        (*key, len(group), min(group)[3])
        for key, group in group_by(mismatches, lambda m: m[:3]).items()
    ]
    assert_rows(quality.record_misfits(spark, inputs.folder), expected)
