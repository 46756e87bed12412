"""Test key discovery, schema profiling and type inference against pure-Python reference results."""

import math
from collections import Counter
from datetime import timedelta

from nestmill.plans import exploration
from nestmill.streaming.documents import stream_key_drift
from tests import json_model as model
from tests.inputs import Inputs, assert_rows, group_by, collect_rows, write_tables
from tests.json_model import Number, canonical, get, type_name


def parse_envelopes(inputs):
    values = (model.load(row.response) for row in inputs.table("weather_responses"))
    return [value for value in values if isinstance(value, dict)]


def values_per_key(inputs):
    """Map each (feed, key) pair to its values, excluding JSON nulls."""
    members = [
        (d.feed, attr, value) for d in inputs.objects for attr, value in d.doc.items()
    ]
    groups = group_by(members, lambda member: member[:2])
    return {
        key: [value for *_, value in group if value is not None]
        for key, group in groups.items()
    }


def test_records_to_eav(spark, inputs):
    sources = [
        ("person", "line_id", inputs.persons),
        ("posting", "response_id", inputs.postings),
    ]
    expected = [
        (kind, record[id_column], record.pos, record.id, attr, canonical(value))
        for kind, id_column, records in sources
        for record in records
        for attr, value in record.raw.items()
    ]
    assert_rows(exploration.records_to_eav(spark, inputs.folder), expected)


def test_discover_record_keys(spark, inputs):
    records = {
        "person": inputs.persons,
        "posting": inputs.postings,
        "observation": inputs.observations,
    }
    counts = Counter(
        (kind, attr) for kind, group in records.items() for r in group for attr in r.raw
    )
    counts.update(
        ("envelope", attr) for envelope in parse_envelopes(inputs) for attr in envelope
    )
    assert_rows(
        exploration.discover_record_keys(spark, inputs.folder),
        [(*k, n) for k, n in counts.items()],
    )


def test_inspect_sample(spark, inputs):
    observation = get([o.raw for o in inputs.observations], 0)
    samples = {
        "envelope": get(parse_envelopes(inputs), 0),
        "observation": observation,
        "main": get(observation, "main"),
    }
    expected = [
        (name, attr, canonical(value))
        for name, sample in samples.items()
        if isinstance(sample, dict)
        for attr, value in sample.items()
    ]
    assert_rows(exploration.weather_inspect_sample(spark, inputs.folder), expected)


def test_inspect_sample_skips_many_malformed_responses(spark, tmp_path):
    bodies = ["["] * 150 + ['{"a":1}', '{"list":[3,{"main":7}]}']
    input_dir = write_tables(
        tmp_path,
        weather_responses=[
            {"response_id": n, "response": b} for n, b in enumerate(bodies)
        ],
    )
    sample_df = exploration.weather_inspect_sample(spark, input_dir)
    assert_rows(sample_df, [("envelope", "a", "1"), ("observation", "main", "7")])


def test_shapes(spark, inputs):
    def get_shape_key(d):
        is_object = isinstance(d.doc, dict)
        return d.feed, (
            canonical({k: type_name(v) for k, v in d.doc.items()})
            if is_object
            else type_name(d.doc)
        )

    expected = [
        (*key, len(group), group[0].doc_id)
        for key, group in group_by(inputs.documents, get_shape_key).items()
    ]
    assert_rows(exploration.document_shapes(spark, inputs.folder), expected)


def test_schema_profile(spark, inputs):
    nodes = [
        (
            d.feed,
            canonical(
                [segment if isinstance(segment, str) else None for segment in path]
            ),
            type_name(value),
            d.doc_id,
        )
        for d in inputs.documents
        for path, value in model.walk(d.doc)
    ]
    expected = [
        (*key, len(group), len(set(group)))
        for key, group in group_by(nodes, lambda node: node[:3]).items()
    ]
    assert_rows(exploration.document_schema_profile(spark, inputs.folder), expected)


def test_infer_column_types(spark, inputs):
    type_checks = {
        "unknown": lambda value: False,
        "boolean": lambda value: isinstance(value, bool),
        "int": lambda value: isinstance(value, Number)
        and model.to_int(value) is not None,
        "bigint": lambda value: isinstance(value, Number)
        and model.to_bigint(value) is not None,
        "double": lambda value: isinstance(value, Number),
        "date": lambda value: model.to_date(value) is not None,
        "string": lambda value: not isinstance(value, dict | list),
        "json": lambda value: True,
    }
    object_counts = Counter(d.feed for d in inputs.objects)
    expected = [
        (
            feed,
            attr,
            next(t for t in type_checks if all(map(type_checks[t], values))),
            len(values) < object_counts[feed],
            len(values),
        )
        for (feed, attr), values in values_per_key(inputs).items()
    ]
    assert_rows(exploration.infer_column_types(spark, inputs.folder), expected)


def test_key_cardinality(spark, inputs):
    values = values_per_key(inputs)
    actual = collect_rows(exploration.approx_key_cardinality(spark, inputs.folder))
    assert_rows(
        [row[:3] for row in actual],
        [(*key, len(group)) for key, group in values.items()],
    )
    for feed, attr, count, estimate in actual:
        exact = len(set(map(canonical, values[feed, attr])))
        assert abs(estimate - exact) <= max(0.05 * exact, 2)
        assert min(count, 1) <= estimate <= count


def test_sample_per_feed(spark, inputs):
    docs_by_feed = group_by(inputs.documents, lambda d: d.feed)
    docs_by_id = {d.doc_id: d for d in inputs.documents}
    samples_by_feed = group_by(
        collect_rows(exploration.sample_documents_per_feed(spark, inputs.folder)),
        lambda r: r[0],
    )
    assert {f: len(rows) for f, rows in samples_by_feed.items()} == {
        f: min(20, len(g)) for f, g in docs_by_feed.items()
    }
    for feed, rows in samples_by_feed.items():
        sampled_docs = [
            docs_by_id[doc_id] for doc_id in sorted({row[2] for row in rows})
        ]
        assert_rows(
            rows,
            [
                (d.feed, n, d.doc_id, canonical(d.doc), len(docs_by_feed[feed]))
                for n, d in enumerate(sampled_docs, 1)
            ],
        )


def test_sample_is_uniform_and_independent_of_row_order(spark, data_dir, tmp_path):
    large_inputs = Inputs(data_dir / "sf0.01")
    reversed_dir = write_tables(
        tmp_path, api_documents=large_inputs.table("api_documents")[::-1]
    )
    sampled_rows = collect_rows(
        exploration.sample_documents_per_feed(spark, large_inputs.folder)
    )
    assert_rows(
        exploration.sample_documents_per_feed(spark, reversed_dir), sampled_rows
    )

    docs_by_feed = group_by(large_inputs.documents, lambda d: d.feed)
    in_first_half = [
        doc_id < docs_by_feed[feed][size // 2].doc_id
        for feed, _, doc_id, _, size in sampled_rows
        if size > 100
    ]
    assert abs(sum(in_first_half) / len(in_first_half) - 0.5) <= 2 / math.sqrt(
        len(in_first_half)
    )


def key_catalogue(inputs):
    occurrences = [
        (d.feed, attr, type_name(v), d.captured_at)
        for d in inputs.objects
        for attr, v in d.doc.items()
    ]
    for feed_occurrences in group_by(occurrences, lambda row: row[0]).values():
        feed_start = min(row[3] for row in feed_occurrences)
        for key, group in group_by(feed_occurrences, lambda row: row[:3]).items():
            timestamps = sorted(row[3] for row in group)
            yield *key, len(timestamps), timestamps[0], timestamps[-1], timestamps[
                0
            ] - feed_start > timedelta(hours=72)


def test_stream_key_drift(spark, inputs):
    assert_rows(stream_key_drift(spark, inputs.folder), key_catalogue(inputs))
