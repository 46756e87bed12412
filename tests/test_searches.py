"""Tests for filter matching and index searches against a brute-force scan of all documents."""

import json
import re
from collections import Counter
from datetime import UTC, datetime
from unittest.mock import patch

import pytest

from nestmill.operators.filters import create_filter_table
from nestmill.operators.search import KeyValueIndex
from nestmill.plans import searches
from nestmill.sources.inputs import read_table
from nestmill.sources.warehouse import Batch
from nestmill.streaming.documents import stream_filter_matches
from tests import json_model as model
from tests.inputs import assert_rows, group_by, collect_rows, write_tables
from tests.json_model import canonical
from tests.settings import session_settings
from tests.spies import physical_plan, list_plan_nodes, written_frames
from tests.test_warehouse import list_data_files, reopen_warehouse

KEY_SEARCH_KINDS = ("has_key", "has_any", "has_all")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with the default thresholds, then as if the filter table were too large to broadcast or push down."""
    if request.param == "shuffled":
        monkeypatch.setattr("nestmill.operators.filters.BROADCAST_BYTES", 0)
        monkeypatch.setattr("nestmill.operators.search._PUSHED_TOKENS", 0)


@pytest.mark.usefixtures("either_join")
def test_key_filters_match_documents_and_report_invalid_filters(
    spark, inputs, warehouse
):
    expected = [(f.filter_id, d.doc_id) for f, d in inputs.matches(*KEY_SEARCH_KINDS)]
    assert_rows(
        searches.document_key_filters(spark, inputs.folder, warehouse), expected
    )
    invalid_ids = {f("filter_id") for f in inputs.table("saved_filters")} - {
        f("filter_id") for f in inputs.filters
    }
    assert_rows(warehouse.read("unusable_filters").select("filter_id"), invalid_ids)


@pytest.mark.usefixtures("either_join")
def test_containment_join(spark, inputs):
    expected = [(f.filter_id, d.doc_id) for f, d in inputs.matches("contains")]
    assert_rows(searches.document_containment_join(spark, inputs.folder), expected)


@pytest.mark.usefixtures("either_join")
def test_contained_by(spark, inputs):
    expected = [
        (f.filter_id, d.doc_id, canonical(d.doc))
        for f, d in inputs.matches("contained_by")
    ]
    assert_rows(searches.document_contained_by(spark, inputs.folder), expected)


def expected_key_value_entries(inputs):
    entries = set()
    for d in inputs.documents:
        for path, value in model.walk(d.doc):
            is_object_field = bool(path) and isinstance(path[-1], str)
            if is_object_field:
                entries.add(("key", path[-1], d.doc_id))
            if isinstance(value, str) and not is_object_field:
                entries.add(("key", value, d.doc_id))
            elif not isinstance(value, dict | list):
                entries.add(("value", canonical(value), d.doc_id))
    return entries


def test_index_contains_every_key_and_value(spark, inputs):
    assert_rows(
        searches.key_value_index_build(spark, inputs.folder),
        expected_key_value_entries(inputs),
    )


def expected_path_entries(inputs):
    return {
        (
            tuple(segment for segment in path if isinstance(segment, str)),
            canonical(value),
            d.doc_id,
        )
        for d in inputs.documents
        for path, value in model.walk(d.doc)
        if not isinstance(value, dict | list)
    }


def test_index_comparison(spark, inputs, warehouse):
    actual = searches.search_index_comparison(spark, inputs.folder, warehouse)
    expected = []
    for kind, entries, table in [
        ("key_value", expected_key_value_entries(inputs), "document_index"),
        ("path", expected_path_entries(inputs), "document_path_index"),
    ]:
        token_counts = Counter(entry[:2] for entry in entries)
        size_bytes = sum(
            path.stat().st_size for path in list_data_files(warehouse.table(table))
        )
        expected.append(
            (
                kind,
                len(entries),
                len(token_counts),
                max(token_counts.values(), default=None),
                size_bytes,
            )
        )
    assert_rows(actual, expected)


def test_compaction_reduces_file_count_and_preserves_entries_and_search_results(
    spark, inputs, warehouse, tmp_path
):
    rows = inputs.table("api_documents")
    searches.compact_document_store(
        spark, write_tables(tmp_path, api_documents=rows[:50]), warehouse, batches=1
    )
    folder = write_tables(tmp_path, api_documents=rows[50:])
    report = collect_rows(
        searches.compact_document_store(
            spark, folder, reopen_warehouse(warehouse), batches=2
        )
    )
    entries = {
        "documents": [d("doc_id") for d in inputs.documents],
        "key_value_index": expected_key_value_entries(inputs),
    }
    entries["path_index"] = expected_path_entries(inputs)
    assert_rows(
        [row[:3] for row in report],
        [(n, len(e), len({entry[-1] for entry in e})) for n, e in entries.items()],
    )
    assert all(
        files_before >= 3 and files_after == 1 and size > 0
        for *_, files_before, _, files_after, size in report
    )

    store = searches.DocumentStore(warehouse)
    matches_df = store.path_index.search(
        store.documents.read(), read_table(spark, inputs.folder, "saved_filters")
    )
    assert_rows(
        matches_df.select("filter_id", "doc_id"),
        [(f.filter_id, d.doc_id) for f, d in inputs.matches("contains")],
    )


def test_selective_search_scans_few_rows_without_python_udfs(spark, warehouse):
    documents_table = warehouse.table("documents", sort_by=["doc_id"])
    index = KeyValueIndex(warehouse.table("index"), ["doc_id"])
    documents_df = spark.range(8000).selectExpr(
        "id AS doc_id", "to_json(struct('any' AS a, id AS b)) AS doc_json"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        documents_table.replace(documents_df)
        index.rebuild(documents_table.read())
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matches_df = index.search_for(
            documents_table.read(), {1: ("contains", {"a": "any", "b": 77})}
        )
        assert [row.doc_id for row in matches_df.collect()] == [77]
    plan = matches_df._jdf.queryExecution().executedPlan()
    assert not re.search("Outer|Python", plan.toString())
    scans = (plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size()))
    assert sum(scan.metrics().apply("numOutputRows").value() for scan in scans) < 2000


@pytest.mark.usefixtures("either_join")
def test_key_value_index_search(spark, inputs):
    matches_by_filter = group_by(
        inputs.matches(*KEY_SEARCH_KINDS, "contains"), lambda pair: pair[0].filter_id
    )
    expected = []
    for saved_filter in inputs.filters:
        doc_ids = [
            d.doc_id for _, d in matches_by_filter.get(saved_filter.filter_id, [])
        ]
        if saved_filter.test_kind != "contained_by":
            expected.append(
                (
                    saved_filter.filter_id,
                    len(doc_ids),
                    min(doc_ids, default=None),
                    max(doc_ids, default=None),
                )
            )
    assert_rows(searches.key_value_index_search(spark, inputs.folder), expected)


def test_path_index_search(spark, inputs):
    expected = [
        (filter_id, *person("line_id pos id"))
        for filter_id, pattern in searches.PERSON_PATTERNS.items()
        for person in inputs.persons
        if model.contains(person.raw, pattern)
    ]
    assert_rows(searches.path_index_search(spark, inputs.folder), expected)


def test_index_refresh_matches_full_scan_and_is_idempotent(
    spark, inputs, warehouse, tmp_path
):
    retained = [
        o
        for o in inputs.observations
        if o.captured_at >= datetime(2024, 2, 19, tzinfo=UTC)
    ]
    expected = [
        (filter_id, *o("response_id pos city_name"))
        for filter_id, (kind, operand) in searches.OBSERVATION_FILTERS.items()
        for o in retained
        if model.matches_filter(o.raw, kind, model.load(json.dumps(operand)))
    ]
    initial_folder = write_tables(
        tmp_path, weather_responses=inputs.table("weather_responses")[:45]
    )
    searches.weather_index_refresh(spark, initial_folder, reopen_warehouse(warehouse))
    for _ in range(2):
        assert_rows(
            searches.weather_index_refresh(spark, inputs.folder, warehouse), expected
        )
    indexed_df = (
        warehouse.read("observation_index").select("response_id", "pos").distinct()
    )
    assert_rows(indexed_df, [o("response_id pos") for o in retained if o.raw])


def daily_matches(inputs):
    groups = group_by(
        inputs.matches(), lambda pair: (pair[0].filter_id, pair[1].captured_at.date())
    )
    return [
        (*key, len(group), min(d.doc_id for _, d in group))
        for key, group in groups.items()
    ]


def test_stream_filter_matches(spark, inputs, warehouse):
    expected = daily_matches(inputs)
    assert_rows(stream_filter_matches(spark, inputs.folder, warehouse), expected)
    assert warehouse.read("filter_matches").count() == sum(row[2] for row in expected)


def get_max_plan_output_rows(plan):
    metric = plan.metrics().get("numOutputRows")
    child_maxima = (
        get_max_plan_output_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])


def test_shared_key_does_not_cause_cartesian_product(spark, warehouse):
    documents_df = spark.range(500).selectExpr(
        "id AS doc_id", "to_json(struct(id AS shared)) AS doc_json"
    )
    index = KeyValueIndex(warehouse.table("index"), ["doc_id"])
    index.rebuild(documents_df)
    filters_df = create_filter_table(
        spark, {n: ("contains", {"shared": n}) for n in range(-1, 40)}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), written_frames() as written_dfs:
        assert_rows(
            index.search(documents_df, filters_df).select("filter_id", "doc_id"),
            [(n, n) for n in range(40)],
        )
        assert len(written_dfs[-1].collect()) == 40
    assert (
        get_max_plan_output_rows(physical_plan(written_dfs[-1]))
        <= index.table.read().count()
    )


def test_adding_documents_does_not_shuffle_index_entries(spark, warehouse):
    index = KeyValueIndex(warehouse.table("index"), ["doc_id"])
    with written_frames() as written_dfs:
        index.add(
            spark.range(2).selectExpr(
                "id AS doc_id", "to_json(struct(id AS a)) AS doc_json"
            ),
            Batch("feed"),
        )
    assert (
        "Exchange"
        not in physical_plan(written_dfs[-1]).toString().partition("Generate")[0]
    )
    assert collect_rows(index.table.read().select("token", "doc_id")) == [
        ("0", 0),
        ("1", 1),
        ("a", 0),
        ("a", 1),
    ]


def test_search_with_few_filters_scans_index_once(spark, warehouse):
    documents_df = spark.range(20).selectExpr(
        "id AS doc_id", "to_json(struct(id AS shared)) AS doc_json"
    )
    index = KeyValueIndex(warehouse.table("index"), ["doc_id"])
    index.rebuild(documents_df)
    filters = {n: ("contains", {"shared": n}) for n in (-1, 3, 7)}
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), written_frames() as written_dfs:
        assert_rows(
            index.search_for(documents_df, filters).select("filter_id", "doc_id"),
            [(3, 3), (7, 7)],
        )
    scans = (
        node
        for node in list_plan_nodes(physical_plan(written_dfs[-1]))
        if node.nodeName().startswith("Scan")
    )
    assert sum("token_kind" in scan.schema().fieldNames() for scan in scans) == 1


def test_adding_documents_needs_no_extra_scan_to_compute_size(spark, inputs, warehouse):
    responses_df = read_table(spark, inputs.folder, "weather_responses")
    with patch.object(
        type(responses_df), "agg", side_effect=AssertionError("a further pass")
    ):
        searches.ObservationArchive(warehouse).add(
            responses_df, Batch("all", 2**63 - 1)
        )
    assert warehouse.read("raw_observations").count() == len(inputs.observations)


def test_index_refresh_handles_empty_period_and_edge_case_responses(spark, tmp_path):
    # These responses are synthetic test data.
    rain_payload = (
        '{"list": [{"name": "Varnholt"}, {}, 5, {"name": null, "rain": null}]}'
    )
    responses = [
        (1, rain_payload),
        (1, rain_payload),
        (2, None),
        (3, ""),
        (4, '{"list": []}'),
        (None, rain_payload),
    ]
    rows = [
        {
            "response_id": n,
            "response": body,
            "captured_at": datetime(2024, 3, 2, tzinfo=UTC),
        }
        for n, body in responses
    ]
    folder = write_tables(
        tmp_path,
        weather_responses=[*rows, {"response_id": 5, "response": rain_payload}],
    )
    assert_rows(
        searches.weather_index_refresh(spark, folder),
        [(1, 1, 0, "Varnholt"), (5, 1, 3, None)] * 2,
    )
