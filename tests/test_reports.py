"""Tests for functional dependency discovery and the SQL tag report against brute-force reference implementations."""

import itertools
import json
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from nestmill.functions.parsing import parse
from nestmill.plans.dependencies import (
    measure_functional_dependencies,
    discover_dependencies,
)
from nestmill.plans.scripts import sql_script_tag_report
from tests import json_model as model
from tests.inputs import Inputs, assert_rows, group_by, write_tables
from tests.json_model import canonical, get, text
from tests.settings import session_settings
from tests.spies import physical_plan, list_plan_nodes, written_frames


def count_dependencies(objects):
    pair_counts = defaultdict(lambda: defaultdict(Counter))
    for kind, value in objects:
        non_null_fields = [
            (key, canonical(item)) for key, item in value.items() if item is not None
        ]
        for (determinant, determinant_value), (
            dependent,
            dependent_value,
        ) in itertools.permutations(non_null_fields, 2):
            pair_counts[kind, determinant, dependent][determinant_value][
                dependent_value
            ] += 1
    expected = []
    for key, groups in pair_counts.items():
        sizes, violations = zip(
            *(
                (group.total(), group.total() - max(group.values()))
                for group in groups.values()
            )
        )
        expected.append(
            (*key, sum(sizes), len(groups), sum(map(bool, violations)), sum(violations))
        )
    return expected


def test_discover_dependencies_matches_reference(spark, inputs):
    records_by_kind = {
        "person": inputs.persons,
        "posting": inputs.postings,
        "observation": inputs.observations,
    }
    objects = [
        (kind, record.raw)
        for kind, records in records_by_kind.items()
        for record in records
    ]
    conditions = [
        item
        for record in inputs.observations
        for item in model.list_or_empty(get(record.raw, "weather"))
    ]
    expected = count_dependencies(
        objects + [("condition", item) for item in conditions if isinstance(item, dict)]
    )
    assert_rows(discover_dependencies(spark, inputs.folder), expected)


@pytest.mark.parametrize("common_from", [1, 3, 1000])
def test_dependencies_are_exact_for_any_frequency_threshold(spark, common_from):
    pairs = [
        ("1", '"x"'),
        ("1.0", '"x"'),
        ("1", '"y"'),
        ("1", '"x\\u0000"'),
        ('"1"', '"x"'),
        ("[1]", '"x"'),
    ]
    json_rows = [
        (f'{{"a":{a},"b":{b}}}',) for a, b in [*pairs, ("[1]", '"y"'), ("1", "null")]
    ]
    records_df = spark.createDataFrame([*json_rows, ("[1]",), (None,)], "text string")
    result_df = measure_functional_dependencies(
        records_df, F.parse_json("text"), common_from=common_from
    )
    assert_rows(result_df, [("a", "b", 7, 3, 2, 3), ("b", "a", 7, 3, 2, 3)])


@pytest.mark.parametrize("common_from", [15, 1000])
def test_dependencies_are_exact_for_wide_duplicate_and_edge_case_records(
    spark, common_from
):
    wide_records = [
        {f"key {k}": [k, n % (k % 5 + 1)] for k in range(n, 40)} for n in range(8)
    ]
    narrow_records = [
        {"a": n % 3, "b": (n + 1) % 4, "": None if n % 5 else {"of": n % 2, "x": None}}
        for n in range(30)
    ]
    values = [
        *wide_records,
        *narrow_records,
        *narrow_records[:7],
        {"a": 1},
        {"a": 1, "key 39": [39, 0]},
        {},
    ]
    objects = [(kind, value) for kind in ("feed", None) for value in values] + [
        (None, {"a": 0, "b": 0})
    ]
    rows = [(kind, json.dumps(value)) for kind, value in objects] + [
        ("feed", None),
        ("feed", ""),
        (None, "[1, 2]"),
    ]
    records_df = spark.createDataFrame(rows, "kind string, text string")
    result_df = measure_functional_dependencies(
        records_df, parse(F.col("text")), "kind", common_from=common_from
    )
    assert_rows(
        result_df,
        count_dependencies(
            (kind, model.load(json.dumps(value))) for kind, value in objects
        ),
    )


def test_empty_input_has_no_dependencies(spark):
    assert measure_functional_dependencies(
        spark.createDataFrame([], "text string"), F.parse_json("text")
    ).isEmpty()


def test_co_occurring_values_share_one_shuffled_record_copy(spark):
    city_columns = (
        "id % 10 AS city, concat('name ', id % 10) AS name, array(id % 10) AS place"
    )
    records_df = spark.range(200).selectExpr(
        f"to_json(struct(id, concat('page ', id) AS page, {city_columns})) AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), written_frames() as written_dfs:
        with patch("nestmill.sources.filesystem.Files.remove"):
            measure_functional_dependencies(records_df, F.parse_json("text"))
    (arrow_node,) = (
        node
        for df in written_dfs
        for node in list_plan_nodes(physical_plan(df))
        if node.nodeName() == "MapInArrow"
    )
    assert arrow_node.child().execute().count() <= 2 * 200


def expected_tag_summaries(inputs):
    parsers = {
        ("score",): model.to_double,
        ("issued",): model.to_date,
        ("meta", "version"): model.to_int,
    }
    by_tag = defaultdict(list)
    for first, *_ in group_by(
        inputs.objects, lambda d: (d.feed, canonical(d.doc))
    ).values():
        fields = [parser(get(first.doc, *path)) for path, parser in parsers.items()]
        has_cast_error = any(
            value is None and text(get(first.doc, *path)) is not None
            for value, path in zip(fields, parsers)
        )
        for tag in set(map(text, model.list_or_empty(get(first.doc, "tags")))) - {None}:
            by_tag[first.feed, tag].append((has_cast_error, *fields))
    for key, documents in by_tag.items():
        cast_errors, scores, issue_dates, versions = (
            [v for v in column if v is not None] for column in zip(*documents)
        )
        aggregations = [
            (max, scores),
            (min, issue_dates),
            (max, issue_dates),
            (max, versions),
        ]
        yield *key, len(documents), sum(cast_errors), *(
            agg(values, default=None) for agg, values in aggregations
        )


def test_sql_tag_report_includes_newly_added_documents(
    spark, inputs, warehouse, tmp_path
):
    folder = write_tables(tmp_path, api_documents=inputs.table("api_documents"))
    sql_script_tag_report(spark, folder, warehouse)
    payloads = [
        f'{{"tags":["a",1e1,null,"a"],"meta":{{"version":{version}}}}}'
        for version in ("2.0", "2", '"2"')
    ]
    payloads += [
        '{"tags":["a"],"score":" 1.5 ","issued":"2024-02-29"}',
        '{"tags":["a"]} trailing',
    ]
    write_tables(
        tmp_path,
        api_documents=[
            {"doc_id": 10**15 + n, "response": body} for n, body in enumerate(payloads)
        ],
    )
    assert_rows(
        sql_script_tag_report(spark, folder, warehouse),
        expected_tag_summaries(Inputs(folder)),
    )
