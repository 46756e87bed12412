"""Test feed document validation, path extraction, unnesting and typing against pure-Python reference results."""

import json

from nestmill.plans import documents
from tests import json_model as model
from tests.inputs import assert_rows, group_by
from tests.json_model import ABSENT, canonical, get, list_or_empty, text, type_name


def test_validate_normalize(spark, inputs):
    def expected_row(record):
        normalized = canonical(model.load(record.response))
        return (
            record.doc_id,
            (
                "missing"
                if record.response is None
                else "valid" if normalized else "invalid"
            ),
            normalized,
        )

    assert_rows(
        documents.document_validate_normalize(spark, inputs.folder),
        map(expected_row, inputs.table("api_documents")),
    )


def test_typed_records(spark, inputs, warehouse):
    readers = {
        "id": text,
        "status": text,
        "score": model.to_double,
        "issued": model.to_date,
        "meta": model.to_json,
    }

    def expected_row(d):
        values = {key: read(get(d.doc, key)) for key, read in readers.items()}
        invalid_keys = [
            key
            for key in readers
            if values[key] is None and text(get(d.doc, key)) is not None
        ]
        return (
            d.doc_id,
            *values.values(),
            ",".join(invalid_keys) or None,
            len(d.doc.keys() - readers.keys()),
        )

    expected = [expected_row(d) for d in inputs.objects]
    assert_rows(
        documents.document_typed_records(spark, inputs.folder, warehouse), expected
    )
    assert warehouse.read("typed_documents").count() == sum(
        r[-2] is None for r in expected
    )


def test_items_table(spark, inputs, warehouse):
    expected = [
        (
            d.doc_id,
            pos,
            text(get(d.doc, "id")),
            text(get(item, "code")),
            model.to_int(get(item, "qty")),
            model.to_double(get(item, "price")),
            *d("captured_at captured_by"),
        )
        for d in inputs.objects
        for pos, item in enumerate(list_or_empty(get(d.doc, "items")))
        if isinstance(item, dict)
    ]
    assert_rows(
        documents.document_items_table(spark, inputs.folder, warehouse), expected
    )
    types = [(d.doc_id, type_name(get(d.doc, "items"))) for d in inputs.objects]
    type_mismatches = [row for row in types if row[1] not in (None, "null", "array")]
    assert_rows(
        warehouse.read("misshapen_items").select("doc_id", "json_type"), type_mismatches
    )


def test_path_extract(spark, inputs):
    def get_by_key_or_index(value, segment):
        return get(value, int(segment) if isinstance(value, list) else segment)

    def expected_row(d):
        item = get_by_key_or_index(get(d.doc, "items"), "1")
        extracted = [get(item, "code"), get(d.doc, "geo", "zone")]
        extracted += [get(d.doc, key) for key in ("geo.zone", 'size "xl"', "")]
        extracted += [
            get_by_key_or_index(d.doc, "1"),
            get_by_key_or_index(get(d.doc, "tags"), "-1"),
            get(d.doc, 1),
        ]
        return d.doc_id, canonical(item), *map(text, extracted)

    assert_rows(
        documents.document_path_extract(spark, inputs.folder),
        map(expected_row, inputs.documents),
    )


def test_null_kinds(spark, inputs):
    def expected_row(record):
        doc = model.load(record.response)
        has_status = None if doc is ABSENT else model.has_key(doc, "status")
        status = get(doc, "status")
        return (
            record.doc_id,
            type_name(doc),
            has_status,
            type_name(status),
            canonical(status),
            text(status),
        )

    assert_rows(
        documents.document_null_kinds(spark, inputs.folder),
        map(expected_row, inputs.table("api_documents")),
    )


def parse_top_level_members(response):
    """Return the top-level (key, value) pairs. The parser calls the hook for the outermost object last."""
    parsed_objects = []

    def collect_pairs(pairs):
        parsed_objects.append(pairs)
        return dict(pairs)

    json.loads(
        response,
        parse_int=model.Number,
        parse_float=model.Number,
        object_pairs_hook=collect_pairs,
    )
    return parsed_objects[-1]


def test_members_preserve_source_order_and_duplicate_keys(spark, inputs):
    expected = []
    for d in inputs.objects:
        pairs = parse_top_level_members(d.response)
        for pos, (key, value) in enumerate(pairs):
            expected.append(
                (d.doc_id, pos, key, canonical(value), key in dict(pairs[pos + 1 :]))
            )
    assert_rows(documents.document_members_as_written(spark, inputs.folder), expected)


def test_list_elements(spark, inputs):
    expected = [
        (
            d.doc_id,
            pos,
            len(d.doc),
            canonical(item),
            text(item),
            *d("captured_at captured_by"),
        )
        for d in inputs.documents
        for pos, item in enumerate(list_or_empty(d.doc))
    ]
    assert_rows(documents.document_list_elements(spark, inputs.folder), expected)


def test_parallel_lists(spark, inputs):
    expected = []
    for d in inputs.objects:
        times, values = list_or_empty(get(d.doc, "times")), list_or_empty(
            get(d.doc, "values")
        )
        min_length, max_length = sorted([len(times), len(values)])
        expected += [
            (
                d.doc_id,
                pos,
                model.to_bigint(get(times, pos)),
                model.to_double(get(values, pos)),
                pos >= min_length,
            )
            for pos in range(max_length)
        ]
    assert_rows(documents.document_parallel_lists(spark, inputs.folder), expected)


def test_distinct_documents(spark, inputs):
    expected = [
        (group[0].doc_id, normalized, len(group), len({d.response for d in group}))
        for normalized, group in group_by(
            inputs.documents, lambda d: canonical(d.doc)
        ).items()
    ]
    assert_rows(documents.distinct_documents(spark, inputs.folder), expected)


def test_leaf_values(spark, inputs):
    expected = [
        (d.doc_id, canonical(list(path)), len(path), type_name(value), canonical(value))
        for d in inputs.documents
        for path, value in model.walk(d.doc)
        if not isinstance(value, dict | list) or not value
    ]
    assert_rows(documents.document_leaf_values(spark, inputs.folder), expected)


def test_tree_table(spark, inputs):
    def flatten_subtree(doc_id, node, path, parent_path):
        descendants = [
            row
            for pos, child in enumerate(list_or_empty(get(node, "children")))
            if isinstance(child, dict)
            for row in flatten_subtree(doc_id, child, f"{path}/{pos}", path)
        ]
        staff = model.to_int(get(node, "staff"))
        total = (staff or 0) + sum(row[5] or 0 for row in descendants)
        return [
            (
                doc_id,
                path,
                parent_path,
                path.count("/"),
                text(get(node, "name")),
                staff,
                len(descendants) + 1,
                total,
            ),
            *descendants,
        ]

    roots = [d for d in inputs.objects if isinstance(get(d.doc, "children"), list)]
    expected = [
        row for d in roots for row in flatten_subtree(d.doc_id, d.doc, "", None)
    ]
    assert_rows(documents.document_tree_table(spark, inputs.folder), expected)
