"""Arrow UDFs for traversing JSON to arbitrary depth, which native Spark expressions cannot do.

Each UDF expects valid JSON text and runs on Arrow batches. Validation, joins and aggregation are left
to Spark.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_leaves(text: Column, positions: bool = True) -> Column:
    """Return every scalar and empty container as (leaf_path, depth, leaf_type, val).

    The path is a JSON array of keys and, unless ``positions`` is false, array indices.
    """

    def collect_leaves(document: str) -> list[tuple]:
        return [
            (f"[{path[1:]}]", depth, _TYPE_NAMES[type(value)], _serialize_json(value))
            for path, depth, value in _walk(document, ",{}" if positions else "")
            if not (value and isinstance(value, dict | list))
        ]

    string = pa.string()
    return _apply_arrow_udf(
        collect_leaves,
        _struct_list_type(
            leaf_path=string, depth=pa.int32(), leaf_type=string, val=string
        ),
        text,
    )


def count_paths(text: Column) -> Column:
    """Count all values by (json_path, json_type), using null as a wildcard for array indices."""

    def count_document_paths(document: str) -> list[tuple]:
        counts = Counter(
            (path, type(value)) for path, _, value in _walk(document, ",null")
        )
        return [
            (f"[{path[1:]}]", _TYPE_NAMES[value_type], n)
            for (path, value_type), n in counts.items()
        ]

    return_type = _struct_list_type(
        json_path=pa.string(), json_type=pa.string(), occurrences=pa.int64()
    )
    return _apply_arrow_udf(count_document_paths, return_type, text)


def flatten_tree(text: Column, children_key: str) -> Column:
    """Flatten an object and its descendants under ``children_key`` into an array of (positions, node).

    ``positions`` is the index path from the root, and ``node`` is the node's JSON text without its children.
    """

    def collect_nodes(document: str) -> list[tuple]:
        nodes = []
        stack = [
            ([], json.loads(document, parse_int=str.encode, parse_float=str.encode))
        ]
        while stack:
            positions, node = stack.pop()
            if isinstance(node, dict):
                children = node.pop(children_key, None)
                nodes.append((positions, _serialize_json(node)))
                if isinstance(children, list):
                    stack += [
                        ([*positions, index], child)
                        for index, child in enumerate(children)
                    ]
        return nodes

    return _apply_arrow_udf(
        collect_nodes,
        _struct_list_type(positions=pa.list_(pa.int32()), node=pa.string()),
        text,
    )


def contains_pairwise(outer: Column, inner: Column) -> Column:
    """Check row-wise containment between two columns. See ``predicates.contains`` for the semantics."""
    return make_contains_udf()(outer, inner)


def make_contains_udf() -> Callable[[Column, Column], Column]:
    """Create the Arrow UDF used by ``contains_pairwise``."""

    def check_containment(outer_texts: pa.Array, inner_texts: pa.Array) -> pa.Array:
        parse_cached = functools.lru_cache(maxsize=1024)(_parse_json)
        results = []
        for outer, inner in zip(outer_texts.to_pylist(), inner_texts.to_pylist()):
            has_null = outer is None or inner is None
            results.append(
                None
                if has_null
                else _contains(parse_cached(outer), parse_cached(inner), top=True)
            )
        return pa.array(results, pa.bool_())

    return F.arrow_udf(check_containment, "boolean")


def normalize_number(number: str) -> str:
    """Format a JSON number without an exponent or trailing zeros, unless the exponent is too large to expand."""
    if "e" in number or "E" in number:
        if not re.search(r"[eE][-+]?0*[0-9]{1,3}$", number):
            return number
        number = format(Decimal(number), "f")
    if "." in number:
        number = number.rstrip("0").rstrip(".")
    return "0" if number == "-0" else number


# Numbers are parsed into bytes of their normalized text, so they stay exact and never equal a string or boolean.
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}


def _parse_json(text: str) -> object:
    return json.loads(text, parse_int=_parse_number, parse_float=_parse_number)


def _parse_number(number: str) -> bytes:
    return normalize_number(number).encode()


def _quote_string(text: str) -> str:
    quoted = json.encoder.encode_basestring(text)
    if "\\u00" not in quoted:
        return quoted
    return re.sub(
        r"(\\u)(....)|\\.", lambda m: m[1] + m[2].upper() if m[1] else m[0], quoted
    )


def _serialize_json(value: object) -> str:
    if isinstance(value, bytes):
        return value.decode()
    if isinstance(value, str):
        return _quote_string(value)
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{_quote_string(key)}:{_serialize_json(child)}"
                    for key, child in value.items()
                ]
            )
            + "}"
        )
    return (
        "[" + ",".join(map(_serialize_json, value)) + "]"
        if isinstance(value, list)
        else json.dumps(value)
    )


def _walk(text: str, index_template: str) -> Iterator[tuple[str, int, object]]:
    stack = [("", 0, _parse_json(text))]
    while stack:
        path, depth, value = entry = stack.pop()
        yield entry
        if isinstance(value, dict):
            stack += [
                (f"{path},{_quote_string(k)}", depth + 1, v) for k, v in value.items()
            ]
        elif isinstance(value, list):
            stack += [
                (path + index_template.format(i), depth + 1, v)
                for i, v in enumerate(value)
            ]


def _contains(outer: object, inner: object, top: bool = False) -> bool:
    if isinstance(inner, dict):
        return isinstance(outer, dict) and all(
            key in outer and _contains(outer[key], value)
            for key, value in inner.items()
        )
    if isinstance(inner, list):
        return isinstance(outer, list) and all(
            any(_contains(outer_item, inner_item) for outer_item in outer)
            for inner_item in inner
        )
    return outer == inner or (top and isinstance(outer, list) and inner in outer)


def _struct_list_type(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(fields))


def _apply_arrow_udf(
    func: Callable[[str], list[tuple]], return_type: pa.DataType, text: Column
) -> Column:
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            None if document is None else func(document)
            for document in texts.to_pylist()
        ]
        try:
            return pa.array(results, return_type)
        except UnicodeEncodeError:
            return pa.array(
                [
                    rows and list(map(_replace_lone_surrogates, rows))
                    for rows in results
                ],
                return_type,
            )

    return F.arrow_udf(process_batch, from_arrow_type(return_type))(text)


def _replace_lone_surrogates(row: tuple) -> tuple:
    """Replace unpaired surrogates with a question mark, matching Spark's parser."""
    return tuple(
        field.encode(errors="replace").decode() if isinstance(field, str) else field
        for field in row
    )
