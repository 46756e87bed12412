"""Type checks, path access and text extraction for VARIANT values.

These functions distinguish three null-like cases. JSON null is a regular value. A missing key, an
out-of-range index or a lookup on the wrong container type returns SQL NULL. SQL NULL input propagates.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestmill.functions.parsing import canonical

JSON_TYPES = ("object", "array", "string", "number", "boolean", "null")

_PLAIN_KEY_PATTERN = re.compile(r"[\w.-]+")
_ARRAY_INDEX_PATTERN = re.compile(r"[0-9]{1,9}")


def is_object(value: Column) -> Column:
    """Check whether the value is an object, without copying its members."""
    return F.isnotnull(F.try_variant_get(value, "$", "struct<>"))


def is_array(value: Column) -> Column:
    """Check whether the value is an array, without copying its elements."""
    return F.isnotnull(array_length(value))


def is_given(value: Column) -> Column:
    """Check that the value is neither SQL NULL nor JSON null."""
    return F.isnotnull(value) & ~F.is_variant_null(value)


def type_of(value: Column) -> Column:
    """Return the value's type as one of ``JSON_TYPES``, or NULL if the value is missing."""
    return (
        F.when(F.isnotnull(get_string(value)), "string")
        .when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(F.is_variant_null(value), "null")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .when(F.isnotnull(value), "number")
    )


def assert_json_type(value: Column, json_type: str) -> Column:
    """Return the value unchanged, failing the job if its type differs from ``json_type``.

    Other functions return NULL or no rows for the wrong container type. Wrap their input with this
    function where that would mask an error.
    """
    message = F.concat(F.lit(f"expected a JSON {json_type} but found "), type_of(value))
    return F.when(type_of(value) != json_type, F.raise_error(message)).otherwise(value)


def get_string(value: Column) -> Column:
    """Return the content of a JSON string, or NULL for other types."""
    return F.try_variant_get(value, "$", "binary").cast("string")


def text_of(value: Column) -> Column:
    """Return the content of a string, NULL for JSON null, and canonical JSON for other types."""
    return F.coalesce(
        get_string(value), F.when(~F.is_variant_null(value), canonical(value))
    )


def members(value: Column) -> Column:
    """Return an object as ``map<string,variant>``, or NULL for other types."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def object_keys(value: Column) -> Column:
    """Return an object's keys, or NULL for other types."""
    return F.map_keys(F.try_variant_get(value, "$", "map<string,struct<>>"))


def elements(value: Column) -> Column:
    """Return a JSON array as ``array<variant>``, or NULL for other types."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_array(value: Column) -> Column:
    """Return an array's elements, wrapping any other value in a single-element array."""
    return F.ifnull(elements(value), F.array(value))


def array_length(value: Column) -> Column:
    """Return an array's length, or NULL for other types."""
    return F.array_size(F.try_variant_get(value, "$", "array<struct<>>"))


def member(value: Column, *keys: str) -> Column:
    """Return the value under nested object keys. Keys match literally, including special characters."""
    if not keys:
        return value
    if all(_PLAIN_KEY_PATTERN.fullmatch(key) for key in keys):
        return F.try_variant_get(
            value, "$" + "".join(f'["{key}"]' for key in keys), "variant"
        )
    return member(F.try_element_at(members(value), F.lit(keys[0])), *keys[1:])


def element(value: Column, index: int) -> Column:
    """Return the array element at a zero-based index. A negative index returns NULL."""
    if index < 0:
        return F.lit(None).cast("variant")
    return F.try_variant_get(value, f"$[{index}]", "variant")


def get_path(value: Column, *segments: str | int) -> Column:
    """Return the value at a path. A numeric segment is a key for objects and an index for arrays."""
    segments = tuple(map(str, segments))
    for index, segment in enumerate(segments):
        if _ARRAY_INDEX_PATTERN.fullmatch(segment):
            parent = member(value, *segments[:index])
            child = F.coalesce(element(parent, int(segment)), member(parent, segment))
            return get_path(child, *segments[index + 1 :])
    return member(value, *segments)


def get_path_text(value: Column, *segments: str | int) -> Column:
    """Return the value at a path of keys and indices as text."""
    return text_of(get_path(value, *segments))
