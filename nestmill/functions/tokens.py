"""Extract search tokens from JSON documents.

A value that contains another value also has all of its tokens. The converse does not hold, so
token matching only generates candidates, which must be verified with an exact containment check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestmill.functions.access import get_string
from nestmill.functions.parsing import STRING_PATTERN
from nestmill.functions.recursive import extract_leaves

# Markers for object, array and scalar roots. None of them collides with a token or a number.
ROOT_TYPE_MARKERS = ["{", "[", ","]

_SCALAR_WITH_COLON = rf':?{STRING_PATTERN}|[^"{{}}\[\],:]++'


def extract_scalars(json_text: Column) -> Column:
    """Return the distinct keys and scalars at any depth of canonical JSON, in serialized form.

    String values of object members keep their leading colon.
    """
    return F.array_distinct(
        F.regexp_extract_all(json_text, F.lit(_SCALAR_WITH_COLON), 0)
    )


def key_value_token(scalar: Column) -> dict[str, Column]:
    """Build the token_kind and token columns for one element of ``extract_scalars``.

    Object keys, strings in arrays and top-level strings are 'key' tokens, since key existence checks
    match all three. Every other scalar is a 'value' token in canonical JSON.
    """
    is_key = scalar.startswith('"')
    unquoted = F.when(
        scalar.contains("\\"), get_string(F.parse_json(scalar))
    ).otherwise(F.btrim(scalar, F.lit('"')))
    return {
        "token_kind": F.when(is_key, "key").otherwise("value"),
        "token": F.when(is_key, unquoted).otherwise(F.btrim(scalar, F.lit(":"))),
    }


def path_hashes(json_text: Column) -> Column:
    """Return one hash for each distinct (key path, scalar value) pair."""
    scalars = F.filter(
        extract_leaves(json_text, positions=False),
        lambda leaf: ~leaf.leaf_type.isin("object", "array"),
    )
    return F.array_distinct(
        F.transform(scalars, lambda leaf: F.xxhash64(leaf.leaf_path, leaf.val))
    )


def root_type_marker(json_text: Column) -> Column:
    """Return the object, array or scalar marker for canonical JSON, based on its first character."""
    return (
        F.when(json_text.startswith("{"), "{")
        .when(json_text.startswith("["), "[")
        .otherwise(",")
    )
