"""Infer column types and names for JSON values.

Each value's compatible types are encoded as a bitmask, so the types compatible with an entire column
are the bitwise AND of its values' masks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestmill.functions.access import is_array, is_given, is_object, get_string
from nestmill.functions.readers import as_date

# Ordered from narrowest to widest.
COLUMN_TYPES = ("boolean", "int", "bigint", "double", "date", "string", "json")


def compatible_type_mask(value: Column) -> Column:
    """Return the bitmask of column types compatible with a value, or NULL if it is missing or JSON null.

    Quoted numbers are treated as strings, and 2.0 is not treated as an integer.
    """
    scalar_type = F.schema_of_variant(value)
    fallback_types = ("string", "json")
    return (
        F.when(~is_given(value), None)
        .when(F.isnotnull(as_date(value)), _type_mask("date", *fallback_types))
        .when(F.isnotnull(get_string(value)), _type_mask(*fallback_types))
        .when(is_object(value) | is_array(value), _type_mask("json"))
        .when(scalar_type == "BOOLEAN", _type_mask("boolean", *fallback_types))
        .when(scalar_type != "BIGINT", _type_mask("double", *fallback_types))
        .when(
            F.isnull(F.try_variant_get(value, "$", "int")),
            _type_mask("bigint", "double", *fallback_types),
        )
        .otherwise(_type_mask("int", "bigint", "double", *fallback_types))
    )


def narrowest_type(mask: Column) -> Column:
    """Return the first of ``COLUMN_TYPES`` set in the mask, or 'unknown' if there is none."""
    candidates = (
        F.when(mask.bitwiseAND(_type_mask(name)) != 0, name) for name in COLUMN_TYPES
    )
    return F.coalesce(*candidates, F.lit("unknown"))


def aggregate_type_masks(masks: Column, min_fraction: float) -> Column:
    """Aggregate masks into one mask of the types compatible with at least ``min_fraction`` of non-null values."""
    min_count = F.greatest(F.count(masks) * min_fraction, F.lit(1))
    bits = map(_type_mask, COLUMN_TYPES)
    return sum(
        F.when(F.count_if(masks.bitwiseAND(bit) != 0) >= min_count, bit).otherwise(0)
        for bit in bits
    )


def common_type(left: str, right: str) -> str:
    """Return the narrowest column type that both types can be widened to."""
    types = {left, right} - {"unknown"}
    if (
        len(types) > 1
        and "json" not in types
        and not types <= {"int", "bigint", "double"}
    ):
        return "string"
    return max(types, key=COLUMN_TYPES.index, default="unknown")


def make_unique_column_name(keys: Iterable[str], used_names: set[str]) -> str:
    """Build a sanitized column name from keys and add it to ``used_names``. Collisions get a numeric suffix."""
    name = base_name = (
        "_".join(re.findall("[a-z0-9]+", " ".join(keys).lower()))[:80].rstrip("_")
        or "value"
    )
    suffix = 1
    while name in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name)
    return name


def _type_mask(*names: str) -> int:
    return sum(1 << COLUMN_TYPES.index(name) for name in names)
