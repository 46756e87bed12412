"""Key existence and containment tests against keys and patterns known in advance.

Each test is a native expression that is NULL for a NULL value and true or false otherwise.
Patterns that come from a table are matched by ``nestmill.operators.filters``.
"""

from __future__ import annotations

import functools
import json
import operator
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestmill.functions.access import (
    elements,
    is_array,
    is_object,
    object_keys,
    member,
    get_string,
)
from nestmill.functions.recursive import normalize_number

Pattern = dict | list | str | int | float | Decimal | bool | None


def string_elements(value: Column) -> Column:
    """List the strings among an array's elements; NULL for other types."""
    return F.array_compact(
        F.try_variant_get(value, "$", "array<binary>").cast("array<string>")
    )


def top_level_keys(value: Column) -> Column:
    """List what counts as a key: an object's keys, an array's strings, or a string itself."""
    itself = F.when(F.isnotnull(value), F.array_compact(F.array(get_string(value))))
    return F.coalesce(
        object_keys(value), F.array_distinct(string_elements(value)), itself
    )


def has_key(value: Column, key: str) -> Column:
    """Test for a top-level key, whatever it holds."""
    return F.array_contains(top_level_keys(value), key)


def has_any_key(value: Column, keys: Iterable[str]) -> Column:
    """Test for at least one of the keys."""
    return F.arrays_overlap(top_level_keys(value), _key_array(keys))


def has_all_keys(value: Column, keys: Iterable[str]) -> Column:
    """Test for every one of the keys."""
    return F.array_size(F.array_except(_key_array(keys), top_level_keys(value))) == 0


def contains(value: Column, pattern: Pattern) -> Column:
    """Test whether a value holds everything that the pattern does, in the same places.

    An object needs each of the pattern's keys, with a containing value. An array needs one single
    containing element for each of the pattern's, in any order. Scalars must be equal. At the top
    level only, an array also contains a bare scalar that is one of its elements.
    """
    test = _contains(value, pattern)
    if not isinstance(pattern, dict | list):
        test |= _contains(value, [pattern])
    return F.when(F.isnotnull(value), test)


def contained_by(inner: Column | Pattern, outer: Column | Pattern) -> Column:
    """Test containment with the operands swapped. One is a column and the other a pattern."""
    if isinstance(outer, Column):
        return contains(outer, inner)
    options = [outer]
    if isinstance(outer, list):
        options += [item for item in outer if not isinstance(item, dict | list)]
    return F.when(F.isnotnull(inner), _contained_by_any(inner, options))


def _contains(value: Column, pattern: Pattern) -> Column:
    if isinstance(pattern, dict):
        tests = [
            _contains(member(value, key), wanted) for key, wanted in pattern.items()
        ]
        return functools.reduce(operator.and_, tests) if tests else is_object(value)
    if isinstance(pattern, list):
        tests = [_any_element_contains(value, wanted) for wanted in pattern]
        return functools.reduce(operator.and_, tests, is_array(value))
    return _equals_scalar(value, pattern)


def _any_element_contains(value: Column, pattern: Pattern) -> Column:
    return F.exists(elements(value), lambda item: _contains(item, pattern))


def _contained_by(value: Column, allowed: Pattern) -> Column:
    if isinstance(allowed, dict):
        no_other_keys = (
            F.array_size(F.array_except(object_keys(value), _key_array(allowed))) == 0
        )
        tests = [
            F.isnull(member(value, key)) | _contained_by(member(value, key), inner)
            for key, inner in allowed.items()
        ]
        return functools.reduce(operator.and_, tests, is_object(value) & no_other_keys)
    if isinstance(allowed, list):
        return is_array(value) & F.forall(
            elements(value), lambda item: _contained_by_any(item, allowed)
        )
    return _equals_scalar(value, allowed)


def _contained_by_any(value: Column, options: list[Pattern]) -> Column:
    tests = (_contained_by(value, option) for option in options)
    return functools.reduce(operator.or_, tests, F.lit(False))


def _equals_scalar(value: Column, scalar: Pattern) -> Column:
    if isinstance(scalar, str):
        return F.equal_null(get_string(value), F.lit(scalar))
    is_number = scalar is not None and not isinstance(scalar, bool)
    spelled = normalize_number(str(scalar)) if is_number else json.dumps(scalar)
    return F.equal_null(F.to_json(value), F.lit(spelled))


def _key_array(keys: Iterable[str]) -> Column:
    return F.lit(list(keys)).cast("array<string>")
