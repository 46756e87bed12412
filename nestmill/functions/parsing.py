"""Conversions between JSON text and VARIANT values.

These functions wrap Spark's parser and work around behavior that affects exact results: it ignores
trailing text, parses scientific notation as lossy doubles and sorts keys by UTF-16 code unit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*+)"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"

_EXPONENT_PATTERN = r"[eE][-+0-9](?<=[0-9]..)[0-9]*+\s*+(?:[,\]}]|\z)"
_PADDING_ZEROS = "0" * 16
_EXPANDABLE_NUMBER_PATTERN = (
    r"\A(-?)(0|[1-9][0-9]*+)(?=[.eE])(?:\.([0-9]++))?(?:[eE]([-+]?0*[0-9]{1,2}))?\z"
)
_BIGINT_DIGITS = 19
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"


def parse(text: Column, path: str = "", as_type: str = "variant") -> Column:
    """Parse text containing exactly one JSON value, returning NULL for any other input.

    ``path`` (such as ``["list"]``) and ``as_type`` extract and cast part of the value, which
    is cheaper than copying the whole value first.
    """
    return _let(
        _parse_with_checksum(text, _normalize_numbers(text)),
        lambda pair: F.when(
            _has_valid_checksum(pair, text),
            F.try_variant_get(pair, f"$[0]{path}", as_type),
        ),
    )


def is_valid(text: Column) -> Column:
    """Check whether the text is exactly one JSON value in valid UTF-8, allowing surrounding whitespace."""
    return _has_valid_checksum(_parse_with_checksum(text, text), text)


def canonical(value: Column) -> Column:
    """Serialize a value to canonical JSON, so that equal values produce identical text.

    The output has no whitespace, keys sorted by code point, numbers in plain notation without
    trailing zeros, and minimal escaping. VARIANT does not support equality, so use this text
    for grouping, join keys and comparisons.
    """
    return _let(
        F.to_json(value),
        lambda text: F.when(
            text.rlike(_NON_BMP_PATTERN), _sort_keys_by_code_point(text)
        ).otherwise(text),
    )


def has_exponent_or_long_integer(text: Column) -> Column:
    """Check for numbers that parse as decimals without a decimal point: exponents and very long integers."""
    return text.rlike(rf"{_EXPONENT_PATTERN}|[0-9]{{{_BIGINT_DIGITS}}}")


def quote_numbers(text: Column) -> Column:
    """Quote every number in valid JSON text, so that parsing preserves its original formatting."""
    next_number_pattern = rf'\G((?:[^"0-9-]++|{STRING_PATTERN})*+)({NUMBER_PATTERN})'
    return F.regexp_replace(text, next_number_pattern, '$1"$2"')


def raw_object_members(text: Column) -> Column:
    """Return the (key, value) entries of JSON object text in source order, including duplicate keys."""
    return F.map_entries(F.from_json(_normalize_numbers(text), "map<string,variant>"))


def _parse_with_checksum(text: Column, payload: Column) -> Column:
    """Parse ``[payload, checksum]``, where the checksum is the hash of the original ``text``."""
    return F.try_parse_json(
        F.concat(
            F.lit("["), payload, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def _has_valid_checksum(pair: Column, text: Column) -> Column:
    """Validate the checksum and UTF-8. The checksum is at index 1 only if the whole text parsed as one value."""
    return F.equal_null(
        F.try_variant_get(pair, "$[1]", "bigint"), F.xxhash64(text)
    ) & F.is_valid_utf8(text)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def _normalize_numbers(text: Column) -> Column:
    """Rewrite numbers that Spark would parse as doubles. Most inputs have none and are returned unchanged."""
    tokens = F.regexp_extract_all(
        text, F.lit(rf'{STRING_PATTERN}|[-+.\w]++|[^-+.\w"]++|"'), 0
    )
    normalized_tokens = F.transform(
        tokens,
        lambda token: F.when(
            token.rlike(_EXPANDABLE_NUMBER_PATTERN), _expand_exponent(token)
        ).otherwise(token),
    )
    needs_normalization = text.rlike(_EXPONENT_PATTERN) | text.rlike(_PADDING_ZEROS)
    return F.when(needs_normalization, F.array_join(normalized_tokens, "")).otherwise(
        text
    )


def _expand_exponent(number: Column) -> Column:
    """Convert scientific notation to plain decimal notation, e.g. 25E-3 to 0.025.

    An integral result keeps ``.0`` if it could otherwise be mistaken for an integer literal.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, _EXPANDABLE_NUMBER_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    padding = F.lit("0" * 100)
    decimal_pos = (
        F.length(integer_part) + F.ifnull(exponent.try_cast("int"), F.lit(0)) + 101
    )
    shifted = F.overlay(
        F.concat(padding, integer_part, fraction, padding), F.lit("."), decimal_pos, 0
    )
    trimmed = F.regexp_extract(shifted, r"\A0*([0-9]+\.(?:[0-9]*[1-9]|0))", 1)
    return F.concat(
        sign, F.regexp_replace(trimmed, rf"(?<=[0-9]{{{_BIGINT_DIGITS + 1}}})\.0\z", "")
    )


def _sort_keys_by_code_point(text: Column) -> Column:
    """Sort keys by code point by temporarily prefixing each surrogate pair with the highest UTF-16 code unit."""
    escaped = F.replace(text, F.lit("\uffff"), F.lit("\uffff!"))
    sorted_json = F.to_json(
        F.parse_json(F.regexp_replace(escaped, _NON_BMP_PATTERN, "\uffff$0"))
    )
    return F.regexp_replace(sorted_json, "(\uffff)!|\uffff", "$1")
