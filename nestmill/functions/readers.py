"""Strict type conversions for VARIANT values.

Spark's built-in casts are lenient: both 1.7 and true become the integer 1. These readers return NULL
instead, so that type mismatches can be detected and reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestmill.functions.access import is_array, is_given, get_string, text_of
from nestmill.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN
from nestmill.functions.scalars import truncate_to_int

Reader = Callable[[Column], Column]

_LAST_SECOND_OF_9999 = 253402300799


def as_double(value: Column) -> Column:
    """Convert a number or numeric string to a double."""
    return _number_text(value).try_cast("double")


def as_bigint(value: Column) -> Column:
    """Convert a quoted or unquoted integer literal (no fraction or exponent) to a 64-bit integer."""
    json_text = F.to_json(value)
    is_integer_literal = F.schema_of_variant(value) == "BIGINT"
    digits = F.when(is_integer_literal, json_text).otherwise(
        _unquote_if_matches(json_text, INTEGER_PATTERN)
    )
    return digits.try_cast("bigint")


def as_int(value: Column) -> Column:
    """Convert a quoted or unquoted integer literal (no fraction or exponent) to a 32-bit integer."""
    return as_bigint(value).try_cast("int")


def as_cut_int(value: Column) -> Column:
    """Convert a number or numeric string to a 32-bit integer, truncating toward zero."""
    return truncate_to_int(_number_text(value))


def as_boolean(value: Column) -> Column:
    """Convert JSON true or false to a boolean. Numbers and strings return NULL."""
    return F.when(
        F.schema_of_variant(value) == "BOOLEAN",
        F.try_variant_get(value, "$", "boolean"),
    )


def as_date(value: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a valid calendar date in the years 0001 to 9999."""
    text = get_string(value)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def as_timestamp(value: Column) -> Column:
    """Convert integer Unix epoch seconds to a timestamp in the years 1970 to 9999."""
    seconds = as_bigint(value)
    return F.when(
        seconds.between(0, _LAST_SECOND_OF_9999), F.timestamp_seconds(seconds)
    )


def as_list(value: Column) -> Column:
    """Return an array as VARIANT, or NULL for other types."""
    return F.when(is_array(value), value)


def as_json(value: Column) -> Column:
    """Return the value as VARIANT, converting JSON null to SQL NULL."""
    return F.when(is_given(value), value)


def as_code(max_length: int) -> Reader:
    """Create a reader for text of at most ``max_length`` characters after trimming trailing spaces."""

    def read_code(value: Column) -> Column:
        code = F.rtrim(text_of(value))
        return F.when(F.length(code) <= max_length, code)

    return read_code


READERS_BY_TYPE: dict[str, Reader] = {
    "boolean": as_boolean,
    "int": as_int,
    "bigint": as_bigint,
    "double": as_double,
    "date": as_date,
    "timestamp": as_timestamp,
    "string": text_of,
    "variant": as_json,
}


def _number_text(value: Column) -> Column:
    json_text = F.to_json(value)
    has_numeric_prefix = F.ascii(json_text).between(ord("-"), ord("9"))
    return F.when(has_numeric_prefix, json_text).otherwise(
        _unquote_if_matches(json_text, NUMBER_PATTERN)
    )


def _unquote_if_matches(json_text: Column, pattern: str) -> Column:
    return F.when(
        json_text.rlike(rf'\A" *{pattern} *"\z'), F.btrim(json_text, F.lit('" '))
    )
