"""String and numeric helpers for cleaning extracted values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestmill.functions.parsing import NUMBER_PATTERN

# Matches a trailing state code: a comma, a space and two uppercase letters.
STATE_SUFFIX = r", [A-Z]{2}\z"

_PARTITION_WEEK_BOUNDS = (date(2000, 1, 3), date(2050, 1, 3))

# Persisted tables are partitioned using this bucket count, so changing it requires rebuilding them.
_NUM_KEY_BUCKETS = 16


def partition_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week, for use as a partition key.

    Out-of-range timestamps are clamped to the first or last week, so bad data cannot create unbounded partitions.
    """
    min_week, max_week = (F.lit(day) for day in _PARTITION_WEEK_BOUNDS)
    return F.greatest(min_week, F.least(F.trunc(timestamp, "week"), max_week))


def key_bucket(*key_cols: Column | str) -> Column:
    """Return a key's hash bucket, so that a merge rewrites only the partitions containing its keys."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(_NUM_KEY_BUCKETS)).cast("int")


def replace_first(text: Column, pattern: str, replacement: str) -> Column:
    """Replace the first match of a regular expression with a literal string."""
    prefix = F.regexp_extract(text, rf"\A((?s:.*?))(?:{pattern})", 1)
    prefix_with_match = F.regexp_extract(text, rf"\A(?s:.*?)(?:{pattern})", 0)
    replaced = F.concat(
        prefix, F.lit(replacement), F.substr(text, F.length(prefix_with_match) + 1)
    )
    return F.when(text.rlike(pattern), replaced).otherwise(text)


def has_state(location: Column) -> Column:
    """Check whether a location has the form ``City, ST``."""
    return location.rlike(STATE_SUFFIX)


def extract_city(location: Column) -> Column:
    """Return the location with its state suffix, if any, removed."""
    return F.regexp_replace(location, STATE_SUFFIX, "")


def state_of(location: Column) -> Column:
    """Return the two-letter state code, or NULL if the location has none."""
    return F.when(has_state(location), F.right(location, F.lit(2)))


def extract_number(text: Column) -> Column:
    """Return the text without surrounding spaces if it is a JSON number, or NULL otherwise."""
    return F.when(text.rlike(rf"\A *{NUMBER_PATTERN} *\z"), F.trim(text))


def truncate_to_int(number: Column) -> Column:
    """Truncate a numeric string toward zero, returning NULL if the result overflows a 32-bit integer."""
    integer_part = F.substring_index(number, ".", 1).try_cast("int")
    truncated_double = number.try_cast("double").try_cast("int")
    return F.when(_has_exponent(number), truncated_double).otherwise(integer_part)


def has_fraction(number: Column) -> Column:
    """Check whether a numeric string has a nonzero fractional part."""
    double_has_fraction = number.try_cast("double") % 1 != 0
    return F.when(_has_exponent(number), double_has_fraction).otherwise(
        number.rlike(r"\.0*[1-9]")
    )


def _has_exponent(number: Column) -> Column:
    return number.contains("e") | number.contains("E")
