"""Explode JSON arrays and objects into rows. Other columns are repeated on each row.

A value that is NULL, empty or the wrong container type produces no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmill.functions.access import (
    elements,
    object_keys,
    members,
    get_path_text,
    text_of,
)
from nestmill.functions.parsing import is_valid, parse
from nestmill.operators.staging import with_computed


def parse_documents(df: DataFrame, json_col: str, output_col: str = "doc") -> DataFrame:
    """Parse ``json_col`` into ``output_col``, dropping rows that are not valid JSON."""
    return with_computed(df, **{output_col: parse(F.col(json_col))}).filter(
        F.isnotnull(output_col)
    )


def filter_valid_json(df: DataFrame, json_col: str) -> DataFrame:
    """Keep the rows where ``json_col`` is valid JSON."""
    return (
        with_computed(df, _valid=is_valid(F.col(json_col)))
        .filter("_valid")
        .drop("_valid")
    )


def unnest_elements(
    df: DataFrame, value: Column, position_col: str, output_col: str
) -> DataFrame:
    """Return one row per array element, with its zero-based position and its value."""
    return df.select("*", F.posexplode(elements(value)).alias(position_col, output_col))


def unnest_texts(
    df: DataFrame, value: Column, position_col: str, output_col: str
) -> DataFrame:
    """Return one row per array element, with its zero-based position and its value as a string."""
    return unnest_elements(df, value, position_col, output_col).withColumn(
        output_col, text_of(F.col(output_col))
    )


def element_texts(value: Column) -> Column:
    """Return an array's elements as strings, preserving order."""
    return F.transform(elements(value), lambda item: text_of(item))


def distinct_element_texts(value: Column) -> Column:
    """Return the distinct non-NULL string values of an array's elements."""
    return F.array_distinct(F.array_compact(element_texts(value)))


def unnest_keys(df: DataFrame, value: Column) -> DataFrame:
    """Return one row per top-level key of an object, as ``attr``."""
    return df.select("*", F.explode(object_keys(value)).alias("attr"))


def unnest_members(df: DataFrame, value: Column) -> DataFrame:
    """Return one row per top-level member of an object, as ``attr`` and ``val``."""
    return df.select("*", F.explode(members(value)).alias("attr", "val"))


def unnest_zipped(
    df: DataFrame, position_col: str, /, **json_arrays: Column
) -> DataFrame:
    """Zip several arrays and return one row per position. Shorter arrays are padded with SQL NULL."""
    arrays = [
        F.ifnull(elements(value), F.array()).alias(name)
        for name, value in json_arrays.items()
    ]
    zipped = df.select(
        "*", F.posexplode(F.arrays_zip(*arrays)).alias(position_col, "_zipped")
    )
    return zipped.select("*", "_zipped.*").drop("_zipped")


def to_eav(df: DataFrame, value: Column, id_key: str = "id") -> DataFrame:
    """Unpivot objects into ``entity``, ``attr`` and ``val``; ``entity`` is the ``id_key`` member as a string."""
    return unnest_members(with_computed(df, entity=get_path_text(value, id_key)), value)
