"""Exploratory profiling of a JSON column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmill.functions.parsing import canonical
from nestmill.operators.unnest import unnest_keys, unnest_members


def discover_keys(df: DataFrame, value: Column, *group_cols: str) -> DataFrame:
    """Return each top-level key as ``attr``, with the number of ``records`` that contain it."""
    return (
        unnest_keys(df, value)
        .groupBy(*group_cols, "attr")
        .agg(F.count("*").alias("records"))
    )


def preview_members(
    df: DataFrame, value: Column, order_by: Sequence[str], num_rows: int = 1
) -> DataFrame:
    """Return the object members of the first ``num_rows`` rows, as ``attr`` and canonical ``val``."""
    members_df = unnest_members(df.orderBy(*order_by).limit(num_rows), value)
    return members_df.select("attr", canonical(F.col("val")).alias("val"))
