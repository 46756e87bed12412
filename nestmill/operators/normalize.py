"""Normalize repeated values in records into keyed dimension and bridge tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmill.operators.joins import all_not_null, lookup_join
from nestmill.operators.ordering import assign_surrogate_keys, with_running_totals
from nestmill.operators.staging import materialize


def dimension(
    df: DataFrame, natural_key: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Return one row per distinct natural key, with a gapless ``surrogate_key`` starting at 1."""
    return get_new_dimension_rows(None, df, natural_key, surrogate_key)


def get_new_dimension_rows(
    existing_df: DataFrame | None,
    df: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Return the distinct natural keys missing from a dimension, with surrogate keys continuing from its maximum."""
    new_keys_df = df.select(*natural_key).distinct()
    max_key = 0
    if existing_df is not None:
        new_keys_df = new_keys_df.subtract(existing_df.select(*natural_key))
        max_key = existing_df.agg(F.max(surrogate_key)).first()[0] or 0
    unassigned_df = materialize(new_keys_df).select(
        F.lit(None).cast("bigint").alias(surrogate_key), "*"
    )
    return assign_surrogate_keys(
        unassigned_df, surrogate_key, natural_key, above=max_key
    )


def with_min_id(
    df: DataFrame, natural_key: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``id_col`` among rows with the same natural key, or NULL if the key contains a NULL."""
    return lookup_join(
        df, get_min_ids(df, natural_key, id_col, output_col), natural_key
    )


def get_min_ids(
    df: DataFrame, natural_key: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Return each natural key that contains no NULLs, with its minimum ``id_col`` as ``output_col``."""
    return (
        df.filter(all_not_null(*natural_key))
        .groupBy(*natural_key)
        .agg(F.min(id_col).alias(output_col))
    )


def explode_with_link_ids(
    df: DataFrame,
    order_by: Sequence[str],
    items: Column,
    position_col: str,
    element_col: str,
) -> DataFrame:
    """Return one row per array element, with ``link_id`` numbered from 1 by row order, then array position.

    Running totals are computed on the parent rows before exploding, so the exploded rows are never shuffled.
    """
    lengths_df = df.withColumn("_length", F.array_size(items))
    totals_df = with_running_totals(lengths_df, order_by, _through=F.col("_length"))
    link_id = F.col("_through") - F.col("_length") + F.col(position_col) + 1
    links_df = totals_df.select(
        "*", F.posexplode(items).alias(position_col, element_col)
    ).withColumn("link_id", link_id)
    return links_df.drop("_length", "_through")
