"""Skew-tolerant joins and per-key aggregations."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmill.operators.staging import with_computed

_REPEAT_CHUNK_SIZE = 10_000


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a lookup table with one or a few rows per key.

    Adaptive query execution broadcasts the lookup table if its runtime size allows, and otherwise splits
    skewed keys across tasks. Skew handling requires both sides to read directly from a shuffle, which is
    not the case when one was just grouped by the join keys. Passing the lookup keys through
    ``with_computed`` hides that partitioning, so the lookup table gets its own shuffle.
    """
    return fact_df.join(
        with_computed(lookup_df, **{key: F.col(key) for key in keys}), list(keys), how
    )


def lookup_join_null_safe(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``lookup_join``, but NULL keys match each other, as they do in grouping."""
    join_key = F.struct(*keys)
    keyed_df = lookup_df.withColumn("_key", join_key).drop(*keys)
    return lookup_join(fact_df.withColumn("_key", join_key), keyed_df, ["_key"]).drop(
        "_key"
    )


def all_not_null(*columns: str) -> Column:
    """Check that none of the columns is NULL."""
    return functools.reduce(operator.and_, map(F.isnotnull, columns))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any aggregates over all of the key's rows.

    Uses an aggregation instead of a window, so each task partially aggregates before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    aggregated_df = df.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated_df.select(*keys, "_last.*", *aggregates)


def repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times, numbering the copies from 0 in ``index_col``.

    Copies are generated in chunks, so a large count never materializes one large array.
    """
    counted_df = df.withColumn("_last", times.cast("bigint") - 1).filter(
        F.col("_last") >= 0
    )
    chunks_df = counted_df.withColumn(
        "_from", F.explode(F.sequence(F.lit(0), "_last", F.lit(_REPEAT_CHUNK_SIZE)))
    )
    indices = F.sequence(
        "_from", F.least("_last", F.col("_from") + (_REPEAT_CHUNK_SIZE - 1))
    )
    return chunks_df.withColumn(index_col, F.explode(indices)).drop("_last", "_from")


def union_with_label(label: str, /, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, prepending a ``label`` column with each one's keyword name."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )
    return functools.reduce(DataFrame.unionByName, labelled_dfs)
