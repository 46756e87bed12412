"""Exact median computation for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestmill.operators.joins import lookup_join_null_safe


def exact_median(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Return each group's median of the 32-bit ``value_col``, with frequencies given by ``weight_col``.

    ``counts`` has one row per group and value. Values are bucketed by their upper 16 bits to find
    the median's bucket, then resolved by their lower 16 bits, so no window partition exceeds
    65,536 rows.
    """
    bucketed = counts.filter(F.isnotnull(value_col)).withColumn(
        "_range", F.shiftright(value_col, 16)
    )
    bucket_sizes = bucketed.groupBy(*group_cols, "_range").agg(
        F.sum(weight_col).alias("_size")
    )
    group_window = Window.partitionBy(*group_cols)
    total = F.sum("_size").over(group_window)
    running_total = F.sum("_size").over(group_window.orderBy("_range"))
    bucket_offset = running_total - F.col("_size")
    median_buckets = bucket_sizes.withColumns(
        {
            "_low": F.floor((total + 1) / 2) - bucket_offset,
            "_high": F.floor(total / 2) + 1 - bucket_offset,
        }
    ).filter((F.col("_high") >= 1) & (F.col("_low") <= F.col("_size")))

    candidates = lookup_join_null_safe(
        bucketed, median_buckets, [*group_cols, "_range"]
    ).filter(F.isnotnull("_size"))
    bucket_window = Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    cumulative = candidates.withColumn("_last", F.sum(weight_col).over(bucket_window))
    covers_median = (F.col("_last") >= F.col("_low")) & (
        F.col("_last") - F.col(weight_col) < F.col("_high")
    )
    return (
        cumulative.filter(covers_median)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias(output_col))
    )
