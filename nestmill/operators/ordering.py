"""Surrogate keys, global ranks and lag over a whole table, without a single-partition sort.

Rows are assigned to slices by a deterministic function of their key, and each slice is processed as
its own window partition. Only one boundary and one total per slice are collected to the driver.
Results are independent of the input partitioning and deterministic across task retries.

The input is scanned more than once (all but the last scan read only its key columns), so it should
be a stored or cached table.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nestmill.operators.joins import lookup_join_null_safe
from nestmill.operators.staging import materialize, with_computed

_SAMPLES_PER_SLICE = 32
_ROWS_PER_SLICE = 100_000
_HASH_SLICES = 4096
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def nulls_highest(value: Column, descending: bool = False) -> list[Column]:
    """Return ascending sort keys that treat NULL as the highest value. ``descending`` requires a numeric column."""
    return [-value] if descending else [F.isnull(value), value]


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The ``order_by`` columns must uniquely identify each row."""
    return with_running_totals(df, order_by, **{output_col: F.lit(1)})


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], /, **weights: Column
) -> DataFrame:
    """Add a cumulative sum of each weight, including the current row. ``order_by`` must be unique."""
    return _compute_running_totals(df, order_by, weights, df.count())


def assign_surrogate_keys(
    df: DataFrame, key_col: str, natural_key: Sequence[str], above: int = 0
) -> DataFrame:
    """Fill NULLs in ``key_col`` with sequential keys greater than both ``above`` and any existing key.

    ``natural_key`` must be unique. Rows are sliced by its hash, so there are no range boundaries
    to sample.
    """
    is_new = F.isnull(key_col).cast("int")
    sliced = df.withColumn(
        "_slice", F.pmod(F.xxhash64(*natural_key), F.lit(_HASH_SLICES)).cast("int")
    )
    totals = (
        sliced.groupBy("_slice")
        .agg(F.sum(is_new).alias("_next"), F.max(key_col).alias("highest"))
        .collect()
    )
    max_key = max([above, *(row.highest or 0 for row in totals)])
    numbered = _add_slice_offsets(
        sliced, natural_key, totals, {"_next": is_new}, start=max_key
    )
    return numbered.withColumn(key_col, F.coalesce(key_col, "_next")).drop("_next")


def sort_with_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    rank_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Sort ascending by ``order_by`` and add a rank: 1 plus the number of rows that sort strictly earlier.

    ``weight`` is the number of rows that each input row represents. Ties are aggregated before
    ranking, and tied rows are then hashed across the positions that the tie occupies. This avoids
    skew: every partition gets about the same total weight, however large a tie is.
    """
    sort_keys = {f"_order_{i}": column for i, column in enumerate(order_by)}
    keyed = df.withColumns(sort_keys)
    groups = materialize(
        keyed.groupBy(*sort_keys).agg(
            F.sum(F.lit(1) if weight is None else weight).alias("_tied")
        )
    )
    group_count, total_weight = groups.agg(
        F.count("*"), F.ifnull(F.sum("_tied"), F.lit(1))
    ).first()
    cumulative = _compute_running_totals(
        groups, list(sort_keys), {"_through": F.col("_tied")}, group_count
    )
    ranks = cumulative.select(
        *sort_keys, "_tied", (F.col("_through") - F.col("_tied") + 1).alias(rank_col)
    )

    num_slices = _slice_count(df, total_weight)
    position = F.col(rank_col) - 1 + F.pmod(F.xxhash64(*df.columns), F.col("_tied"))
    ranked = lookup_join_null_safe(keyed, ranks, list(sort_keys)).repartitionById(
        num_slices, (position / total_weight * num_slices).cast("int")
    )
    return ranked.select(*df.columns, rank_col).sortWithinPartitions(rank_col)


def with_lag(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each key. ``order_by`` must be unique within a key.

    A key with many rows spans multiple slices. The last row of each slice is replicated to the
    next slice, where it is used only as input to the lag.
    """
    sliced, num_slices, upper_bounds = _assign_range_slices(
        df, [key_col, *order_by], df.count()
    )
    slice_id = F.col("_slice")
    is_last = F.struct(key_col, *order_by) == F.get(upper_bounds, slice_id)
    target_slices = F.when(is_last, F.array(slice_id, slice_id + 1)).otherwise(
        F.array(slice_id)
    )
    replicated = sliced.withColumn("_place", F.explode(target_slices)).repartitionById(
        num_slices, "_place"
    )
    lagged = replicated.withColumn(
        output_col,
        F.lag(value_col).over(Window.partitionBy("_place", key_col).orderBy(*order_by)),
    )
    return lagged.filter(F.col("_place") == slice_id).drop("_slice", "_place")


def _compute_running_totals(
    df: DataFrame, order_by: Sequence[str], weights: dict[str, Column], row_count: int
) -> DataFrame:
    sliced, num_slices, _ = _assign_range_slices(df, order_by, row_count)
    totals = sliced.groupBy("_slice").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    return _add_slice_offsets(
        sliced.repartitionById(num_slices, "_slice"),
        order_by,
        totals.collect(),
        weights,
        start=0,
    )


def _slice_count(df: DataFrame, row_count: int) -> int:
    spark = df.sparkSession
    target_count = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_SLICE
    )
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), target_count)


def _assign_range_slices(
    df: DataFrame, order_by: Sequence[str], row_count: int
) -> tuple[DataFrame, int, Column]:
    """Add a ``_slice`` ID that increases with ``order_by``. Also return the slice count and upper bounds.

    Sampling only determines the slice boundaries. It does not affect any result.
    """
    num_slices = _slice_count(df, row_count)
    key = F.struct(*order_by)
    keys = df.select(key.alias("key"))
    sample = keys.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
    )
    split_points = F.filter(
        F.sort_array(F.collect_list("key")),
        lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0,
    )
    bounds_json = sample.agg(
        F.to_json(
            F.slice(split_points, 1, num_slices - 1), _MICROSECOND_TIMESTAMP_OPTIONS
        )
    ).first()[0]
    upper_bounds = F.from_json(
        F.lit(bounds_json),
        ArrayType(keys.schema["key"].dataType),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )

    # Binary search for the number of upper bounds less than the key.
    sliced = with_computed(df, _slice=F.lit(0))
    slice_id = F.col("_slice")
    for bit in reversed(range((num_slices - 1).bit_length())):
        candidate = slice_id + (1 << bit)
        sliced = sliced.withColumn(
            "_slice",
            F.when(F.get(upper_bounds, candidate - 1) < key, candidate).otherwise(
                slice_id
            ),
        )
    return sliced, num_slices, upper_bounds


def _add_slice_offsets(
    sliced: DataFrame,
    order_by: Sequence[str],
    totals: list[Row],
    weights: dict[str, Column],
    start: int,
) -> DataFrame:
    """Compute running totals within each slice, offset by the totals of all preceding slices."""
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {}
    for name, weight in weights.items():
        slice_sums = {row["_slice"]: row[name] or 0 for row in totals}
        prefix_sums = itertools.accumulate(
            (slice_sums.get(index, 0) for index in range(max(slice_sums, default=0))),
            initial=start,
        )
        offsets = F.from_json(F.lit(json.dumps(list(prefix_sums))), "array<bigint>")
        running_totals[name] = F.get(offsets, "_slice") + F.sum(
            F.ifnull(weight, F.lit(0))
        ).over(running_window)
    return sliced.withColumns(running_totals).drop("_slice")
