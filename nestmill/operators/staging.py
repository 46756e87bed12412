"""Helpers for avoiding recomputation and running independent Spark actions concurrently."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from nestmill.session import scratch_path
from nestmill.sources.filesystem import Files

T = TypeVar("T")

_scoped_staging_paths: ContextVar[list[str]] = ContextVar("written_in_scope")

# Parquet row groups are not splittable, so with less input than this per core most cores would be idle.
_SMALL_INPUT_BYTES_PER_CORE = 32 << 20
_MAX_CONCURRENT_ACTIONS = 16


def repartition_small_input(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a small input across all cores, since parsing it costs far more than reading it.

    ``partition_cols`` defaults to the first column. An input that is already large enough to use
    all cores during the scan is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes >= num_cores * _SMALL_INPUT_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, *(partition_cols or df.columns[:1]))


def with_computed(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, even if later steps filter or join on them.

    Predicate pushdown through a projection inlines the column's expression into the filter, which
    would re-parse each document for every reference. Filters on a generator's output are not pushed
    down, so the columns go through a single-row generator. Filters on other columns still reach the scan.
    """
    computed_cols = ", ".join(map(quoted, columns))
    other_cols = [quoted(name) for name in df.columns if name not in columns]
    return df.withColumns(columns).selectExpr(
        *other_cols, f"inline(array(struct({computed_cols})))"
    )


def quoted(name: str) -> str:
    """Quote an identifier for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers that can be read without a Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back, truncating its lineage.

    Inside a ``scratch_scope`` the files are deleted on exit. Otherwise they are kept, like a checkpoint.
    """
    return _write_and_reload(_staging_path(df.sparkSession), df, partition_by)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate data that it materialized."""
    path = _staging_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(path, compute())


def iterate_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done`` is true. Each iteration is materialized, then the previous one is deleted."""
    spark, previous_path = df.sparkSession, None
    while True:
        path = _staging_path(spark)
        df = _write_and_reload(path, df)
        if previous_path:
            Files(spark, previous_path).remove(previous_path)
        if is_done(df):
            return df
        df, previous_path = step(df), path


def _staging_path(spark: SparkSession) -> str:
    path = scratch_path(spark, "staging")
    _scoped_staging_paths.get([]).append(path)
    return path


def _write_and_reload(
    path: str, df: DataFrame, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the ``with`` block on exit."""
    staging_paths: list[str] = []
    reset_token = _scoped_staging_paths.set(staging_paths)
    try:
        yield
    finally:
        _scoped_staging_paths.reset(reset_token)
        for path in staging_paths:
            Files(spark, path).remove(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
