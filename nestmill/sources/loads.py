"""Progress tracking for multi-table loads that must be resumable after an interruption."""

from __future__ import annotations

import functools
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestmill.operators.staging import materialize, scratch_scope, run_concurrently
from nestmill.sources.warehouse import Batch, Table, Warehouse

DataFrameFactory = Callable[[], DataFrame]


class LoadRun:
    """A context manager for one run of a full-refresh load.

    Reusing the name of an interrupted run resumes it, skipping the tables it already wrote. DataFrames
    are passed as factory functions, so nothing is computed for a skipped table.
    """

    def __init__(self, warehouse: Warehouse, run: str | None = None):
        self._warehouse = warehouse
        self._batch = Batch(f"run {run or uuid.uuid4().hex}")
        self._scope = ExitStack()

    def __enter__(self) -> LoadRun:
        self._scope.enter_context(scratch_scope(self._warehouse.spark))
        return self

    def __exit__(self, *_: object) -> None:
        self._scope.close()

    def stage(self, df_factory: DataFrameFactory) -> DataFrameFactory:
        """Declare a staging table that is materialized on first use and dropped when the run ends."""
        materialize_once = functools.cache(lambda: materialize(df_factory()))
        lock = threading.Lock()

        def read_staged() -> DataFrame:
            with lock:
                return materialize_once()

        return read_staged

    def write(self, **tables: DataFrameFactory) -> None:
        """Overwrite the named tables concurrently."""

        def write_table(name: str) -> None:
            table = self._warehouse.table(name)
            if not table.has(self._batch):
                table.replace(tables[name](), self._batch)

        run_concurrently(
            self._warehouse.spark,
            *(functools.partial(write_table, name) for name in tables),
        )


def split_into_id_batches(
    df: DataFrame, id_col: str, source: str, num_batches: int = 1
) -> Iterator[Batch]:
    """Split rows into ID-range batches of roughly equal size. IDs must increase in ingestion order.

    Each batch is numbered by its maximum ID. A table's progress is thus a high-water mark that identifies
    exactly which rows it has processed, even if a later run picks different batch boundaries.
    """
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    boundaries, max_id = df.agg(
        F.percentile_approx(id_col, quantiles, 100), F.max(id_col)
    ).first()
    if max_id is None:
        yield Batch(source, -(2**63))
        return
    for boundary in sorted(
        {*(min(boundary, max_id) for boundary in boundaries[:-1]), max_id}
    ):
        yield Batch(source, boundary)


def filter_unprocessed(
    table: Table, df: DataFrame, id_col: str, batch: Batch
) -> DataFrame:
    """Return the rows above the table's high-water mark, up to the end of a ``split_into_id_batches`` batch."""
    df = df.filter(F.col(id_col) <= batch.number)
    high_water_mark = table.progress(batch.source)
    return df if high_water_mark is None else df.filter(F.col(id_col) > high_water_mark)


def append_new_rows(table: Table, df: DataFrame, id_col: str, batch: Batch) -> None:
    """Append the rows above the table's high-water mark, up to the end of a ``split_into_id_batches`` batch."""
    table.append(filter_unprocessed(table, df, id_col, batch), batch)
