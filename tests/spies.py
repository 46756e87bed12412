"""Test spies for inspecting query plans and counting the rows a job reads and writes."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan()


def list_plan_nodes(plan):
    """Yield every node of a plan that was built with adaptive query execution disabled."""
    yield plan
    for index in range(plan.children().size()):
        yield from list_plan_nodes(plan.children().apply(index))


def count_scanned_rows(df):
    """Count the rows returned by a DataFrame's file scans, before any filter that is not pushed down to the reader."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return sum(scans.apply(index).execute().count() for index in range(scans.size()))


@contextmanager
def written_frames():
    """Capture the DataFrames written as Parquet inside the ``with`` block."""
    frames = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        frames.append(writer._df)
        physical_plan(writer._df)
        original_parquet(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield frames


@contextmanager
def rows_written(spark):
    """Count the rows written inside the ``with`` block, keyed by table name."""
    counts = Counter()
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        if Path(path).name.startswith("load_id="):
            counts[Path(path).parent.name] += spark.read.parquet(path).count()

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield counts
