"""Ingest JSON Lines files from a drop folder into landing tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.parsing import canonical
from nestmill.operators.staging import cached, materialize, repartition_small_input
from nestmill.sources.capture import CaptureMetadata
from nestmill.sources.formats import CAPTURE_COLUMNS
from nestmill.sources.lines import (
    with_read_order,
    classify_lines,
    number_lines,
    read_lines,
)
from nestmill.sources.warehouse import Batch, Warehouse
from nestmill.streaming.runner import process_available

_LINE_KEY = ("file_path", "line_no")


def land_lines(
    capture: CaptureMetadata, lines: DataFrame, warehouse: Warehouse, batch: Batch
) -> DataFrame:
    """Append valid lines to ``landed_lines`` and return them. Invalid lines go to ``rejected_lines`` as bytes."""
    outcome = F.col("outcome")
    with cached(
        repartition_small_input(with_read_order(lines), "file_path", "line")
    ) as raw_df:
        # Small input files produce many small partitions, so rebalance before writing.
        classified_df = materialize(
            capture.stamp(classify_lines(number_lines(raw_df))).hint("rebalance")
        )
    landed_df = classified_df.filter(outcome == "landed").select(
        *_LINE_KEY, "line", "doc", *CAPTURE_COLUMNS
    )
    warehouse.table("landed_lines").append(landed_df, batch)
    rejected_df = classified_df.filter(~outcome.isin("landed", "blank")).select(
        *_LINE_KEY,
        F.col("line").cast("binary").alias("line_bytes"),
        outcome.alias("reason"),
        *CAPTURE_COLUMNS,
    )
    warehouse.table("rejected_lines").append(rejected_df, batch)
    return landed_df


def land_files(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse | None = None,
    capture: CaptureMetadata = CaptureMetadata(),
) -> DataFrame:
    """Ingest the unprocessed files in a folder and return the outcome of every line ingested so far.

    Blank lines are skipped but still count toward line numbers. An invalid line never affects other lines.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "uploads")
    process_available(
        read_lines(spark, path, streaming=True),
        functools.partial(land_lines, capture),
        warehouse,
        "uploads",
    )
    landed_df = warehouse.read("landed_lines").select(
        *_LINE_KEY, F.lit("landed"), canonical(F.col("doc"))
    )
    rejected_df = warehouse.read("rejected_lines").select(
        *_LINE_KEY, "reason", F.lit(None)
    )
    return landed_df.union(rejected_df).toDF(*_LINE_KEY, "outcome", "doc_json")
