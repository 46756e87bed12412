"""Read folders of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestmill.functions.parsing import parse
from nestmill.operators.joins import lookup_join
from nestmill.operators.ordering import with_running_totals
from nestmill.operators.staging import materialize, with_computed
from nestmill.session import configure
from nestmill.sources.inputs import UNLIMITED_FILE_AGE_OPTIONS

_SPLIT_KEY = ("file_path", "split_start")


def read_lines(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Read files as (file_path, split_start, line), preserving each line's raw bytes.

    Line feed is the only line separator. A byte order mark at the start of a file is dropped. Large files
    are split and read in parallel.
    """
    reader = (
        configure(spark).readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        if streaming
        else configure(spark).read
    )
    return reader.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def with_read_order(lines_df: DataFrame) -> DataFrame:
    """Add ``_read_no`` to record the read order. Apply directly after ``read_lines``, before any shuffle."""
    return lines_df.withColumn("_read_no", F.monotonically_increasing_id())


def number_lines(lines_df: DataFrame, serial: str | None = None) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to the materialized or cached output of ``with_read_order``.

    If ``serial`` is set, also add a column of that name with a global sequence number across all files.
    Only per-split row counts are shuffled to compute the numbering.
    """
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.max("_read_no").alias("_last"), F.count("*").alias("_lines")
    )
    running_totals = {
        "line_no": F.sum("_lines").over(
            Window.partitionBy("file_path").orderBy("split_start")
        )
    }
    if serial:
        splits_df = with_running_totals(
            materialize(splits_df), _SPLIT_KEY, **{serial: F.col("_lines")}
        )
        running_totals[serial] = F.col(serial)
    offsets_df = splits_df.select(
        *_SPLIT_KEY,
        *(
            (total - F.col("_last")).alias(name)
            for name, total in running_totals.items()
        ),
    )
    numbered_df = lookup_join(lines_df, offsets_df, _SPLIT_KEY).withColumns(
        {name: F.col("_read_no") + F.col(name) for name in running_totals}
    )
    return numbered_df.drop("split_start", "_read_no")


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add the parsed ``doc`` and an ``outcome``: 'landed', 'blank', 'bad_encoding' or 'bad_json'."""
    line = F.col("line")
    parsed_df = with_computed(lines_df, doc=parse(line))
    outcome = (
        F.when(F.isnotnull("doc"), "landed")
        .when(~F.is_valid_utf8(line), "bad_encoding")
        .when(line.rlike(r"\A[ \t\r]*\z"), "blank")
        .otherwise("bad_json")
    )
    return parsed_df.withColumn("outcome", outcome)
