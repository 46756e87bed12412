"""Readers for corpus tables, stored as Parquet files or directories named ``<table>.parquet`` in one directory.

``documents`` has doc_id, text, lang and source; ``benchmark`` has item_id and text; ``pages`` has
page_id, url and html. Additional columns are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.operators.staging import repartition_small_input
from nestmill.session import configure


def table_path(corpus_dir: str, table: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{corpus_dir}/{table}.parquet"


def read_corpus(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns."""
    return repartition_to_cores(
        configure(spark).read.parquet(table_path(corpus_dir, table))
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores if it has fewer input files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return repartition_small_input(df) if len(df.inputFiles()) < num_cores else df
