"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize documents.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.llm.boilerplate import remove_boilerplate
from nestmill.llm.decontamination import decontaminate
from nestmill.llm.near_duplicates import drop_near_duplicates
from nestmill.llm.quality import filter_quality
from nestmill.llm.queries import tokenize_with_digests
from nestmill.llm.tables import repartition_to_cores, read_corpus, table_path
from nestmill.operators.staging import materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are NULL, empty, too short, repetitive or atypical for their language."""
    return filter_quality(repartition_to_cores(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, recompute ``n_chars``, and drop boilerplate-only documents.

    Documents with a NULL source are grouped as one source. NULL and empty texts are retained.
    """
    cleaned_df = remove_boilerplate(repartition_to_cores(docs), F.col("source"))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per cluster. Texts without words are retained."""
    return drop_near_duplicates(repartition_to_cores(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. NULL texts are retained."""
    return decontaminate(
        repartition_to_cores(docs), read_corpus(spark, sf_dir, "benchmark")
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. NULL texts have no tokens."""
    return tokenize_with_digests(repartition_to_cores(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared scratch directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_result(spark, functools.partial(stage, spark, docs, sf_dir))
    return docs
