"""Tests for joining documents to sparse lookup tables."""

from pyspark.sql import functions as F

from nestmill.llm import frames
from tests.inputs import assert_rows, collect_rows
from tests.llm.corpus import documents


def with_matches(spark, docs):
    lookup_df = spark.range(0, 300, 10).select(
        F.col("id").alias("key"), (-F.col("id")).alias("finding")
    )
    return frames.join_sparse_lookup(
        docs, F.col("doc_id"), lookup_df, lambda match: match
    )


def test_unmatched_rows_are_not_shuffled(spark):
    docs = spark.range(0, 300, 1, 3).select(F.col("id").alias("doc_id"))
    joined_df = with_matches(spark, docs).select(
        "doc_id", "finding", F.spark_partition_id()
    )
    unmatched = [
        (doc_id, partition_id)
        for doc_id, finding, partition_id in collect_rows(joined_df)
        if finding is None
    ]
    assert len(unmatched) == 270
    assert (
        len({partition_id - doc_id // 100 for doc_id, partition_id in unmatched}) == 1
    )


def test_bitmap_false_positives_do_not_affect_matches(spark, monkeypatch):
    monkeypatch.setattr(frames, "_BITMAP_WORDS", 1)
    ids = [*range(400), 10, 11, None]
    docs = documents(spark, [(doc_id, "text") for doc_id in ids]).withColumn(
        "_passes", F.lit("theirs")
    )
    expected = [
        (doc_id, -doc_id if doc_id in range(0, 300, 10) else None, "theirs")
        for doc_id in ids
    ]
    assert_rows(
        with_matches(spark, docs).select("doc_id", "finding", "_passes"), expected
    )
