"""Monitor incoming feed documents for schema drift and saved filter matches."""

from __future__ import annotations

import functools
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import type_of
from nestmill.functions.scalars import key_bucket
from nestmill.operators.filters import match_containment, match_key_filters
from nestmill.operators.joins import lookup_join_null_safe
from nestmill.operators.staging import cached
from nestmill.operators.unnest import parse_documents, unnest_members
from nestmill.sources.inputs import read_table
from nestmill.sources.warehouse import Batch, Warehouse
from nestmill.streaming.runner import process_input_table


def merge_keys(responses: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Upsert counts and first/last-seen timestamps per feed, key and JSON type into ``key_catalogue``."""
    occurrences_df = unnest_members(
        parse_documents(responses, "response"), F.col("doc")
    ).select(
        "feed",
        "attr",
        type_of(F.col("val")).alias("json_type"),
        F.lit(1).cast("bigint").alias("doc_count"),
        F.col("captured_at").alias("first_seen"),
        F.col("captured_at").alias("last_seen"),
        key_bucket("feed", "attr").alias("bucket"),
    )
    key_cols = ["bucket", "feed", "attr", "json_type"]

    def aggregate_key_stats(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            F.sum("doc_count").alias("doc_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    warehouse.table("key_catalogue", partition_by="bucket").merge(
        occurrences_df, key_cols, aggregate_key_stats, batch
    )


def stream_key_drift(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    settling_time: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Process new documents and flag keys or types first seen over ``settling_time`` after their feed started."""
    key_stats_df = process_input_table(
        spark, folder, "api_documents", merge_keys, "keys", warehouse
    ).read("key_catalogue")
    feed_starts_df = key_stats_df.groupBy("feed").agg(
        F.min("first_seen").alias("feed_start")
    )
    has_drifted = F.col("first_seen") > F.col("feed_start") + F.lit(settling_time)
    return (
        lookup_join_null_safe(key_stats_df, feed_starts_df, ["feed"])
        .withColumn("drifted", has_drifted)
        .drop("bucket", "feed_start")
    )


def log_matches(
    filters: DataFrame, responses: DataFrame, warehouse: Warehouse, batch: Batch
) -> None:
    """Append every match to ``filter_matches`` and update the counts in ``daily_matches``."""
    capture_date = F.to_date("captured_at").alias("capture_date")
    doc = F.col("doc")
    documents_df = parse_documents(responses, "response").select(
        "doc_id", capture_date, "doc"
    )
    key_matches_df = match_key_filters(documents_df, "doc_id", doc, filters)
    matches_df = key_matches_df.unionByName(
        match_containment(documents_df, "doc_id", doc, filters)
    )

    def aggregate_daily_matches(df: DataFrame) -> DataFrame:
        return df.groupBy("filter_id", "capture_date").agg(
            F.sum("matches").alias("matches"),
            F.min("first_doc_id").alias("first_doc_id"),
        )

    with cached(matches_df.drop("doc")) as cached_matches_df:
        warehouse.table("filter_matches").append(cached_matches_df, batch)
        increments_df = cached_matches_df.withColumnRenamed(
            "doc_id", "first_doc_id"
        ).withColumn("matches", F.lit(1))
        warehouse.table("daily_matches", partition_by="capture_date").merge(
            increments_df, ["capture_date"], aggregate_daily_matches, batch
        )


def stream_filter_matches(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Evaluate all saved filters against new documents and return the match counts per filter and day."""
    process_batch = functools.partial(
        log_matches, read_table(spark, folder, "saved_filters")
    )
    return process_input_table(
        spark, folder, "api_documents", process_batch, "matches", warehouse
    ).read("daily_matches")
