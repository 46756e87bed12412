"""Incrementally update the jobs, locations and bridge tables from streamed response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.scalars import partition_week
from nestmill.operators.normalize import get_new_dimension_rows
from nestmill.operators.records import accepted, quarantined
from nestmill.operators.staging import cached, run_concurrently
from nestmill.plans.jobs import (
    JOB_COLUMNS,
    audit_keyed_postings,
    explode_distinct_locations,
    latest_jobs,
    link_locations_by_text,
    with_city_and_state,
)
from nestmill.sources.warehouse import Batch, Warehouse
from nestmill.streaming.runner import process_input_table


def normalize_pages(responses: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Upsert ``jobs``, append new ``job_locations`` and replace the links of the jobs in the batch.

    Jobs and links are partitioned by the week of the job's latest capture, so old partitions are left untouched.
    """
    jobs, links = (
        warehouse.table(name, partition_by="week")
        for name in ("jobs", "job_location_links")
    )
    locations = warehouse.table("job_locations")
    with cached(audit_keyed_postings(responses)) as audit_df:
        postings_df = accepted(audit_df).select(
            *JOB_COLUMNS, partition_week("captured_at").alias("week")
        )

        def append_new_locations() -> None:
            existing_df = locations.read() if locations.exists() else None
            new_df = get_new_dimension_rows(
                existing_df,
                explode_distinct_locations(postings_df),
                ["loc"],
                "location_id",
            )
            locations.append(with_city_and_state(new_df), batch)

        run_concurrently(
            warehouse.spark,
            append_new_locations,
            lambda: jobs.merge(postings_df, ["id"], latest_jobs, batch),
            lambda: warehouse.table("jobs_quarantine").append(
                quarantined(audit_df, "response_id"), batch
            ),
        )

        # Build the links from the merged table, since the batch may contain only a stale posting. The
        # newer version cannot be in an earlier week, so those partitions can be pruned.
        job_ids_df = postings_df.select("id").distinct()
        min_week = postings_df.agg(F.min("week")).first()[0]
        recent_jobs_df = jobs.read().filter(F.col("week") >= F.lit(min_week))
        links_df = link_locations_by_text(
            recent_jobs_df.join(job_ids_df, "id", "semi"), locations.read(), "week"
        )
        links.replace_keys(job_ids_df.toDF("job_id"), links_df, batch)


def stream_jobs_normalize(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process new pages and return every location seen so far with its current job count and highest pay."""
    warehouse = process_input_table(
        spark, folder, "job_responses", normalize_pages, "jobs", warehouse
    )
    pay_df = warehouse.read("jobs").select(F.col("id").alias("job_id"), "maximum")
    stats_df = (
        warehouse.read("job_location_links")
        .join(pay_df, "job_id")
        .groupBy("location_id")
        .agg(
            F.count("*").alias("current_jobs"),
            F.max("maximum").alias("highest_maximum"),
        )
    )
    return (
        warehouse.read("job_locations")
        .join(stats_df, "location_id", "left")
        .fillna(0, "current_jobs")
    )
