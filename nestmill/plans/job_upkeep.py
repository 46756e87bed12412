"""Incremental maintenance of the job tables: upserts, backfills, deletes and a change log."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import members, get_path_text
from nestmill.functions.parsing import canonical
from nestmill.functions.scalars import partition_week
from nestmill.operators.changes import update_from
from nestmill.operators.joins import get_latest_records, lookup_join
from nestmill.operators.ordering import with_lag
from nestmill.operators.records import accepted, quarantined
from nestmill.operators.staging import materialize, scratch_scope, with_computed
from nestmill.operators.unnest import unnest_texts
from nestmill.plans.jobs import JOB_COLUMNS, audit_keyed_postings, latest_jobs
from nestmill.sources.formats import (
    CAPTURE_COLUMNS,
    CAPTURE_ORDER,
    LANDING_ORDER,
    POSTING_FORMAT,
    POSTING_COLUMNS,
    job_responses,
)
from nestmill.sources.loads import (
    append_new_rows,
    split_into_id_batches,
    filter_unprocessed,
)
from nestmill.sources.warehouse import Warehouse


def upsert_jobs(responses: DataFrame, warehouse: Warehouse, batches: int = 1) -> None:
    """Upsert unprocessed responses into ``jobs``, keeping one row per id.

    Each batch is committed separately. Jobs are partitioned by the week of their latest capture, so
    partitions whose jobs are no longer fetched are not rewritten.
    """
    jobs = warehouse.table("jobs", partition_by="week")
    quarantine = warehouse.table("jobs_quarantine")
    pending = [
        batch
        for batch in split_into_id_batches(
            responses, "response_id", "job_responses", batches
        )
        if not jobs.has(batch)
    ]
    if not pending:
        return

    def merge_versions(versions: DataFrame) -> DataFrame:
        aggregates = {
            "first_captured_at": F.min("first_captured_at"),
            "fetches": F.sum("fetches"),
        }
        return get_latest_records(versions, ["id"], CAPTURE_ORDER, **aggregates)

    with scratch_scope(warehouse.spark):
        audit = materialize(
            audit_keyed_postings(
                filter_unprocessed(jobs, responses, "response_id", pending[-1])
            )
        )
        # Commit the quarantine table first so it is never behind the jobs table.
        append_new_rows(
            quarantine, quarantined(audit, "response_id"), "response_id", pending[-1]
        )
        initial_cols = {
            "first_captured_at": F.col("captured_at"),
            "fetches": F.lit(1),
            "week": partition_week("captured_at"),
        }
        postings = accepted(audit).withColumns(initial_cols)
        for batch in pending:
            jobs.merge(
                filter_unprocessed(jobs, postings, "response_id", batch),
                ["id"],
                merge_versions,
                batch,
            )


def jobs_upsert_latest(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert fetched postings in batches into a table holding each job's latest version.

    A late-arriving capture never overwrites a newer one. A rerun merges only new responses.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "jobs")
    upsert_jobs(job_responses(spark, folder), warehouse, batches)
    jobs = warehouse.read("jobs").select(
        *POSTING_COLUMNS, *CAPTURE_COLUMNS, "first_captured_at", "fetches"
    )
    return jobs.withColumn("locations", canonical(F.col("locations")))


def apply_revisions(postings: DataFrame, warehouse: Warehouse) -> None:
    """Update stored jobs with the pay and end date of their latest posting, and flag them as ``matched``."""
    revised_cols = ("minimum", "maximum", "end_date")
    revisions = latest_jobs(
        postings.select("id", *CAPTURE_ORDER, *revised_cols)
    ).select("id", *revised_cols)
    jobs = warehouse.table("jobs")
    jobs.add_columns("matched boolean")
    jobs.update(
        lambda existing: update_from(existing, revisions, ["id"], flag="matched")
    )


def jobs_backfill_revisions(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    revised_from: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Store the postings captured before ``revised_from``, then update them from those captured since."""
    warehouse = warehouse or Warehouse.scratch(spark, "jobs")
    postings = POSTING_FORMAT.sound(job_responses(spark, folder)).select(*JOB_COLUMNS)
    is_revision = F.col("captured_at") >= revised_from
    warehouse.table("jobs").replace(postings.filter(~is_revision))
    apply_revisions(postings.filter(is_revision), warehouse)
    return warehouse.read("jobs").select(
        *LANDING_ORDER,
        "id",
        "position_title",
        "minimum",
        "maximum",
        "start_date",
        "end_date",
        "matched",
    )


def delete_expired_jobs(warehouse: Warehouse, today: date) -> None:
    """Delete the jobs that ended before ``today``, then delete any orphaned location links."""
    jobs = warehouse.table("jobs")
    jobs.delete(F.col("end_date") < today)
    remaining_ids = jobs.read().select(F.col("id").alias("job_id")).distinct()
    warehouse.table("job_location_links").update(
        lambda links: lookup_join(links, remaining_ids, ["job_id"], "semi")
    )


def jobs_delete_expired(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    today: date = date(2024, 3, 1),
) -> DataFrame:
    """Store jobs and their links, delete expired jobs, and count each remaining job's links."""
    warehouse = warehouse or Warehouse.scratch(spark, "jobs")
    jobs = warehouse.table("jobs")
    links = warehouse.table("job_location_links")
    jobs.replace(
        POSTING_FORMAT.sound(job_responses(spark, folder)).select(*JOB_COLUMNS)
    )
    exploded = unnest_texts(jobs.read(), F.col("locations"), "loc_pos", "loc")
    links.replace(exploded.select(F.col("id").alias("job_id"), "loc"))
    delete_expired_jobs(warehouse, today)
    link_counts = (
        links.read()
        .groupBy(F.col("job_id").alias("id"))
        .agg(F.count("*").alias("links"))
    )
    jobs_with_counts = lookup_join(jobs.read(), link_counts, ["id"]).fillna(0, "links")
    return jobs_with_counts.select(
        *LANDING_ORDER, "id", "position_title", "end_date", "links"
    )


def job_posting_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per field added, removed or changed between consecutive fetches of a posting."""
    postings = POSTING_FORMAT.records(job_responses(spark, folder))
    keyed = with_computed(postings, id=get_path_text(F.col("record"), "id")).filter(
        F.isnotnull("id")
    )
    versions = materialize(
        keyed.select("id", *CAPTURE_ORDER, canonical(F.col("record")).alias("new"))
    )
    changed = with_lag(versions, "id", CAPTURE_ORDER, "new", "old").filter("old != new")

    values_by_field = F.map_zip_with(
        members(F.parse_json("old")),
        members(F.parse_json("new")),
        lambda _, old, new: F.struct(
            canonical(old).alias("old_val"), canonical(new).alias("new_val")
        ),
    )
    old = F.col("pair.old_val")
    new = F.col("pair.new_val")
    change_kind = (
        F.when(F.isnull(old), "added")
        .when(F.isnull(new), "removed")
        .otherwise("changed")
    )
    pairs = changed.select("*", F.explode(values_by_field).alias("attr", "pair"))
    return pairs.filter(~old.eqNullSafe(new)).select(
        "id",
        *LANDING_ORDER,
        "captured_at",
        "attr",
        change_kind.alias("change_kind"),
        old,
        new,
    )
