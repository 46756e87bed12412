"""Job version history (SCD Type 2) with validity intervals for point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.parsing import canonical
from nestmill.functions.scalars import key_bucket
from nestmill.operators.joins import get_latest_records, lookup_join
from nestmill.operators.ordering import with_lag, with_running_totals
from nestmill.operators.records import accepted, quarantined
from nestmill.operators.staging import materialize, scratch_scope
from nestmill.plans.jobs import audit_keyed_postings
from nestmill.sources.formats import (
    CAPTURE_ORDER,
    LANDING_ORDER,
    POSTING_COLUMNS,
    job_responses,
)
from nestmill.sources.loads import (
    append_new_rows,
    split_into_id_batches,
    filter_unprocessed,
)
from nestmill.sources.warehouse import Batch, Warehouse

_TRACKED_FIELDS = [name for name in POSTING_COLUMNS if name != "id"]
_CAPTURE_KEY = ["id", "captured_at"]


def update_job_history(
    responses: DataFrame, warehouse: Warehouse, batch: Batch
) -> None:
    """Load unprocessed responses into ``job_history``, up to the end of a batch from ``split_into_id_batches``.

    A late-arriving capture can split a version, so all captures are retained in ``job_captures`` and the
    versions of the affected jobs are rebuilt from them. Only those jobs' key buckets are read.
    """
    history, captures = (
        warehouse.table(name, partition_by="bucket")
        for name in ("job_history", "job_captures")
    )
    if history.has(batch):
        return
    bucket = key_bucket("id").alias("bucket")
    with scratch_scope(warehouse.spark):
        audit = materialize(
            audit_keyed_postings(
                filter_unprocessed(history, responses, "response_id", batch)
            )
        )
        postings = accepted(audit).withColumn(
            "locations", canonical(F.col("locations"))
        )
        # Commit the history last so it is never ahead of the quarantine and captures tables.
        append_new_rows(
            warehouse.table("jobs_quarantine"),
            quarantined(audit, "response_id"),
            "response_id",
            batch,
        )
        new_captures = postings.select("id", *CAPTURE_ORDER, *_TRACKED_FIELDS, bucket)
        append_new_rows(
            captures, new_captures.hint("rebalance", "bucket"), "response_id", batch
        )

        affected_keys = new_captures.select("id", "bucket").distinct()
        versions = build_job_versions(
            lookup_join(
                captures.read_around(affected_keys), affected_keys, ["id"], "semi"
            )
        )
        history.replace_keys(
            affected_keys,
            versions.select("*", bucket).hint("rebalance", "bucket"),
            batch,
        )


def build_job_versions(captures: DataFrame) -> DataFrame:
    """Collapse each id's consecutive identical captures into versions. Skewed ids are spread across tasks."""
    snapshots = get_latest_records(captures, _CAPTURE_KEY, LANDING_ORDER).select(
        *_CAPTURE_KEY, F.struct(*_TRACKED_FIELDS).alias("state")
    )
    lagged = with_lag(materialize(snapshots), "id", ["captured_at"], "state", "before")
    changes = materialize(
        lagged.select(*_CAPTURE_KEY, F.nullif("state", "before").alias("state"))
    )
    with_run_ids = with_running_totals(
        changes, _CAPTURE_KEY, run=F.isnotnull("state").cast("int")
    )
    runs = materialize(
        with_run_ids.groupBy("id", "run").agg(
            F.min("captured_at").alias("valid_from"),
            F.count("*").alias("captures"),
            F.max("state").alias("state"),
        )
    )
    first_runs = runs.groupBy("id").agg(F.min("run").alias("first_run"))
    run_ends = runs.select(
        "id", (F.col("run") - 1).alias("run"), F.col("valid_from").alias("valid_to")
    )
    version_no = (F.col("run") - F.col("first_run") + 1).cast("int").alias("version_no")
    intervals = lookup_join(
        runs.join(run_ends, ["id", "run"], "left"), first_runs, ["id"]
    )
    return intervals.select(
        "id", version_no, "valid_from", "valid_to", "captures", "state.*"
    )


def jobs_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each job that was valid at ``as_of``."""
    return history.filter(
        (F.col("valid_from") <= as_of)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
    )


def jobs_version_history(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    batches: int = 3,
) -> DataFrame:
    """Incrementally update ``job_history`` and return each job's versions with their validity intervals."""
    warehouse = warehouse or Warehouse.scratch(spark, "jobs")
    responses = job_responses(spark, folder)
    for batch in split_into_id_batches(
        responses, "response_id", "job_responses", batches
    ):
        update_job_history(responses, warehouse, batch)
    return warehouse.read("job_history").drop("bucket")
