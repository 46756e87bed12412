"""Rebuild JSON documents from the normalized job tables and report what normalization lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import elements, is_given, members
from nestmill.functions.parsing import canonical
from nestmill.operators.staging import materialize
from nestmill.plans.jobs import load_current_jobs
from nestmill.session import scratch_path
from nestmill.sources.exports import Export
from nestmill.sources.formats import (
    LANDING_ORDER,
    POSTING_FORMAT,
    POSTING_COLUMNS,
    job_responses,
)
from nestmill.sources.warehouse import Warehouse


def build_job_documents(warehouse: Warehouse) -> DataFrame:
    """Return each stored job's id, source position and ``doc_json``, with NULL fields omitted and locations sorted."""
    linked = warehouse.read("job_location_links").join(
        warehouse.read("job_locations"), "location_id"
    )
    job_locs = linked.groupBy(F.col("job_id").alias("id")).agg(
        F.sort_array(F.collect_set("loc")).alias("places")
    )
    jobs = (
        warehouse.read("jobs")
        .join(job_locs, "id", "left")
        .withColumn("locations", F.ifnull("places", F.array()))
    )
    serialized = F.to_json(F.struct(*POSTING_COLUMNS), {"ignoreNullFields": "true"})
    return jobs.select(
        "id", *LANDING_ORDER, canonical(F.parse_json(serialized)).alias("doc_json")
    )


def jobs_tables_to_json(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load the latest jobs, export them as JSON Lines, and list each job's dropped and changed keys.

    The comparison ignores fields that are JSON null in the source, as well as location order and duplicates.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "jobs")
    responses = job_responses(spark, folder)
    load_current_jobs(responses, warehouse)
    documents = materialize(build_job_documents(warehouse))
    Export(spark, target or scratch_path(spark, "job_documents")).write_lines(
        documents.select("doc_json")
    )

    def keys_with_status(status: str) -> Column:
        keys = F.map_keys(F.map_filter("fates", lambda _, value: value == status))
        return F.to_json(F.sort_array(keys)).alias(f"{status}_keys")

    statuses = F.map_zip_with(
        members(F.col("record")),
        members(F.parse_json("doc_json")),
        _classify_key_change,
    )
    compared = documents.join(
        POSTING_FORMAT.records(responses), list(LANDING_ORDER)
    ).withColumn("fates", statuses)
    return compared.select(
        "id", "doc_json", keys_with_status("dropped"), keys_with_status("changed")
    )


def _classify_key_change(key: Column, sent: Column, rebuilt: Column) -> Column:
    def normalize(value: Column) -> Column:
        as_set = F.sort_array(
            F.array_distinct(F.transform(elements(value), lambda item: canonical(item)))
        )
        return F.when(key == "locations", as_set).otherwise(F.array(canonical(value)))

    return (
        F.when(~is_given(sent), "unset")
        .when(F.isnull(rebuilt), "dropped")
        .otherwise(
            F.when(normalize(sent) == normalize(rebuilt), "kept").otherwise("changed")
        )
    )
