"""Incrementally load people from streamed export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.operators.records import quarantined
from nestmill.operators.staging import cached
from nestmill.plans.people import select_valid_people
from nestmill.sources.formats import PERSON_FORMAT
from nestmill.sources.warehouse import Batch, Warehouse
from nestmill.streaming.runner import process_input_table


def append_people(lines: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append valid records to ``people`` and rejected input to ``people_quarantine``."""
    with cached(PERSON_FORMAT.audit(lines).drop("record")) as audit_df:
        warehouse.table("people").append(
            select_valid_people(audit_df, "line_id", "pos", "file_name"), batch
        )
        warehouse.table("people_quarantine").append(
            quarantined(audit_df, "line_id", "file_name"), batch
        )


def stream_people_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the export lines added since the last run and return the ``people`` table."""
    return process_input_table(
        spark, folder, "people_lines", append_people, "people", warehouse
    ).read("people")
