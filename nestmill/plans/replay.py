"""Reprocess quarantined records after the validation rule for a field has been relaxed."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestmill.functions.access import get_string, text_of
from nestmill.functions.readers import Reader, as_cut_int, as_int
from nestmill.functions.scalars import replace_first
from nestmill.operators.changes import conform_to_schema
from nestmill.operators.joins import union_with_label
from nestmill.operators.records import RecordFormat, extract_fields
from nestmill.operators.staging import materialize, scratch_scope, run_concurrently
from nestmill.sources.formats import (
    OBSERVATION_FORMAT,
    PERSON_FORMAT,
    POSTING_FORMAT,
    job_responses,
    people_lines,
    weather_responses,
)
from nestmill.sources.loads import (
    append_new_rows,
    split_into_id_batches,
    filter_unprocessed,
)
from nestmill.sources.warehouse import Batch, Warehouse

_RECORD_KEY = ["row_id", "pos"]
_REPORT_SCHEMA = (
    "row_id bigint, pos int, outcome string, bad_fields string, "
    "gender string, minimum int, maximum int, humidity int, captured_at timestamp"
)


def _parse_unbounded_code(value: Column) -> Column:
    return F.rtrim(text_of(value))


def _parse_pay_with_commas(value: Column) -> Column:
    return as_cut_int(
        F.coalesce(F.replace(get_string(value), F.lit(",")).cast("variant"), value)
    )


def _parse_int_dropping_fraction(value: Column) -> Column:
    return as_int(replace_first(text_of(value), r"\.[0-9]+", "").cast("variant"))


RELAXED_RULES: Mapping[str, Reader] = {
    "gender": _parse_unbounded_code,
    "minimum": _parse_pay_with_commas,
    "maximum": _parse_pay_with_commas,
    "humidity": _parse_int_dropping_fraction,
}


class RecordStore:
    """A typed table of valid records and a quarantine table that stores invalid ones as JSON with ``bad_fields``."""

    def __init__(self, warehouse: Warehouse, name: str, record_format: RecordFormat):
        self._spark = warehouse.spark
        self._format = record_format
        self.typed = warehouse.table(name)
        self.quarantine = warehouse.table(f"{name}_quarantine")

    def load(self, df: DataFrame) -> None:
        """Route the records of new rows (by ``row_id``) to the typed or quarantine table, keeping other columns."""
        [batch] = split_into_id_batches(df, "row_id", "rows")
        if self.typed.has(batch):
            return
        lineage_columns = [name for name in df.columns if name != self._format.text]
        with scratch_scope(self._spark):
            parsed_df = materialize(
                self._format.typed(
                    filter_unprocessed(self.typed, df, "row_id", batch),
                    with_record=True,
                )
            )
            # Commit the quarantine table first so that it never lags behind the typed table.
            append_new_rows(
                self.quarantine,
                _invalid_records(parsed_df, [*lineage_columns, "pos"]),
                "row_id",
                batch,
            )
            self.typed.append(_valid_records(parsed_df, "loaded"), batch)

    def replay(self, rules: Mapping[str, Reader]) -> None:
        """Revalidate quarantined records with the per-field reader overrides in ``rules``.

        Records that now pass move to the typed table; the rest get updated ``bad_fields``.
        """
        pending_df = self.quarantine.read().drop("bad_fields")
        # A replay interrupted between its two commits leaves records in both tables, so exclude those.
        pending_df = pending_df.join(
            self.typed.read().filter(F.col("outcome") == "replayed"),
            _RECORD_KEY,
            "anti",
        )
        with scratch_scope(self._spark):
            parsed_df = materialize(
                extract_fields(
                    pending_df, "record", self._format.reading(**rules).fields
                )
            )
            if not (recovered_df := _valid_records(parsed_df, "replayed")).isEmpty():
                self.typed.append(
                    recovered_df,
                    Batch("replays", (self.typed.progress("replays") or 0) + 1),
                )
            self.quarantine.update(
                lambda _: _invalid_records(parsed_df, pending_df.drop("record").columns)
            )


def quarantine_replay(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    rules: Mapping[str, Reader] = RELAXED_RULES,
) -> DataFrame:
    """Load people, postings and observations, replay their quarantined records, and return each record's outcome.

    The default rules allow gender codes of any length, commas in pay and fractional humidity.
    """
    warehouse, report_schema = warehouse or Warehouse.scratch(
        spark, "records"
    ), StructType.fromDDL(_REPORT_SCHEMA)
    sources = {
        "person": (
            PERSON_FORMAT,
            people_lines(spark, folder).withColumnRenamed("line_id", "row_id"),
        ),
        "posting": (
            POSTING_FORMAT,
            job_responses(spark, folder).withColumnRenamed("response_id", "row_id"),
        ),
        "observation": (
            OBSERVATION_FORMAT,
            weather_responses(spark, folder).withColumnRenamed("response_id", "row_id"),
        ),
    }

    def load_and_replay(kind: str) -> DataFrame:
        record_format, df = sources[kind]
        store = RecordStore(warehouse, f"{kind}s", record_format)
        store.load(
            df.select(
                record_format.text,
                *(name for name in df.columns if name in report_schema.names),
            )
        )
        store.replay(rules)
        quarantined_df = store.quarantine.read().withColumn(
            "outcome", F.lit("quarantined")
        )
        combined_df = store.typed.read().unionByName(
            quarantined_df, allowMissingColumns=True
        )
        return conform_to_schema(
            combined_df.select(
                *(name for name in combined_df.columns if name in report_schema.names)
            ),
            report_schema,
        )

    reports = run_concurrently(
        spark, *(functools.partial(load_and_replay, kind) for kind in sources)
    )
    return union_with_label("record_kind", **dict(zip(sources, reports)))


def _valid_records(parsed_df: DataFrame, outcome: str) -> DataFrame:
    return (
        parsed_df.filter(F.col("misfits") == "")
        .drop("record", "misfits")
        .withColumn("outcome", F.lit(outcome))
    )


def _invalid_records(parsed_df: DataFrame, lineage_columns: list[str]) -> DataFrame:
    bad_fields = F.array_join(F.sort_array(F.split("misfits", ",")), ",").alias(
        "bad_fields"
    )
    return parsed_df.filter(F.col("misfits") != "").select(
        *lineage_columns, "record", bad_fields
    )
