"""Detect, reject or repair pay values that are not plain integers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import member, get_string, text_of
from nestmill.functions.parsing import canonical, has_exponent_or_long_integer
from nestmill.functions.readers import as_int
from nestmill.functions.scalars import truncate_to_int, has_fraction, extract_number
from nestmill.operators.changes import cast_columns, update_columns
from nestmill.operators.records import accepted, quarantined, reject_records
from nestmill.operators.staging import with_computed
from nestmill.plans.jobs import JOB_COLUMNS
from nestmill.sources.formats import (
    CAPTURE_COLUMNS,
    LANDING_ORDER,
    POSTING_FORMAT,
    job_responses,
)
from nestmill.sources.loads import LoadRun, append_new_rows, split_into_id_batches
from nestmill.sources.warehouse import Warehouse

PAY_COLUMNS = ("minimum", "maximum")

JOBS_SCHEMA = (
    "response_id bigint, pos int, id string, url string, position_title string, "
    "minimum int, maximum int, rate_interval_code string, start_date date, end_date date, "
    "locations variant, captured_at timestamp NOT NULL, captured_by string NOT NULL"
)

_STRICT_POSTING = POSTING_FORMAT.reading(minimum=as_int, maximum=as_int)
_POSTING_WITH_TEXT_PAY = POSTING_FORMAT.reading(minimum=text_of, maximum=text_of)


def jobs_strict_load(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append postings to ``jobs`` only if all match the schema without repair, and return a per-posting report."""
    warehouse = warehouse or Warehouse.scratch(spark, "jobs")
    jobs = warehouse.table("jobs")
    report = warehouse.table("strict_load_report")
    jobs.create(JOBS_SCHEMA)
    responses = job_responses(spark, folder)
    postings = _STRICT_POSTING.typed(responses)
    is_valid = F.col("misfits") == ""
    bad_fields = F.when(~is_valid, F.col("misfits")).alias("bad_fields")
    report.replace(
        postings.select(
            *LANDING_ORDER, "id", is_valid.alias("accepted"), bad_fields, *PAY_COLUMNS
        )
    )
    if report.read().filter(~F.col("accepted")).isEmpty():
        for batch in split_into_id_batches(responses, "response_id", "job_responses"):
            append_new_rows(jobs, postings.select(*JOB_COLUMNS), "response_id", batch)
    return report.read()


def jobs_decimal_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Find the postings whose pay is written with a decimal point, including whole amounts such as 98000.0."""

    def has_decimal_point(key: str) -> Column:
        value = member(F.coalesce("spelled", "record"), key)
        is_decimal = F.schema_of_variant(value).startswith("DECIMAL")
        return F.coalesce(get_string(value).contains("."), is_decimal, F.lit(False))

    postings = POSTING_FORMAT.records_with_spelling(
        job_responses(spark, folder), has_exponent_or_long_integer(F.col("response"))
    )
    flags = {f"{key}_has_point": has_decimal_point(key) for key in PAY_COLUMNS}
    flagged = with_computed(postings, **flags).filter(F.greatest(*flags))
    json_cols = (
        canonical(member(F.col("record"), key)).alias(f"{key}_json")
        for key in ("id", *PAY_COLUMNS)
    )
    return flagged.select(*LANDING_ORDER, *json_cols, *flags)


def repair_pay(staged: DataFrame) -> DataFrame:
    """Truncate string pay values toward zero and set ``lost_fraction`` if that changed an amount."""
    fraction_flags = [has_fraction(extract_number(F.col(name))) for name in PAY_COLUMNS]
    lost_fraction = F.greatest("lost_fraction", *fraction_flags, F.lit(False))
    return update_columns(
        staged,
        lost_fraction=lost_fraction,
        **{name: _truncate_pay(name) for name in PAY_COLUMNS},
    )


def jobs_salary_repair(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load postings into ``jobs``, repairing pay in a staging table with string pay columns.

    Postings with non-numeric or out-of-range pay go to ``jobs_quarantine``.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "jobs")
    jobs = warehouse.table("jobs")
    staging = warehouse.table("jobs_with_text_pay")
    jobs.create(JOBS_SCHEMA)
    jobs.add_columns("lost_fraction boolean")
    responses = job_responses(spark, folder).select(
        "response_id", "response", *CAPTURE_COLUMNS
    )
    is_unrepairable = F.greatest(
        *(F.isnotnull(name) & F.isnull(_truncate_pay(name)) for name in PAY_COLUMNS)
    )
    audited = reject_records(
        _POSTING_WITH_TEXT_PAY.audit(responses), is_unrepairable, "unrepairable_pay"
    )
    [batch] = split_into_id_batches(responses, "response_id", "job_responses")

    with LoadRun(warehouse) as load:
        audit = load.stage(lambda: audited.drop("record"))
        load.write(jobs_quarantine=lambda: quarantined(audit(), "response_id"))
        staging.create(
            cast_columns(jobs.read(), minimum="string", maximum="string").schema
        )
        append_new_rows(staging, accepted(audit()), "response_id", batch)
    staging.update(repair_pay)
    append_new_rows(jobs, staging.read(), "response_id", batch)
    staging.drop()
    return jobs.read().withColumn("locations", canonical(F.col("locations")))


def _truncate_pay(col_name: str) -> Column:
    return truncate_to_int(extract_number(F.col(col_name)))
