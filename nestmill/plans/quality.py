"""Data quality reports: key violations, missing values, length violations and missing rows or pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import member, text_of, type_of
from nestmill.functions.parsing import canonical, is_valid
from nestmill.operators.constraints import (
    foreign_key_violations,
    length_violations,
    primary_key_violations,
    required_path_counts,
)
from nestmill.operators.joins import union_with_label
from nestmill.operators.records import Field, RecordFormat
from nestmill.plans.forecasts import aggregate_condition_variants
from nestmill.sources.api import with_page_offsets
from nestmill.sources.formats import (
    OBSERVATION_FORMAT,
    PERSON_FORMAT,
    POSTING_FORMAT,
    job_responses,
    people_lines,
    weather_responses,
)
from nestmill.sources.inputs import read_table

REQUIRED_PATHS = {
    "person": ("id", "email"),
    "posting": ("id", "position_title", "start_date"),
    "observation": ("id", "name", "dt", "coord.lat", "coord.lon"),
}


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report NULL and duplicate primary keys in people, jobs and forecasts."""
    null_key = F.lit(None).cast("string")

    def find_id_violations(records: DataFrame) -> DataFrame:
        violations = primary_key_violations(
            records.withColumnRenamed("id", "key_1"), ["key_1"]
        )
        return violations.select(
            "key_1", null_key.alias("key_2"), "problem", "row_count"
        )

    conditions = aggregate_condition_variants(
        OBSERVATION_FORMAT.sound(weather_responses(spark, folder))
    )
    # Equal JSON values may differ in whether their id parses as an integer, so use the key of the first one ingested.
    key = F.struct(
        F.col("forecast_id").cast("string").alias("key_1"),
        F.col("icon_id").alias("key_2"),
    )
    forecast_keys = (
        conditions.groupBy("condition_json")
        .agg(F.min_by(key, "first_landed").alias("key"))
        .select("key.*")
    )
    return union_with_label(
        "table_name",
        people=find_id_violations(PERSON_FORMAT.sound(people_lines(spark, folder))),
        jobs=find_id_violations(POSTING_FORMAT.sound(job_responses(spark, folder))),
        forecasts=primary_key_violations(forecast_keys, ["key_1", "key_2"]),
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report responses that reference a search or point missing from the manually maintained lookup tables."""

    def find_orphans(child_table: str, parent_table: str, key: str) -> DataFrame:
        child_df = read_table(spark, folder, child_table)
        parent_df = read_table(spark, folder, parent_table)
        return foreign_key_violations(child_df, parent_df, [key]).select(
            "response_id", F.col(key).alias("missing_id")
        )

    return union_with_label(
        "table_name",
        job_responses=find_orphans("job_responses", "job_searches", "search_id"),
        weather_responses=find_orphans(
            "weather_responses", "weather_points", "point_id"
        ),
    )


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that lack a required value, distinguishing absent keys from JSON null."""
    records = {
        "person": PERSON_FORMAT.records(people_lines(spark, folder)),
        "posting": POSTING_FORMAT.records(job_responses(spark, folder)),
        "observation": OBSERVATION_FORMAT.records(weather_responses(spark, folder)),
    }
    counts = {
        kind: required_path_counts(records[kind], F.col("record"), paths)
        for kind, paths in REQUIRED_PATHS.items()
    }
    return union_with_label("record_kind", **counts)


def check_code_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Report gender codes longer than one character and country codes longer than two."""

    def check_length(
        record_format: RecordFormat,
        df: DataFrame,
        id_column: str,
        path: tuple[str, ...],
        max_length: int,
    ) -> DataFrame:
        codes = record_format.only(Field("code", text_of, path)).typed(df)
        return length_violations(
            codes.select(F.col(id_column).alias("row_id"), "pos", "code"),
            "code",
            max_length,
        )

    return union_with_label(
        "code_name",
        gender=check_length(
            PERSON_FORMAT, people_lines(spark, folder), "line_id", ("gender",), 1
        ),
        country=check_length(
            OBSERVATION_FORMAT,
            weather_responses(spark, folder),
            "response_id",
            ("sys", "country"),
            2,
        ),
    )


def record_misfits(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that failed validation per field and JSON type, with the minimum as an example."""

    def find_invalid_values(record_format: RecordFormat, df: DataFrame) -> DataFrame:
        invalid_df = record_format.typed(df, with_record=True).filter(
            F.col("misfits") != ""
        )
        field_names = F.lit([field.name for field in record_format.fields])
        values = F.map_from_arrays(
            field_names,
            F.array(
                *(
                    member(F.col("record"), *field.keys)
                    for field in record_format.fields
                )
            ),
        )
        exploded = invalid_df.withColumn("field", F.explode(F.split("misfits", ",")))
        return exploded.select("field", values[F.col("field")].alias("value"))

    invalid_values = union_with_label(
        "record_kind",
        person=find_invalid_values(PERSON_FORMAT, people_lines(spark, folder)),
        posting=find_invalid_values(POSTING_FORMAT, job_responses(spark, folder)),
        observation=find_invalid_values(
            OBSERVATION_FORMAT, weather_responses(spark, folder)
        ),
    )
    return invalid_values.groupBy(
        "record_kind", "field", type_of(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("records"), F.min(canonical(F.col("value"))).alias("example")
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile response and array element counts by load outcome per API, capture date and user."""
    audit_columns = (
        F.to_date("captured_at").alias("capture_date"),
        "captured_by",
        "pos",
        "outcome",
    )
    audits = union_with_label(
        "api",
        jobs=POSTING_FORMAT.audit(job_responses(spark, folder)).select(*audit_columns),
        weather=OBSERVATION_FORMAT.audit(weather_responses(spark, folder)).select(
            *audit_columns
        ),
    )
    outcomes_by_metric = {
        "unreadable": ["missing", "invalid"],
        "without_list": ["no_list"],
        "elements": ["stray", "misfit", "sound"],
        "strays": ["stray"],
        "rejected": ["misfit"],
        "loaded": ["sound"],
    }
    return audits.groupBy("api", "capture_date", "captured_by").agg(
        F.count_if(F.ifnull(F.col("pos"), F.lit(0)) == 0).alias("responses"),
        *(
            F.count_if(F.col("outcome").isin(outcomes)).alias(name)
            for name, outcomes in outcomes_by_metric.items()
        ),
    )


def job_page_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the expected pages with no valid JSON array response, for each search and each date it ran."""
    join_keys = ["search_id", "capture_date", "page_offset"]
    capture_date = F.to_date("captured_at").alias("capture_date")
    searches = read_table(spark, folder, "job_searches").select(
        "search_id", "page_size", "wanted"
    )
    offsets = with_page_offsets(searches.distinct(), "page_size", "wanted").select(
        "search_id", "page_offset"
    )
    run_dates = (
        read_table(spark, folder, "job_responses")
        .select("search_id", capture_date)
        .distinct()
    )
    expected = offsets.distinct().join(run_dates, "search_id")

    response = F.col("response")
    request_counts = (
        job_responses(spark, folder)
        .groupBy("search_id", capture_date, "page_offset")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(response.rlike(r"\A\s*\[") & is_valid(response)).alias(
                "delivered"
            ),
        )
    )
    outcomes = expected.join(request_counts, join_keys, "left").fillna(
        0, ["attempts", "delivered"]
    )
    return outcomes.filter(F.col("delivered") == 0).select(*join_keys, "attempts")
