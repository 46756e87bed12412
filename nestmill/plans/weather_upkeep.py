"""Maintain the weather tables: resolve foreign keys, add and backfill columns, and upsert the city dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.scalars import key_bucket
from nestmill.operators.changes import update_from
from nestmill.operators.constraints import enforce_constraints, foreign_key_violations
from nestmill.operators.joins import all_not_null, get_latest_records
from nestmill.operators.normalize import get_min_ids
from nestmill.operators.ordering import assign_surrogate_keys, with_row_number
from nestmill.operators.records import flatten
from nestmill.operators.staging import materialize, scratch_scope
from nestmill.plans.weather import extract_city_rows
from nestmill.sources.formats import (
    CAPTURE_COLUMNS,
    CAPTURE_ORDER,
    LANDING_ORDER,
    MAIN_MEASURES,
    OBSERVATION_FORMAT,
    SITE_KEY,
    WIND_AND_CLOUD_MEASURES,
    weather_responses,
)
from nestmill.sources.loads import LoadRun, split_into_id_batches, filter_unprocessed
from nestmill.sources.warehouse import Batch, Table, Warehouse


def resolve_cities(warehouse: Warehouse) -> None:
    """Backfill the city key and timestamp of stored observations from their JSON records."""
    observations = warehouse.table("observations")
    cities = warehouse.read("cities")
    city_keys = get_min_ids(cities, SITE_KEY, "city_id", "city_id")
    json_columns = flatten(F.col("record"), OBSERVATION_FORMAT.pick(*SITE_KEY, "ts"))

    def backfill(existing: DataFrame) -> DataFrame:
        return update_from(
            existing.drop("ts").select("*", *json_columns), city_keys, SITE_KEY
        ).drop(*SITE_KEY)

    observations.add_columns("ts timestamp")
    observations.update(backfill)
    enforce_constraints(
        observation_to_city=foreign_key_violations(
            observations.read(), cities, ["city_id"]
        )
    )


def weather_observations_link(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write numbered observations and their cities, then link each observation to the lowest city id of its site."""
    warehouse = warehouse or Warehouse.scratch(spark, "weather")
    valid_df = OBSERVATION_FORMAT.sound(
        weather_responses(spark, folder), with_record=True
    )
    city_columns = ("city_name", "api_id", "lat", "lon", "country")
    null_city_id = F.lit(None).cast("bigint").alias("city_id")
    with LoadRun(warehouse) as load:
        staged = load.stage(
            lambda: valid_df.select(
                *LANDING_ORDER, *city_columns, "record", *CAPTURE_COLUMNS
            )
        )
        numbered = with_row_number(staged(), LANDING_ORDER, "observation_id")
        load.write(
            observations=lambda: numbered.select(
                "observation_id",
                *LANDING_ORDER,
                null_city_id,
                "record",
                *CAPTURE_COLUMNS,
            ),
            cities=lambda: extract_city_rows(numbered),
        )
    resolve_cities(warehouse)
    city_attributes = warehouse.read("cities").select(
        F.col("city_id").alias("observation_id"), *city_columns
    )
    joined = warehouse.read("observations").join(city_attributes, "observation_id")
    return joined.select(
        "observation_id", *LANDING_ORDER, "city_id", *city_columns, "ts"
    )


def backfill_measures(
    warehouse: Warehouse, measure_names: Sequence[str] = WIND_AND_CLOUD_MEASURES
) -> None:
    """Add measure columns to ``measures`` and backfill them from the JSON stored in ``observations``."""
    measure_columns = flatten(F.col("record"), OBSERVATION_FORMAT.pick(*measure_names))
    # Spark underestimates the size of values extracted from a VARIANT and would broadcast one row per observation.
    source = (
        warehouse.read("observations")
        .select(*LANDING_ORDER, *measure_columns)
        .hint("merge")
    )
    measures = warehouse.table("measures")
    measures.add_columns(source.select(*measure_names).schema.toDDL())
    measures.update(lambda existing: update_from(existing, source, LANDING_ORDER))


def weather_measures_backfill(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write measures without the wind and cloudiness columns, then add and backfill those columns."""
    warehouse = warehouse or Warehouse.scratch(spark, "weather")
    valid_df = OBSERVATION_FORMAT.sound(
        weather_responses(spark, folder), with_record=True
    )
    with LoadRun(warehouse) as load:
        staged = load.stage(
            lambda: valid_df.select(
                *LANDING_ORDER, *SITE_KEY, *MAIN_MEASURES, "record", *CAPTURE_COLUMNS
            )
        )
        load.write(
            observations=lambda: staged().select(
                *LANDING_ORDER, "record", *CAPTURE_COLUMNS
            ),
            measures=lambda: staged()
            .filter(all_not_null(*SITE_KEY))
            .select(*LANDING_ORDER, *MAIN_MEASURES),
        )
    backfill_measures(warehouse)
    return warehouse.read("measures")


def merge_cities(observations: DataFrame, cities: Table, batch: Batch) -> None:
    """Upsert cities from a batch of observations with a ``period`` column, assigning new keys above the current maximum.

    The table is partitioned by ``bucket``, and only the partitions containing the batch's cities are rewritten.
    """
    if cities.has(batch):
        return
    updates = observations.filter(all_not_null(*SITE_KEY)).select(
        *SITE_KEY,
        "api_id",
        "country",
        *CAPTURE_ORDER,
        F.lit(None).cast("bigint").alias("city_id"),
        F.col("period").alias("first_batch"),
        F.lit(1).cast("bigint").alias("observations"),
        key_bucket(*SITE_KEY).alias("bucket"),
    )
    aggregates = {
        "city_id": F.max("city_id"),
        "first_batch": F.min("first_batch"),
        "observations": F.sum("observations"),
    }
    with scratch_scope(updates.sparkSession):
        merged = materialize(
            get_latest_records(updates, SITE_KEY, CAPTURE_ORDER, **aggregates)
        )
        buckets, max_city_id = merged.select("bucket").distinct(), 0
        if cities.exists():
            max_city_id = cities.read().agg(F.max("city_id")).first()[0] or 0
            merged = materialize(
                get_latest_records(
                    merged.unionByName(cities.read_around(buckets)),
                    SITE_KEY,
                    CAPTURE_ORDER,
                    **aggregates,
                )
            )
        with_ids = assign_surrogate_keys(merged, "city_id", SITE_KEY, above=max_city_id)
        cities.replace_keys(buckets, with_ids.hint("rebalance", "bucket"), batch)


def cities_incremental_merge(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    borders: Sequence[datetime] = (
        datetime(2024, 2, 19, tzinfo=UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
    ),
) -> DataFrame:
    """Incrementally upsert ``cities``, one capture period at a time. Surrogate keys never change once assigned.

    Subsequent runs merge newly landed responses, regardless of the period they were captured in.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "weather")
    cities = warehouse.table("cities", partition_by="bucket")
    period = sum(
        ((F.col("captured_at") >= boundary).cast("int") for boundary in borders),
        F.lit(1),
    )
    responses = weather_responses(spark, folder).withColumn("period", period)
    for period_number in range(1, len(borders) + 2):
        period_responses = responses.filter(F.col("period") == period_number)
        for batch in split_into_id_batches(
            period_responses, "response_id", f"period {period_number}"
        ):
            merge_cities(
                OBSERVATION_FORMAT.sound(
                    filter_unprocessed(cities, period_responses, "response_id", batch)
                ),
                cities,
                batch,
            )
    last_captured = F.col("captured_at").alias("last_captured_at")
    return cities.read().select(
        "city_id",
        *SITE_KEY,
        "api_id",
        "country",
        "first_batch",
        last_captured,
        "observations",
    )
