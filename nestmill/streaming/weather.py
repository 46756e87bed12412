"""Incrementally update weather readings and their aggregates from streamed API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestmill.functions.scalars import key_bucket, partition_week
from nestmill.operators.joins import all_not_null
from nestmill.operators.records import accepted, quarantined
from nestmill.operators.staging import cached
from nestmill.plans.weather import audit_observations
from nestmill.plans.weather_reports import READING_KEY, readings
from nestmill.sources.formats import CAPTURE_ORDER, MEASURES, OBSERVATION_FORMAT
from nestmill.sources.warehouse import Batch, Warehouse
from nestmill.streaming.runner import process_input_table

STALE_AFTER_SECONDS = 3600

_CITY_READING_COLUMNS = ("city_name", "temperature", "pressure", "humidity")


def append_readings(responses: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append new, deduplicated readings to ``readings`` and invalid input to ``weather_quarantine``.

    The table is partitioned by week, so deduplication scans only the weeks present in the batch.
    """
    table = warehouse.table("readings", partition_by="week")
    columns = (*READING_KEY, *MEASURES)
    with cached(audit_observations(responses).drop("record", "weather")) as audit_df:
        warehouse.table("weather_quarantine").append(
            quarantined(audit_df, "response_id"), batch
        )
        keyed_df = accepted(audit_df).filter(all_not_null(*READING_KEY))
        new_df = keyed_df.select(
            *columns, partition_week("ts").alias("week")
        ).distinct()
        if table.exists():
            weeks = [week for (week,) in new_df.select("week").distinct().collect()]
            existing_df = table.read().filter(F.col("week").isin(weeks))
            new_df = new_df.subtract(existing_df.select(*new_df.columns))
        table.append(new_df.hint("rebalance", "week"), batch)


def stream_weather_readings(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process new responses and return the deduplicated readings."""
    warehouse = process_input_table(
        spark, folder, "weather_responses", append_readings, "readings", warehouse
    )
    return warehouse.read("readings").drop("week")


def merge_hours(responses: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Merge observations into the running count, min, max and sum aggregates in ``hourly_weather``."""
    is_stale = (
        F.unix_micros("captured_at") - F.unix_micros("ts")
        > STALE_AFTER_SECONDS * 1_000_000
    )
    temperature = F.col("temperature")
    metrics = {
        "observations": (F.lit(1).cast("bigint"), F.sum),
        "stale": (is_stale.cast("bigint"), F.sum),
        "min_temperature": (temperature, F.min),
        "max_temperature": (temperature, F.max),
        "temperature_sum": (temperature, F.sum),
        "temperatures": (F.isnotnull(temperature).cast("bigint"), F.sum),
    }
    timestamped_df = OBSERVATION_FORMAT.sound(responses).filter(F.isnotnull("ts"))
    updates_df = timestamped_df.select(
        "country",
        F.date_trunc("hour", "ts").alias("hour_start"),
        partition_week("ts").alias("week"),
        *(value.alias(name) for name, (value, _) in metrics.items()),
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, (_, agg_func) in metrics.items()
        )
        return df.groupBy("country", "hour_start", "week").agg(*agg_exprs)

    warehouse.table("hourly_weather", partition_by="week").merge(
        updates_df, ["week"], aggregate_hourly, batch
    )


def stream_weather_hourly(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process new responses and return the metrics per country and event-time hour."""
    warehouse = process_input_table(
        spark, folder, "weather_responses", merge_hours, "hourly", warehouse
    )
    operands = ("temperature_sum", "temperatures")
    return (
        warehouse.read("hourly_weather")
        .withColumn("mean_temperature", F.try_divide(*operands))
        .drop("week", *operands)
    )


def merge_city_readings(
    responses: DataFrame, warehouse: Warehouse, batch: Batch
) -> None:
    """Upsert each city's two latest readings into ``city_latest``. Late data can only displace these two."""
    reading = F.struct("ts", *CAPTURE_ORDER, *_CITY_READING_COLUMNS)
    bucket = key_bucket("api_id").alias("bucket")

    def reading_at_rank(rank: int) -> Column:
        return F.max(F.when(F.col("place") == rank, reading))

    def keep_latest_two(df: DataFrame) -> DataFrame:
        candidates_df = readings(
            df.select("api_id", F.inline(F.array("newest", "previous"))),
            *_CITY_READING_COLUMNS,
        )
        # Spark applies the window group limit in each task before the shuffle, which limits skew from hot keys.
        row_num = F.row_number().over(
            Window.partitionBy("api_id").orderBy(F.desc("ts"))
        )
        top_two_df = candidates_df.withColumn("place", row_num).filter(
            F.col("place") <= 2
        )
        latest_df = top_two_df.groupBy("api_id").agg(
            reading_at_rank(1).alias("newest"), reading_at_rank(2).alias("previous")
        )
        return latest_df.select("*", bucket).hint("rebalance", "bucket")

    columns = "api_id", reading.alias("newest"), F.lit(None).alias("previous"), bucket
    updates_df = OBSERVATION_FORMAT.sound(responses).select(*columns)
    warehouse.table("city_latest", partition_by="bucket").merge(
        updates_df, ["bucket"], keep_latest_two, batch
    )


def stream_city_latest(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process new responses and return the latest and previous reading for each city."""
    warehouse = process_input_table(
        spark, folder, "weather_responses", merge_city_readings, "cities", warehouse
    )
    return warehouse.read("city_latest").select(
        "api_id",
        *(f"newest.{name}" for name in ("ts", *_CITY_READING_COLUMNS, "captured_at")),
        F.col("previous.ts").alias("previous_ts"),
        F.col("previous.temperature").alias("previous_temperature"),
    )
