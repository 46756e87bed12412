"""Record formats and readers for the staff exports, the job API and the weather API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.functions.access import text_of
from nestmill.functions.readers import (
    as_bigint,
    as_code,
    as_cut_int,
    as_date,
    as_double,
    as_int,
    as_json,
    as_list,
    as_timestamp,
)
from nestmill.operators.records import Field, RecordFormat
from nestmill.operators.staging import repartition_small_input
from nestmill.operators.unnest import filter_valid_json, parse_documents
from nestmill.sources.inputs import read_table

CAPTURE_COLUMNS = ("captured_at", "captured_by")
LANDING_ORDER = ("response_id", "pos")
CAPTURE_ORDER = ("captured_at", *LANDING_ORDER)

PERSON_FORMAT = RecordFormat(
    text="text_json",
    fields=(
        Field("id", text_of),
        Field("last_name", text_of),
        Field("first_name", text_of),
        Field("email", text_of),
        Field("phone", text_of),
        Field("gender", as_code(1)),
        Field("company", text_of),
        Field("position", as_json),
    ),
)

POSTING_FORMAT = RecordFormat(
    text="response",
    fields=(
        Field("id", text_of),
        Field("url", text_of),
        Field("position_title", text_of),
        Field("minimum", as_cut_int),
        Field("maximum", as_cut_int),
        Field("rate_interval_code", text_of),
        Field("start_date", as_date),
        Field("end_date", as_date),
        Field("locations", as_list),
    ),
)

OBSERVATION_FORMAT = RecordFormat(
    text="response",
    list_key="list",
    fields=(
        Field("api_id", as_bigint, ("id",)),
        Field("city_name", text_of, ("name",)),
        Field("country", text_of, ("sys", "country")),
        Field("lat", as_double, ("coord", "lat")),
        Field("lon", as_double, ("coord", "lon")),
        Field("ts", as_timestamp, ("dt",)),
        Field("weather", as_list),
        Field("temperature", as_double, ("main", "temp")),
        Field("pressure", as_double, ("main", "pressure")),
        Field("humidity", as_int, ("main", "humidity")),
        Field("temp_min", as_double, ("main", "temp_min")),
        Field("temp_max", as_double, ("main", "temp_max")),
        Field("sea_level", as_double, ("main", "sea_level")),
        Field("ground_level", as_double, ("main", "grnd_level")),
        Field("wind_deg", as_double, ("wind", "deg")),
        Field("wind_speed", as_double, ("wind", "speed")),
        Field("cloudiness_pct", as_int, ("clouds", "all")),
    ),
)

CONDITION_FIELDS = (
    Field("forecast_id", as_int, ("id",)),
    Field("icon_id", text_of, ("icon",)),
    Field("category", text_of, ("main",)),
    Field("description", text_of),
)

PERSON_COLUMNS = tuple(field.name for field in PERSON_FORMAT.fields)
POSTING_COLUMNS = tuple(field.name for field in POSTING_FORMAT.fields)

# City names are not unique, so the key includes the coordinates.
SITE_KEY = ("city_name", "lat", "lon")
MAIN_MEASURES = (
    "temperature",
    "pressure",
    "humidity",
    "temp_min",
    "temp_max",
    "sea_level",
    "ground_level",
)
WIND_AND_CLOUD_MEASURES = ("wind_deg", "wind_speed", "cloudiness_pct")
MEASURES = MAIN_MEASURES + WIND_AND_CLOUD_MEASURES


def people_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of the staff exports."""
    return repartition_small_input(read_table(spark, folder, "people_lines"))


def job_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw response pages from the job API."""
    return repartition_small_input(read_table(spark, folder, "job_responses"))


def weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw response envelopes from the weather API."""
    return repartition_small_input(read_table(spark, folder, "weather_responses"))


def read_feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw responses from the schemaless feeds."""
    return repartition_small_input(read_table(spark, folder, "api_documents"))


def feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed responses that are valid JSON, adding the parsed value as ``doc``."""
    return parse_documents(read_feed_responses(spark, folder), "response")


def read_valid_feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed responses that are valid JSON, for processing as raw text."""
    return filter_valid_json(read_feed_responses(spark, folder), "response")
