"""Ingest raw JSON from web APIs with capture time and user, and load it through to the analysis views.

The jobs replay the API calls recorded in the input tables unless they are given an ``api`` such as
``HttpApi``. A URL template has one ``%s`` placeholder per request parameter.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from nestmill.functions.access import array_length
from nestmill.functions.parsing import parse
from nestmill.operators.changes import field_with_default
from nestmill.operators.staging import repartition_small_input
from nestmill.plans.jobs import load_jobs
from nestmill.plans.weather import load_weather
from nestmill.sources.api import (
    REQUEST_BATCH_SIZE,
    Api,
    RecordedApi,
    fetch,
    with_page_offsets,
)
from nestmill.sources.capture import CaptureMetadata
from nestmill.sources.formats import CAPTURE_COLUMNS
from nestmill.sources.inputs import read_table
from nestmill.sources.loads import append_new_rows, split_into_id_batches
from nestmill.sources.warehouse import Warehouse

JOB_SEARCH_URL = (
    "https://jobs.example/search.json?lat_lon=%s,%s&query=%s&size=%s&from=%s"
)
WEATHER_URL = "https://weather.example/find?lat=%s&lon=%s&cnt=%s"
DEFAULT_CITY_COUNT = 1000

# Replays use fixed capture metadata so that reruns produce the same rows.
REPLAY_CAPTURE = CaptureMetadata(datetime(2024, 3, 11, tzinfo=UTC), "loader")

LANDING_SCHEMA = StructType(
    [
        field_with_default("api", StringType(), "jobs"),
        StructField("response_id", LongType()),
        StructField("search_id", LongType()),
        StructField("point_id", LongType()),
        field_with_default("page_offset", IntegerType(), 0),
        StructField("response", StringType()),
        StructField("captured_at", TimestampType(), nullable=False),
        StructField("captured_by", StringType(), nullable=False),
        StructField("capture_date", DateType()),
    ]
)


def build_job_page_requests(
    searches: DataFrame, url_template: str = JOB_SEARCH_URL
) -> DataFrame:
    """Build one request per page of each search, skipping searches with NULL values.

    The template takes lat, lon, search text, page size and offset.
    """
    pages = with_page_offsets(searches.dropna(), "page_size", "wanted")
    url = F.format_string(
        url_template,
        "lat",
        "lon",
        F.url_encode("search_text"),
        "page_size",
        "page_offset",
    )
    return pages.select(url.alias("request_url"), "page_offset")


def build_weather_requests(
    points: DataFrame, url_template: str = WEATHER_URL
) -> DataFrame:
    """Build one nearby-cities request per point with coordinates. The template takes lat, lon and city count."""
    valid_points = points.dropna(subset=["lat", "lon"]).fillna(
        DEFAULT_CITY_COUNT, "cnt"
    )
    return valid_points.select(
        F.format_string(url_template, "lat", "lon", "cnt").alias("request_url")
    )


def jobs_fetch_pages(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    api: Api | None = None,
    url_template: str = JOB_SEARCH_URL,
    capture: CaptureMetadata | None = None,
    wave_size: int = REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Fetch the result pages for ``job_searches`` into ``job_pages`` and return each request's outcome."""
    requests = build_job_page_requests(
        read_table(spark, folder, "job_searches"), url_template
    )
    client, metadata = _resolve_api_and_capture(
        spark, folder, "job_responses", api, capture
    )
    results = fetch(
        requests,
        client,
        warehouse or Warehouse.scratch(spark, "landing"),
        "job_pages",
        metadata,
        wave_size,
    )
    return results.select(
        "request_url", "page_offset", "outcome", "response", *CAPTURE_COLUMNS
    )


def weather_fetch_points(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    api: Api | None = None,
    url_template: str = WEATHER_URL,
    capture: CaptureMetadata | None = None,
    wave_size: int = REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Fetch the responses for ``weather_points`` into ``weather_envelopes`` and return each request's outcome."""
    warehouse = warehouse or Warehouse.scratch(spark, "landing")
    requests = build_weather_requests(
        read_table(spark, folder, "weather_points"), url_template
    )
    client, metadata = _resolve_api_and_capture(
        spark, folder, "weather_responses", api, capture
    )
    results = fetch(
        requests, client, warehouse, "weather_envelopes", metadata, wave_size
    )
    city_count = array_length(parse(F.col("response"), ".list")).alias("list_length")
    return results.select(
        "request_url", "outcome", "response", city_count, *CAPTURE_COLUMNS
    )


def jobs_fetch_to_analysis(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    api: Api | None = None,
    url_template: str = JOB_SEARCH_URL,
    capture: CaptureMetadata | None = None,
    wave_size: int = REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Fetch missing pages, load the full landing table, and return the jobs analysis view with lineage columns."""
    warehouse = warehouse or Warehouse.scratch(spark, "jobs")
    jobs_fetch_pages(spark, folder, warehouse, api, url_template, capture, wave_size)
    return _load_from_landing(warehouse, "job_pages", load_jobs, "jobs_analysis_traced")


def weather_fetch_to_analysis(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    api: Api | None = None,
    url_template: str = WEATHER_URL,
    capture: CaptureMetadata | None = None,
    wave_size: int = REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Fetch missing responses, load the full landing table, and return ``weather_analysis_folded`` with lineage."""
    warehouse = warehouse or Warehouse.scratch(spark, "weather")
    weather_fetch_points(
        spark, folder, warehouse, api, url_template, capture, wave_size
    )
    return _load_from_landing(
        warehouse, "weather_envelopes", load_weather, "weather_analysis_folded"
    ).drop("icon_id")


def landing_append_by_day(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new responses from both APIs to ``responses``, which is partitioned by capture date."""
    warehouse = warehouse or Warehouse.scratch(spark, "landing")
    landing = warehouse.table("responses", partition_by="capture_date")
    landing.create(LANDING_SCHEMA)
    common_columns = (
        "response_id",
        "response",
        *CAPTURE_COLUMNS,
        F.to_date("captured_at").alias("capture_date"),
    )
    columns_by_source = {
        "job_responses": ("search_id", "page_offset"),
        "weather_responses": (F.lit("weather").alias("api"), "point_id"),
    }
    for source, columns in columns_by_source.items():
        responses = read_table(spark, folder, source).select(*columns, *common_columns)
        for batch in split_into_id_batches(responses, "response_id", source):
            append_new_rows(landing, responses, "response_id", batch)
    return landing.read()


def _resolve_api_and_capture(
    spark: SparkSession,
    folder: str,
    replay_table: str,
    api: Api | None,
    capture: CaptureMetadata | None,
) -> tuple[Api, CaptureMetadata]:
    if api is None:
        return (
            RecordedApi(read_table(spark, folder, replay_table)),
            capture or REPLAY_CAPTURE,
        )
    return api, capture or CaptureMetadata()


def _load_from_landing(
    warehouse: Warehouse, table: str, load_fn: Callable[..., None], view: str
) -> DataFrame:
    """Load a landing table and return ``view`` with lineage columns.

    The run is named after the highest ``response_id``, so a completed load is not repeated.
    """
    responses = warehouse.read(table)
    load_fn(
        repartition_small_input(responses),
        warehouse,
        run=f"through {responses.agg(F.max('response_id')).first()[0]}",
    )
    result = warehouse.catalog.read(view).join(
        responses.select("response_id", "request_url"), "response_id"
    )
    return result.select(
        *dict.fromkeys(["response_id", "request_url", "pos", *result.columns])
    )
