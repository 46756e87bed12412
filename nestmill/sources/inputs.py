"""Read the raw input tables, stored in one folder as Parquet files or folders named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.session import configure

_CAPTURE_SCHEMA = "response string, captured_at timestamp, captured_by string"

SCHEMAS = {
    "people_lines": "line_id bigint, file_name string, text_json string",
    "job_searches": (
        "search_id bigint, lat decimal(9,6), lon decimal(9,6), search_text string, "
        "page_size int, wanted int"
    ),
    "job_responses": (
        f"response_id bigint, search_id bigint, page_offset int, request_url string, {_CAPTURE_SCHEMA}"
    ),
    "weather_points": "point_id bigint, lat decimal(5,2), lon decimal(5,2), cnt int",
    "weather_responses": f"response_id bigint, point_id bigint, request_url string, {_CAPTURE_SCHEMA}",
    "api_documents": f"doc_id bigint, feed string, {_CAPTURE_SCHEMA}",
    "upload_files": "file_id bigint, file_name string, file_bytes binary, uploaded_at timestamp",
    "saved_filters": "filter_id bigint, test_kind string, operand string",
}

# By default, a file stream ignores files over a week older than the newest one, which can skip restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return configure(spark).read.schema(SCHEMAS[table]).parquet(_path(folder, table))


def stream_table(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, splitting any backlog into size-limited micro-batches."""
    reader = configure(spark).readStream.schema(SCHEMAS[table])
    reader = reader.options(
        maxBytesPerTrigger=bytes_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(_path(folder, "{" + table + "}"))


def _path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"
