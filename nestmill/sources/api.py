"""Ingest web API responses into landing tables."""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nestmill.functions.parsing import is_valid
from nestmill.operators.joins import get_latest_records, repeat_rows
from nestmill.operators.ordering import assign_surrogate_keys
from nestmill.operators.staging import (
    materialize,
    scratch_scope,
    repartition_small_input,
)
from nestmill.sources.capture import CaptureMetadata
from nestmill.sources.warehouse import Batch, Warehouse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An Api takes rows with a unique request_url and adds a response column, which is NULL for failed requests.
Api = Callable[[DataFrame], DataFrame]

REQUEST_BATCH_SIZE = 5000


@dataclass(frozen=True)
class HttpApi:
    """Sends HTTP requests from the executors, with at most ``connections`` requests in flight."""

    connections: int = 16
    timeout_seconds: float = 30
    attempts: int = 3
    first_pause_seconds: float = 1

    def __call__(self, requests: DataFrame) -> DataFrame:
        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, url in enumerate(batch["request_url"].to_pylist()):
                    body = pa.array([self.get(url)], pa.string())
                    yield batch.slice(index, 1).append_column("response", body)

        output_schema = StructType(
            [*requests.schema, StructField("response", StringType())]
        )
        return requests.repartition(self.connections, "request_url").mapInArrow(
            fetch_partition, output_schema
        )

    def get(self, url: str) -> str | None:
        """Return the UTF-8 response body, or None on failure. Only transient errors are retried."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                with urllib.request.urlopen(
                    url, timeout=self.timeout_seconds
                ) as response:
                    return response.read().decode()
            except urllib.error.HTTPError as error:
                if error.code < 500 and error.code != http.HTTPStatus.TOO_MANY_REQUESTS:
                    return None
            except ValueError:
                return None
            except (OSError, http.client.HTTPException):
                continue
        return None


@dataclass(frozen=True)
class RecordedApi:
    """Replays a request log, returning the response with the highest response_id for each URL."""

    calls: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        calls = self.calls.select("request_url", "response_id", "response")
        latest_responses = get_latest_records(
            calls, ["request_url"], ["response_id"]
        ).drop("response_id")
        return requests.join(latest_responses, "request_url", "left")

    def split(
        self, requests: DataFrame, batch_col: Column
    ) -> Callable[[int], RecordedApi]:
        """Partition the log by request batch in one scan, and return a factory that replays a single batch's entries."""
        latest_responses = get_latest_records(
            self.calls.select("request_url", "response_id", "response"),
            ["request_url"],
            ["response_id"],
        )
        matched = latest_responses.join(
            requests.select("request_url", batch_col.alias("wave")), "request_url"
        )
        partitioned = materialize(
            matched.hint("rebalance", "wave"), partition_by="wave"
        )
        return lambda batch_index: replace(
            self, calls=partitioned.filter(F.col("wave") == batch_index)
        )


def with_page_offsets(
    df: DataFrame, page_size_col: str, total_count_col: str
) -> DataFrame:
    """Return one row per page, with ``page_offset`` stepping by the page size from 0 to the total count (exclusive)."""
    page_size = F.col(page_size_col)
    pages = repeat_rows(
        df.filter(page_size > 0),
        F.ceil(F.try_divide(total_count_col, page_size)),
        "_page",
    )
    return pages.withColumn(
        "page_offset", (F.col("_page") * page_size).cast("int")
    ).drop("_page")


def fetch(
    requests: DataFrame,
    api: Api,
    warehouse: Warehouse,
    table_name: str,
    capture: CaptureMetadata = CaptureMetadata(),
    wave_size: int = REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Send every distinct request that has not landed yet, and return the outcomes of all requests.

    Valid responses are appended to ``table_name`` with a stable ``response_id`` that increases in landing
    order. Requests that are 'failed' or 'invalid' stay in ``<table_name>_failures`` until a later run
    retries them. Requests are sent in batches of ``wave_size`` that are committed one at a time, so an
    interruption loses at most one batch, and a failed task only its part of that batch. Batches are
    append-only. Failures superseded by newer attempts are removed once, at the end of a run.
    """
    landed = warehouse.table(table_name)
    failures = warehouse.table(f"{table_name}_failures")
    outcome = (
        F.when(F.isnull("response"), "failed")
        .when(is_valid(F.col("response")), "landed")
        .otherwise("invalid")
    )
    is_landed = F.col("outcome") == "landed"
    pending = requests.distinct()
    high_watermark = landed.progress("calls") or 0
    if is_rerun := landed.has(Batch("calls", high_watermark)):
        pending = pending.join(landed.read(), "request_url", "anti")
        # The failures table is missing if the previous run stopped between the two commits of the very first batch.
        failures.create(landed.schema)

    with scratch_scope(warehouse.spark):
        without_ids = materialize(pending).withColumn(
            "response_id", F.lit(None).cast("bigint")
        )
        with_ids = assign_surrogate_keys(
            without_ids, "response_id", ["request_url"], above=high_watermark
        )
        with_batch_index = with_ids.withColumn(
            "_wave", F.floor((F.col("response_id") - high_watermark - 1) / wave_size)
        )
        batched_requests = materialize(
            with_batch_index.hint("rebalance", "_wave"), partition_by="_wave"
        )
        last_id = high_watermark + batched_requests.count()
        # A first run with no requests still processes one empty batch to create the tables.
        batch_offsets = range(
            high_watermark, last_id if landed.exists() else max(last_id, 1), wave_size
        )
        replay_factory = None
        if isinstance(api, RecordedApi) and len(batch_offsets) > 1:
            replay_factory = api.split(batched_requests, F.col("_wave"))
        for batch_index, offset in enumerate(batch_offsets):
            batch_api = replay_factory(batch_index) if replay_factory else api
            batch = Batch("calls", min(offset + wave_size, last_id))
            batch_df = repartition_small_input(
                batched_requests.filter(F.col("_wave") == batch_index).drop("_wave"),
                "request_url",
            )
            with scratch_scope(warehouse.spark):
                # Materialize the responses so that writing two tables does not call the API twice.
                responses = materialize(
                    capture.stamp(batch_api(batch_df).withColumn("outcome", outcome))
                )
                landed.append(responses.filter(is_landed), batch)
                failures.append(responses.filter(~is_landed), batch)
    if is_rerun:
        unresolved_failures = get_latest_records(
            failures.read().join(landed.read(), "request_url", "anti"),
            ["request_url"],
            ["response_id"],
        )
        failures.replace(
            unresolved_failures.select(*failures.schema.names),
            Batch("retries", last_id),
        )
    return landed.read().unionByName(failures.read())
