"""Write a stream to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nestmill.operators.staging import scratch_scope, repartition_small_input
from nestmill.session import configure
from nestmill.sources.inputs import stream_table
from nestmill.sources.warehouse import Batch, Warehouse

# A handler writes one micro-batch to its tables, passing the Batch to every commit so writes are idempotent.
BatchHandler = Callable[[DataFrame, Warehouse, Batch], object]


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    stream_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, triggered at an interval such as '1 minute' or with ``availableNow``.

    The checkpoint is stored in the warehouse. On restart, Spark replays the unfinished
    micro-batch with the same batch ID, and tables that already committed it skip it.

    The query is stateless because all state is stored in the tables. No watermark is needed to bound
    state, so late-arriving rows are never dropped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches run in a cloned session, where Spark may have disabled adaptive query execution.
        configure(batch_df.sparkSession)
        with scratch_scope(warehouse.spark):
            handler(batch_df, warehouse, Batch(stream_name, batch_id))

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.folder}/_streams/{stream_name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def process_available(
    stream_df: DataFrame, handler: BatchHandler, warehouse: Warehouse, stream_name: str
) -> None:
    """Process all available data. The handler's tables are created even if there is no input."""
    start(stream_df, handler, warehouse, stream_name).awaitTermination()
    if not warehouse.files.last_name(
        f"{warehouse.folder}/_streams/{stream_name}/commits/[0-9]*"
    ):
        handler(
            warehouse.spark.createDataFrame([], stream_df.schema),
            warehouse,
            Batch(stream_name, -1),
        )


def process_input_table(
    spark: SparkSession,
    folder: str,
    table: str,
    handler: BatchHandler,
    stream_name: str,
    warehouse: Warehouse | None,
) -> Warehouse:
    """Process the new files of an input table and return the target warehouse."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream")

    def repartition_and_process(
        batch_df: DataFrame, target: Warehouse, batch: Batch
    ) -> None:
        handler(repartition_small_input(batch_df), target, batch)

    process_available(
        stream_table(spark, folder, table),
        repartition_and_process,
        warehouse,
        stream_name,
    )
    return warehouse
