"""Streaming sources and sinks.

Each sink stores a checkpoint next to its table, so a job restarted on the same target resumes
where it stopped, with exactly-once semantics. With a trigger ``interval`` such as ``"1 minute"``
the query keeps running; without one it processes the available data and stops.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trialveil.operators.merge import KeyedTable, append, upsert
from trialveil.session import settings
from trialveil.sources import FolderStore
from trialveil.streaming.schemas import STREAM_SCHEMAS

# Cap the micro-batch size to limit the work lost to a failure while processing a backlog.
MAX_BATCH_BYTES = 256 * 1024**3


def read_landing_stream(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Stream Parquet files from ``<landing>/<table>`` using the table's declared schema."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(
        f"{landing}/{table}"
    )


def append_to_table(
    stream_df: DataFrame, store: FolderStore, name: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to a table. Readers only see files from committed micro-batches."""
    writer = stream_df.writeStream.format("parquet").option("path", store.path(name))
    return _start(writer, store, name, interval)


def merge_into_table(
    stream_df: DataFrame,
    store: FolderStore,
    table: KeyedTable,
    interval: str | None = None,
    bucket: Column | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into a table. Replaying a batch leaves the current rows unchanged.

    Uses :func:`upsert` if ``bucket`` is given, otherwise :func:`append`.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if bucket is None:
            append(store, table, batch_df)
        else:
            upsert(store, table, batch_df, bucket)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(merge_batch)
    return _start(writer, store, table.name, interval)


def overwrite_table(
    aggregated_df: DataFrame, store: FolderStore, name: str, interval: str | None = None
) -> StreamingQuery:
    """Overwrite a table with the full result after each micro-batch. Use for small aggregates."""

    def overwrite_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.write(name, batch_df)

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        overwrite_batch
    )
    return _start(writer, store, name, interval)


def state_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager:
    """Set the number of state store partitions for aggregations started in this context.

    The number is fixed for the lifetime of the checkpoint. Rows are aggregated map-side, so the
    state is only as large as the result. The session default is sized for full-table shuffles and
    would commit thousands of empty state stores per micro-batch.
    """
    return settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


def _start(
    writer: DataStreamWriter, store: FolderStore, name: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{store.location}/_progress/{name}"
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_dir).start()
    )
