"""Shuffle many small numpy records by packing them into a few Spark rows.

A *message* is a row holding all records of one ``kind`` sent from one ``origin`` to one ``target``,
serialised as the bytes of a structured array. Packing and unpacking are vectorised across messages,
so this never costs more than one row per record, and is far cheaper when messages hold many records.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from trialveil.llm.arrays import run_offsets
from trialveil.llm.texts import RaggedArray, ragged_from_strings

# ``lane`` sub-partitions a skewed target. ``figures`` holds numeric metadata that Spark needs to read.
MESSAGE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["target", "lane", "kind", "origin"], pa.int64())
    | {"records": pa.binary(), "figures": pa.list_(pa.int64())}
)
MESSAGE_SCHEMA = from_arrow_schema(MESSAGE_ARROW_SCHEMA)

# Messages are large rows, so limit the number of rows per Arrow batch and Parquet page.
LARGE_ROW_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# A handler takes a target and its messages, grouped by ascending kind, and returns the output rows.
MessageGroups = Iterator[tuple[int, Iterator[pa.RecordBatch]]]
MessageHandler = Callable[[int, MessageGroups], Iterable[pa.RecordBatch]]


def build_messages(
    records: RaggedArray,
    *,
    target: np.ndarray | int,
    kind: np.ndarray | int,
    origin: np.ndarray | int = 0,
    lane: np.ndarray | int = 0,
    figures: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build one message per sequence of records. ``figures`` has one row per message."""
    routing_columns = [
        np.full(len(records), value, np.int64) for value in (target, lane, kind, origin)
    ]
    figures = np.zeros((len(records), 0), np.int64) if figures is None else figures
    payload_columns = [
        records.to_column(packed=True),
        RaggedArray.of_matrix(figures).to_lists(),
    ]
    return pa.record_batch(
        [*routing_columns, *payload_columns], schema=MESSAGE_ARROW_SCHEMA
    )


def group_by_target(
    records: np.ndarray, targets: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the records grouped by target, preserving input order, and the sorted distinct targets."""
    order = stable_argsort(targets)
    group_offsets = run_offsets(targets[order])
    return (
        RaggedArray(records.take(order), group_offsets),
        targets[order[group_offsets[:-1]]],
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort, downcasting first because numpy sorts narrow integers in linear time."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def unpack_messages(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> tuple[RaggedArray, np.ndarray]:
    """Return the records and origin of each message."""
    batches = list(batches) or [pa.RecordBatch.from_pylist([], MESSAGE_ARROW_SCHEMA)]
    batch = pa.concat_batches(batches) if len(batches) > 1 else batches[0]
    return ragged_from_strings(batch["records"]).view(dtype), batch["origin"].to_numpy()


def shuffle_messages(
    messages: DataFrame,
    n_partitions: int,
    handler: MessageHandler,
    schema: object = MESSAGE_SCHEMA,
) -> DataFrame:
    """Stream the messages of each target and lane through ``handler``, sorted by kind and origin."""

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            routing_keys = np.rec.fromarrays(
                [batch[name].to_numpy() for name in MESSAGE_ARROW_SCHEMA.names[:3]]
            )
            for start, stop in itertools.pairwise(run_offsets(routing_keys).tolist()):
                yield routing_keys[start].tolist(), batch[start:stop]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (target, _), target_runs in itertools.groupby(
            split_by_key(batches), lambda run: run[0][:2]
        ):
            runs_by_kind = itertools.groupby(target_runs, lambda run: run[0][2])
            yield from handler(
                target,
                ((kind, (run[1] for run in runs)) for kind, runs in runs_by_kind),
            )

    # Targets are mostly consecutive integers, so modulo partitioning balances them better than hashing.
    partition_key = col("target") + shiftright("target", 32) + col("lane")
    partitioned = messages.repartitionById(
        n_partitions, pmod(partition_key, lit(n_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions(MESSAGE_ARROW_SCHEMA.names[:4]).mapInArrow(
        process_partition, schema
    )


def compress_arrays(arrays: Sequence[np.ndarray]) -> RaggedArray:
    """Compress arrays of 64-bit integers into a single message payload.

    Each array is split into byte planes, and high-order planes that are all zero are omitted.
    """
    widths = [
        (int(array.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        for array in arrays
    ]
    header = np.array([len(arrays), *map(len, arrays), *widths], np.int64)
    planes = [
        a.view("u1").reshape(-1, 8).T[:width].tobytes()
        for a, width in zip(arrays, widths)
    ]
    return RaggedArray.of_one(
        np.frombuffer(zstandard.compress(b"".join([header, *planes]), 1), "u1")
    )


def decompress_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the decompressed arrays of each message."""
    for payload in (payload for batch in batches for payload in batch["records"]):
        stream = io.BytesIO(zstandard.decompress(payload.as_buffer()))
        (n_arrays,) = np.frombuffer(stream.read(8), np.int64)
        lengths, widths = np.frombuffer(stream.read(16 * n_arrays), np.int64).reshape(
            2, n_arrays
        )
        arrays = [np.zeros((length, 8), np.uint8) for length in lengths]
        for array, width in zip(arrays, widths):
            for plane in range(width):
                array[:, plane] = np.frombuffer(stream.read(len(array)), np.uint8)
        yield [array.view(np.int64).ravel() for array in arrays]
