"""Helpers for checkpointing, broadcasting, row hashing and iterating over sorted partitions."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from trialveil.llm.arrays import run_offsets
from trialveil.session import checkpoint_to_parquet, settings

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

DIGEST_COLUMNS = ["digest_high", "digest_low"]


def staged(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that it survives executor loss.

    Its upstream shuffle files are not needed for recomputation, so Spark deletes them immediately.
    """
    with settings(frame.sparkSession, SHUFFLE_CLEANUP_CONF):
        return checkpoint_to_parquet(frame)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Serializes a value with cloudpickle, as Spark broadcasts pickle classes by reference only."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def digest(*columns: Column) -> list[Column]:
    """Return a 128-bit hash of ``columns`` as the two ``DIGEST_COLUMNS``.

    Two integers can be grouped and joined without sorting, and a single 64-bit hash would collide
    across billions of rows. The hash includes a null indicator for each column.
    """
    hash_inputs = [expr for column in columns for expr in (column.isNull(), column)]
    return [xxhash64(lit(name), *hash_inputs).alias(name) for name in DIGEST_COLUMNS]


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``, given a partition sorted by it.

    Each group is buffered in memory, so the caller must bound the group size.
    """
    chunks: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key].to_numpy()
        offsets = run_offsets(keys).tolist()
        for start, stop in zip(offsets, offsets[1:]):
            if chunks and keys[start] != current_key:
                yield pa.concat_batches(chunks)
                chunks = []
            current_key = keys[start]
            chunks.append(batch[start:stop])
    if chunks:
        yield pa.concat_batches(chunks)
