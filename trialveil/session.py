"""Spark session utilities for shared scratch storage, concurrent jobs and small DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialveil.errors import ConfigurationError
from trialveil.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MAX_METADATA_ROWS = 5_000_000

Item = TypeVar("Item")
Result = TypeVar("Result")

# Scratch directories created by this run and not yet deleted, and the DataFrame each one backs.
_scratch_dirs: set[str] = set()
_scratch_dir_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. Only local sessions fall
    back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trialveil-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/trialveil-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back with accurate size statistics.

    Spark can then broadcast a small aggregate of a large table without first shuffling the other
    side of the join. Iterative joins also need this: :func:`checkpoint` inherits its plan's size
    estimate, which every join multiplies until it has so many digits that query planning stalls.
    """
    spark = df.sparkSession
    scratch_dir = new_run_dir(spark)
    _scratch_dirs.add(scratch_dir)
    df.write.parquet(scratch_dir)
    checkpointed_df = spark.read.schema(df.schema).parquet(scratch_dir)
    _scratch_dir_by_df[checkpointed_df] = scratch_dir
    return checkpointed_df


def discard(table: DataFrame) -> None:
    """Delete the files of a :func:`checkpoint_to_parquet` result that will not be read again."""
    _delete_scratch(table.sparkSession, _scratch_dir_by_df.pop(table))


@contextmanager
def expiring_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block, as they may hold raw identifiers.

    A job's result can depend on them, so write or show it inside the block.
    """
    existing_dirs = set(_scratch_dirs)
    try:
        yield
    finally:
        for scratch_dir in _scratch_dirs - existing_dirs:
            _delete_scratch(spark, scratch_dir)


def _delete_scratch(spark: SparkSession, scratch_dir: str) -> None:
    FileSystem(spark, scratch_dir).delete()
    _scratch_dirs.discard(scratch_dir)


def is_small(df: DataFrame) -> bool:
    """Return whether the file-based size estimate of ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently.

    Results are returned in input order. Each call inherits its own copy of the caller's job group
    and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def collect_metadata(df: DataFrame) -> list[Row]:
    """Collect metadata, such as rules, to the driver. Raises if it exceeds ``MAX_METADATA_ROWS``."""
    rows = df.take(MAX_METADATA_ROWS + 1)
    if len(rows) > MAX_METADATA_ROWS:
        raise ConfigurationError(
            f"over {MAX_METADATA_ROWS} rows of metadata in {df.columns}"
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
