"""Helpers for building small inputs and comparing results."""

import hashlib
import math
import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string

from trialveil.session import create_small_df
from trialveil.sources import FolderStore, Overlay

RULE_SCHEMA = "table_name string, column_name string, transformations string"

# Disable auto-broadcast and partition coalescing so small inputs exercise the large-table path.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def create_df(spark: SparkSession, schema: str, *rows) -> DataFrame:
    """Create a DataFrame from the given rows. Single-column rows may be passed as scalars."""
    return create_small_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def override_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> Overlay:
    """Return a store backed by ``folder`` with the given tables overridden."""
    return Overlay(FolderStore(spark, folder), tables)


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task raises an error."""
    raise_error = F.raise_error(
        format_string("staged fault in row %d", "id")
    ).isNotNull()
    failing_df = (
        df.sparkSession.range(1, numPartitions=1).filter(raise_error).drop("id")
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect rows into a Counter of tuples, so comparisons ignore order but not duplicates."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    assert collect_row_counts(df) == Counter(expected)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the Spark jobs that ``action`` triggers."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - before


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read from files by the Spark jobs that ``action`` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(status_store.lastStageAttempt(stage).inputRecords() for stage in stages)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for file in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that columns, types and rows match DuckDB's result, allowing for float rounding."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in floats_last])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _approx_if_float(value):
    if isinstance(value, float) and not math.isinf(value):
        return pytest.approx(value, rel=1e-9, nan_ok=True)
    return value
