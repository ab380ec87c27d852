"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tests import odd_trial
from trialveil.sources import FolderStore, Overlay

# Tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
JAVA_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("trialveil tests")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", " ".join(JAVA_OPTIONS))
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.sql.codegen.cache.maxEntries", 5000)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_sample():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, small_sample):
    """Write the sample catalog and rules, plus rows with nulls, duplicates and malformed values."""
    return odd_trial.write_tables(
        tmp_path_factory.mktemp("odd"), like=small_sample, n_rows=600
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, small_sample):
    """Write the sample catalog and rules with empty subject tables."""
    return odd_trial.write_tables(
        tmp_path_factory.mktemp("empty"), like=small_sample, n_rows=0
    )


@pytest.fixture(params=["sample", "odd_tables", "empty_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def trial_of(spark, empty_tables):
    """Return a factory that builds a source from tables given as ``[column_names, *rows]``.

    Unspecified columns are null, except numeric keys, which default to the row index. Unspecified
    subject tables are empty.
    """

    def build_table(name, columns, *rows):
        arrow_schema = pq.read_schema(f"{empty_tables}/{name}.parquet")
        records = [
            dict.fromkeys(["dm_id", "ae_id", "result_id", "revision"], row_index)
            | dict(
                zip(
                    columns.split(", "),
                    row if isinstance(row, tuple) else [row],
                    strict=True,
                )
            )
            for row_index, row in enumerate(rows)
        ]
        spark_schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
        return spark.createDataFrame(
            pa.Table.from_pylist(records, arrow_schema), spark_schema
        )

    def build_source(**tables):
        overrides = {name: build_table(name, *spec) for name, spec in tables.items()}
        return Overlay(FolderStore(spark, empty_tables), overrides)

    return build_source


@pytest.fixture
def target(spark, tmp_path):
    """Return an empty output store."""
    return FolderStore(spark, str(tmp_path / "target"))
