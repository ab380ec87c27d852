"""Table store backed by plain Parquet directories that any reader can open by path.

Spark's overwrite mode deletes a table before the new data is committed. This store writes to a
staging directory instead, and swaps it in only once the write is complete::

    <root>/<name>/part-*.parquet            a table, with its schema in _schema-<version>.json
    <root>/<name>/part=<label>/*.parquet    a partitioned table, overwritten per partition
    <root>/<name>.parquet                   an externally written table
    <root>/_staging, <root>/_superseded     in-progress writes and replaced data

Only whole directories are moved, so data files never need to be listed. Superseded or failed output
is deleted if the current run wrote it. Output from other runs is retained and reported by
``leftovers``. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trialveil.errors import (
    ConfigurationError,
    ReadError,
    TargetIsSourceError,
    WriteError,
)
from trialveil.filesystem import FileSystem
from trialveil.sources.store import Transform, TableStore, checksum, reported_as

log = logging.getLogger(__name__)

PARQUET_SUFFIX = ".parquet"
PART = "part"
STAGING, SUPERSEDED = "_staging", "_superseded"

# Holds a backup of the old directory during a swap, until its replacement is in place.
SWAP_MARKER = "_swapping"

# Empty marker file that identifies directories written by the current run.
OWN_MARK = f"_run-{uuid.uuid4().hex}"

STREAM_METADATA_DIR = "_spark_metadata"

# Default codec if the session sets none. It halves hex pseudonyms, which Snappy cannot compress.
CODEC = "zstd"


class FolderStore(TableStore):
    """Parquet tables under ``root``, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self._files = FileSystem(spark, str(root))
        super().__init__(spark, self._files.root)

    def names(self) -> list[str]:
        entries = {
            entry.removesuffix(PARQUET_SUFFIX) for entry in self._files.children()
        }
        return sorted(
            name for name in entries if _is_valid_table_name(name) and self.exists(name)
        )

    def exists(self, name: str) -> bool:
        fallback_paths = (f"{name}/{STREAM_METADATA_DIR}", name + PARQUET_SUFFIX)
        return self._schema_file(name) is not None or any(
            map(self._files.exists, fallback_paths)
        )

    def path(self, name: str) -> str:
        """Return the URL of the table directory, which other tools can read directly."""
        return self._files.url(_validate_table_name(name))

    def read(self, name: str) -> DataFrame:
        with reported_as(ReadError, f"cannot read table {name!r} in {self.location}"):
            schema = self._schema(name)
            if schema is None:
                return self.spark.read.parquet(self._found_at(name))
            return self._load(schema, [self.path(name)])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        table_prefix = f"{self._found_at(name)}/"
        if any(f"{path}/".startswith(table_prefix) for path in _input_paths(df)):
            raise TargetIsSourceError(
                f"table {name!r} in {self.location} is its own source"
            )
        return self._replace(name, df)

    def rewrite(self, name: str, change: Transform) -> DataFrame:
        """Transform the table, preserving partitions. Rejects external tables and file sinks."""
        schema = self._schema(name)
        if schema is None:
            raise ConfigurationError(
                f"table {name!r} in {self.location} belongs to another writer"
            )
        if not self.parts(name):
            return self._replace(name, change(self.read(name)))
        partitioned_df = self._load(schema.add(PART, "string"), [self.path(name)])
        self.rewrite_parts(name, change(partitioned_df), col(PART))
        return self.read(name)

    def fingerprint(self, name: str) -> str:
        """Return a checksum of file paths, sizes and modification times, without opening files."""
        with reported_as(ReadError, f"cannot read table {name!r} in {self.location}"):
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            return checksum(reader.load(self._found_at(name)).drop("content"))

    def parts(self, name: str) -> list[str]:
        """Return the table's partition values, or an empty list if the table does not exist."""
        self._recover(name)
        entries = self._files.children(name, pattern=f"{PART}=*")
        return [entry.removeprefix(f"{PART}=") for entry in entries]

    def read_parts(self, name: str, labels: Collection[str]) -> DataFrame:
        """Read the partitions in ``labels`` that exist, without listing files in any others."""
        existing_values = sorted(set(labels).intersection(self.parts(name)))
        partition_urls = [
            f"{self.path(name)}/{PART}={label}" for label in existing_values
        ]
        return self._load(self._schema(name), partition_urls)

    def replace_parts(
        self, name: str, df: DataFrame, label: Column, emptied: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, partitioning by a low-cardinality ``label``.

        Partitions in ``emptied`` are dropped if ``df`` has no rows for them. Each partition is
        replaced atomically. ``df`` may add columns, which read as null in untouched partitions.
        """
        with self._staging(name) as staging_dir:
            df.withColumn(PART, label).write.partitionBy(PART).parquet(
                self._files.url(staging_dir)
            )
            self._set_schema(name, df.drop(PART).schema, staging_dir)
            staged_partitions = self._files.children(staging_dir, pattern=f"{PART}=*")
            for partition in staged_partitions:
                self._put_in_place(f"{staging_dir}/{partition}", f"{name}/{partition}")
            for partition in {f"{PART}={label}" for label in emptied}.difference(
                staged_partitions
            ):
                self._retire(f"{name}/{partition}")

    def rewrite_parts(self, name: str, df: DataFrame, label: Column) -> None:
        """Overwrite all partitions in a single swap, as required when a column's type changes."""
        with self._staging(name) as staging_dir:
            FolderStore(self.spark, self._files.url(staging_dir)).replace_parts(
                name, df, label
            )
            self._put_in_place(f"{staging_dir}/{name}", name)

    def leftovers(self) -> list[str]:
        """Return the URLs of other runs' superseded data and of in-progress or orphaned writes."""
        return [
            self._files.url(f"{hidden_dir}/{entry}")
            for hidden_dir in (STAGING, SUPERSEDED)
            for entry in self._files.children(hidden_dir)
        ]

    def _replace(self, name: str, df: DataFrame) -> DataFrame:
        with self._staging(name) as staging_dir:
            self._save(df, staging_dir)
            self._files.create_text(
                f"{staging_dir}/{_schema_file_name(1)}", df.schema.json()
            )
            self._put_in_place(staging_dir, name)
        return self._load(df.schema, [self.path(name)])

    def _found_at(self, name: str) -> str:
        return self.path(name) + ("" if self._files.exists(name) else PARQUET_SUFFIX)

    def _schema_file(self, name: str) -> str | None:
        self._recover(name)
        return max(self._files.children(name, pattern="_schema-*.json"), default=None)

    def _schema(self, name: str) -> StructType | None:
        file = self._schema_file(name)
        return file and StructType.fromJson(
            json.loads(self._files.read_text(f"{name}/{file}"))
        )

    def _set_schema(self, name: str, schema: StructType, staging_dir: str) -> None:
        if not self._files.exists(name):
            self._files.create_text(f"{name}/{OWN_MARK}", "")
        stored_schema = self._schema(name)
        if stored_schema is None or stored_schema.toNullable() != schema.toNullable():
            file = _schema_file_name(
                1 + len(self._files.children(name, pattern="_schema-*.json"))
            )
            self._files.create_text(f"{staging_dir}/{file}", schema.json())
            self._files.move(f"{staging_dir}/{file}", f"{name}/{file}")

    @contextmanager
    def _staging(self, name: str) -> Iterator[str]:
        """Yield a unique staging path and delete anything left in it on exit."""
        staging_dir = f"{STAGING}/{_validate_table_name(name)}-{uuid.uuid4().hex}"
        with reported_as(WriteError, f"cannot write table {name!r} in {self.location}"):
            self._recover(name)
            try:
                yield staging_dir
            finally:
                self._files.delete(staging_dir)

    def _put_in_place(self, staging_dir: str, target_dir: str) -> None:
        if not self._files.exists(f"{staging_dir}/{OWN_MARK}"):
            self._files.create_text(f"{staging_dir}/{OWN_MARK}", "")
        backup_dir = f"{SWAP_MARKER}/{target_dir.replace('/', '+')}"
        if self._files.exists(target_dir):
            self._retire(backup_dir)
            self._files.move(target_dir, backup_dir)
        self._files.move(staging_dir, target_dir)
        self._retire(backup_dir)

    def _recover(self, name: str) -> None:
        """Restore the table or its partitions from backup if a writer crashed mid-swap."""
        backup_glob = f"{{{_validate_table_name(name)},{name}+{PART}=*}}"
        for entry in self._files.children(SWAP_MARKER, backup_glob):
            target_dir = name + entry.removeprefix(name).replace("+", "/", 1)
            if not self._files.exists(target_dir):
                self._files.move(f"{SWAP_MARKER}/{entry}", target_dir)

    def _retire(self, folder: str) -> None:
        """Move a directory to ``_superseded``, then delete it if the current run wrote it.

        Moving it first ensures that readers never see a partially deleted directory.
        """
        if not self._files.exists(folder):
            return
        old_dir = f"{SUPERSEDED}/{folder.rpartition('/')[2]}-{uuid.uuid4().hex}"
        self._files.move(folder, old_dir)
        if self._files.exists(f"{old_dir}/{OWN_MARK}"):
            self._files.delete(old_dir)
        else:
            log.warning(
                "another run's superseded copy remains in %s", self._files.url(old_dir)
            )

    def _save(self, df: DataFrame, folder: str) -> None:
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", CODEC)
        df.write.parquet(self._files.url(folder), compression=codec)

    def _load(self, schema: StructType, urls: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*urls)
        return df if PART in schema.names else df.drop(PART)


def _schema_file_name(version: int) -> str:
    return f"_schema-{version:06d}.json"


def _input_paths(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of the file sources in the analyzed plan of ``df``."""
    to_list = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for leaf in to_list(df._jdf.queryExecution().analyzed().collectLeaves()):
        if leaf.nodeName() == "LogicalRelation":
            relation = leaf.relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                yield from (
                    path.toString() for path in to_list(relation.location().rootPaths())
                )


def _is_valid_table_name(name: str) -> bool:
    """Guard against path traversal and glob patterns, since names may come from a catalog."""
    return (
        bool(name) and name[0] not in "._" and not set(name).intersection("/\\:*?[]{},")
    )


def _validate_table_name(name: str) -> str:
    if not _is_valid_table_name(name):
        raise ConfigurationError(f"{name!r} cannot be the name of a table in a folder")
    return name
