"""Binary file I/O for Spark tasks using a shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark.sql import DataFrame, SparkSession

from trialveil.errors import WriteError
from trialveil.filesystem import FileSystem


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its full URL. It must be empty, so that nothing is overwritten."""
    filesystem = FileSystem(spark, folder)
    if filesystem.children():
        raise WriteError(f"{filesystem.root} is not empty")
    filesystem.make_folder()
    return filesystem.root


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` of each file matching a glob, partitioned by size, without opening it."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(folder).select("path")


@contextmanager
def published(url: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, which is renamed to ``url`` on success.

    A retried task writes to the same final paths, and temporary files left by failed tasks are
    ignored by :func:`list_files`.
    """
    filesystem, path = _resolve_url(url)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(url: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_url(url)
    return filesystem.open_input_file(path)


def _resolve_url(url: str) -> tuple[ArrowFileSystem, str]:
    """Resolve a Hadoop URL to an Arrow filesystem and path.

    Hadoop URLs need converting because they are not percent-encoded and use ``s3a`` for S3.
    """
    scheme, colon, rest = url.partition(":")
    if not colon or "/" in scheme:
        scheme, rest = "file", url
    return ArrowFileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
