"""Storage interface that jobs use to read and write tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from trialveil.errors import ReadError, TrialveilError
from trialveil.session import map_concurrently

Transform = Callable[[DataFrame], DataFrame]


@contextmanager
def reported_as(error: type[TrialveilError], message: str) -> Iterator[None]:
    """Re-raise Spark and storage exceptions as ``error``, chaining the original cause."""
    try:
        yield
    except (PySparkException, Py4JJavaError, OSError) as cause:
        raise error(message) from cause


def checksum(df: DataFrame) -> str:
    """Return the row count and sum of row hashes, independent of row order and partitioning."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38,0)")
    return ":".join(map(str, df.agg(count("*"), F.sum(row_hash)).first()))


class TableStore(ABC):
    """A set of named tables. Two stores with the same ``location`` hold the same tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def names(self) -> list[str]:
        """Return the table names in sorted order."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the table's current rows. Raises ``ReadError`` if it cannot be opened."""

    @abstractmethod
    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table atomically and return it as stored.

        Raises ``WriteError`` on failure, in which case readers still see the previous version.
        """

    def rewrite(self, name: str, change: Transform) -> DataFrame:
        """Overwrite the table with the result of ``change``, which must preserve all columns."""
        return self.write(name, change(self.read(name)))

    def fingerprint(self, name: str) -> str:
        """Return a short fingerprint for change detection. By default this scans the full table."""
        with reported_as(ReadError, f"cannot read table {name!r} in {self.location}"):
            return checksum(self.read(name))

    def exists(self, name: str) -> bool:
        """Return whether the store contains a fully written table with this name."""
        return name in self.names()

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read tables concurrently, preserving the order of ``names`` in the result."""
        names = list(names)
        return dict(zip(names, map_concurrently(self.spark, self.read, names)))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables concurrently and return them as stored. Writes are atomic per table."""
        dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, dfs))


class Overlay(TableStore):
    """A store wrapper that overrides reads of selected tables with the given DataFrames.

    This lets a job read its rules from another database, or its catalog from
    ``information_schema``.
    """

    def __init__(self, base: TableStore, tables: Mapping[str, DataFrame]):
        super().__init__(base.spark, base.location)
        self._base = base
        self._tables = dict(tables)

    def names(self) -> list[str]:
        return sorted({*self._base.names(), *self._tables})

    def read(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else self._base.read(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return self._base.write(name, df)

    def rewrite(self, name: str, change: Transform) -> DataFrame:
        return self._base.rewrite(name, change)

    def fingerprint(self, name: str) -> str:
        return (
            super().fingerprint(name)
            if name in self._tables
            else self._base.fingerprint(name)
        )


class Renamed(TableStore):
    """A store wrapper that maps the logical table names used by jobs to physical names."""

    def __init__(self, base: TableStore, stored_names: Mapping[str, str]):
        super().__init__(base.spark, base.location)
        self._base = base
        self._stored_names = dict(stored_names)

    def names(self) -> list[str]:
        logical_names = {stored: name for name, stored in self._stored_names.items()}
        return sorted(
            {logical_names.get(stored, stored) for stored in self._base.names()}
        )

    def read(self, name: str) -> DataFrame:
        return self._base.read(self._stored_names.get(name, name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return self._base.write(self._stored_names.get(name, name), df)

    def rewrite(self, name: str, change: Transform) -> DataFrame:
        return self._base.rewrite(self._stored_names.get(name, name), change)

    def fingerprint(self, name: str) -> str:
        return self._base.fingerprint(self._stored_names.get(name, name))
