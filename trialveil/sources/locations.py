"""Resolve a job's ``source`` and ``target`` arguments to table stores."""

from __future__ import annotations

from collections.abc import Iterable
from os import PathLike

from pyspark.sql import SparkSession

from trialveil.errors import ConfigurationError, TargetIsSourceError
from trialveil.session import new_run_dir
from trialveil.sources.folder import FolderStore
from trialveil.sources.store import TableStore

Location = str | PathLike | TableStore


def open_source(spark: SparkSession, source: Location) -> TableStore:
    """Return ``source`` if it is already a store, otherwise a ``FolderStore`` at that path."""
    return source if isinstance(source, TableStore) else FolderStore(spark, str(source))


def open_target(
    spark: SparkSession, target: Location | None, apart_from: Iterable[TableStore] = ()
) -> TableStore:
    """Return a job's output store, defaulting to a new directory in the shared scratch space.

    The target must not share a location with any store in ``apart_from``. This prevents masked
    tables from overwriting raw ones, and raw data from leaking into masked output.
    """
    store = open_source(spark, new_run_dir(spark) if target is None else target)
    if any(store.location == other.location for other in apart_from):
        raise TargetIsSourceError(
            f"{store.location} cannot hold both raw and masked tables"
        )
    return store


def open_folder(
    spark: SparkSession, target: Location | None, apart_from: Iterable[TableStore] = ()
) -> FolderStore:
    """Like :func:`open_target`, but require a ``FolderStore`` for merges, streams and exports."""
    store = open_target(spark, target, apart_from)
    if not isinstance(store, FolderStore):
        raise ConfigurationError(
            f"this job needs a folder as its target, not {store.location}"
        )
    return store
