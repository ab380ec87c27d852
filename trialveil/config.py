"""JSON store configuration, which keeps connection settings out of code and shell history.

A config file describes a folder or a database schema::

    {"folder": "hdfs:///trials/raw", "derive_catalog": true}

    {
      "jdbc": {"url": "${TRIAL_DB_URL}", "user": "${TRIAL_DB_USER}", "password": "${TRIAL_DB_KEY}"},
      "schema": "newdata",
      "connections": 32,
      "slicing": {"lab_results": {"column": "result_id", "count": 64}},
      "tables": {
        "demographics": {"table": "subject_register"},
        "catalog_tables": {"query": "SELECT * FROM information_schema.tables"},
        "mask_rules": {"store": {"folder": "hdfs:///trials/rules"}}
      }
    }

``${NAME}`` in a JDBC option is expanded from the environment. ``tables`` maps an input or output
to another table name, or reads an input from another store or a query. A query may set its own
``slicing`` for partitioned reads. ``derive_catalog`` builds the catalog from the stored tables.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trialveil.errors import ConfigurationError
from trialveil.sources import (
    FolderStore,
    JdbcStore,
    Overlay,
    Renamed,
    Slicing,
    TableStore,
)
from trialveil.sources.catalog import with_derived_catalog
from trialveil.sources.jdbc import CONNECTIONS

StoreConfig = Mapping[str, Any]


def load_store(spark: SparkSession, location: str) -> TableStore:
    """Load a store from ``location``, either a local ``.json`` config file or a data folder."""
    if location.endswith(".json"):
        return build_store(
            spark, json.loads(Path(location).read_text(encoding="utf-8"))
        )
    return FolderStore(spark, location)


def build_store(spark: SparkSession, config: StoreConfig) -> TableStore:
    """Build a store from a config in the format described in the module docstring."""
    base_store = _build_base_store(spark, config)
    tables = config.get("tables", {})
    aliases = {
        name: spec["table"] for name, spec in tables.items() if set(spec) == {"table"}
    }
    inputs = {
        name: _input(base_store, name, tables[name])
        for name in tables
        if name not in aliases
    }
    store = Renamed(base_store, aliases) if aliases else base_store
    if inputs:
        store = Overlay(store, inputs)
    return with_derived_catalog(store) if config.get("derive_catalog") else store


def get_required_env(name: str) -> str:
    """Return the value of an environment variable, raising if it is unset or empty."""
    if not os.environ.get(name):
        raise ConfigurationError(f"the environment variable {name} is not set")
    return os.environ[name]


def _build_base_store(spark: SparkSession, config: StoreConfig) -> TableStore:
    if "folder" in config:
        return FolderStore(spark, config["folder"])
    if "jdbc" not in config or "schema" not in config:
        raise ConfigurationError(
            'a store needs either "folder", or "jdbc" and "schema"'
        )
    jdbc_options = {
        key: re.sub(
            r"\$\{(\w+)\}", lambda match: get_required_env(match[1]), str(value)
        )
        for key, value in config["jdbc"].items()
    }
    partitioning = {
        name: Slicing(**spec) for name, spec in config.get("slicing", {}).items()
    }
    connections = config.get("connections", CONNECTIONS)
    return JdbcStore(spark, jdbc_options, config["schema"], partitioning, connections)


def _input(base_store: TableStore, name: str, spec: StoreConfig) -> DataFrame:
    store = (
        build_store(base_store.spark, spec["store"]) if "store" in spec else base_store
    )
    if "query" not in spec:
        return store.read(spec.get("table", name))
    if not isinstance(store, JdbcStore):
        raise ConfigurationError(f"the query for {name} needs a database to run on")
    partitioning = Slicing(**spec["slicing"]) if "slicing" in spec else None
    return store.read_query(spec["query"], partitioning)
