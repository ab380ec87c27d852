"""Catalog of table and column metadata.

Both catalog tables follow the schema of their ``information_schema`` counterparts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trialveil.session import collect_metadata, create_small_df
from trialveil.sources.store import Overlay, TableStore
from trialveil.sources.tables import (
    CATALOG_COLUMNS,
    CATALOG_TABLES,
    MASK_RULES,
    SOURCE_SCHEMA,
)

TABLES_SCHEMA = "table_schema string, table_name string, table_type string"
COLUMNS_SCHEMA = (
    "table_schema string, table_name string, column_name string, "
    "ordinal_position int, data_type string"
)

# Maps Spark type names to database type names, where they differ.
DATABASE_TYPE_NAMES = {
    "string": "text",
    "short": "smallint",
    "long": "bigint",
    "float": "real",
    "double": "double precision",
    "decimal": "numeric",
    "timestamp_ntz": "timestamp",
}


def filter_by_schema(catalog_df: DataFrame, schema: str = SOURCE_SCHEMA) -> DataFrame:
    """Filter either catalog table to rows whose ``table_schema`` exactly matches ``schema``."""
    return catalog_df.filter(col("table_schema") == schema)


def collect_table_names(catalog_df: DataFrame) -> list[str]:
    """Collect the distinct table names from either catalog table, sorted by code point."""
    return sorted(
        {name for (name,) in collect_metadata(catalog_df.select("table_name"))}
    )


def list_catalog_tables(store: TableStore, schema: str = SOURCE_SCHEMA) -> list[str]:
    """Return the table names that the store's catalog lists under ``schema``."""
    return collect_table_names(filter_by_schema(store.read(CATALOG_TABLES), schema))


def with_derived_catalog(store: TableStore, schema: str = SOURCE_SCHEMA) -> TableStore:
    """Overlay the store with derived catalog tables that list its data tables under ``schema``."""
    table_names = [
        name
        for name in store.names()
        if name not in (MASK_RULES, CATALOG_TABLES, CATALOG_COLUMNS)
    ]
    table_rows = [(schema, name, "BASE TABLE") for name in table_names]
    column_rows = []
    for name, df in store.read_all(table_names).items():
        for position, field in enumerate(df.schema, start=1):
            spark_type = field.dataType.typeName()
            data_type = DATABASE_TYPE_NAMES.get(spark_type, spark_type)
            column_rows.append((schema, name, field.name, position, data_type))
    catalog = {
        CATALOG_TABLES: create_small_df(store.spark, table_rows, TABLES_SCHEMA),
        CATALOG_COLUMNS: create_small_df(store.spark, column_rows, COLUMNS_SCHEMA),
    }
    return Overlay(store, catalog)
