"""Jobs that union sources with different schemas into one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import DateType, FloatType, IntegerType, StringType, StructType

from trialveil.operators import schemas
from trialveil.operators.standardize import standardize
from trialveil.operators.unify import (
    SOURCE_TABLE,
    reconcile,
    require_columns,
    unify,
    unify_validated,
)
from trialveil.sources import Location, TableStore, open_source, open_target
from trialveil.sources.tables import (
    CATALOG_COLUMNS,
    DEMOGRAPHICS_SOURCES,
    EVENT_SOURCES,
)

UNIFIED_DEMOGRAPHICS = "unified_demographics"
UNIFIED_EVENTS = "unified_adverse_events"

# Unified demographics schema. Only the validating job enforces a non-null subject id.
DEMOGRAPHICS_SCHEMA = (
    StructType()
    .add("usubjid", StringType(), nullable=False)
    .add("sex", StringType())
    .add("age", FloatType())
    .add("ageu", StringType())
    .add("dthdt", DateType())
    .add("dthfl", StringType())
    .add("arm", StringType())
    .add("armcd", StringType())
    .add("siteid", IntegerType())
)


def read_unified_demographics(
    store: TableStore, tables: Sequence[str] = DEMOGRAPHICS_SOURCES
) -> DataFrame:
    """Read the demographics sources into ``DEMOGRAPHICS_SCHEMA``, prepending ``source_table``."""
    sources = store.read_all(tables)
    require_columns(sources, DEMOGRAPHICS_SCHEMA)
    return unify(sources, DEMOGRAPHICS_SCHEMA)


def read_unified_events(
    store: TableStore, tables: Sequence[str] = EVENT_SOURCES
) -> DataFrame:
    """Read the event sources into the catalog-derived schema, prepending ``source_table``."""
    return unify(store.read_all(tables), resolve_event_schema(store, tables))


def resolve_event_schema(
    store: TableStore, tables: Sequence[str] = EVENT_SOURCES
) -> StructType:
    """Resolve the unified schema of the event sources from the store's current catalog."""
    return schemas.catalog_schema(store.read(CATALOG_COLUMNS), tables)


def unify_demographics(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    tables: Sequence[str] = DEMOGRAPHICS_SOURCES,
) -> DataFrame:
    """Union the demographics sources using a fixed schema and write ``unified_demographics``.

    All rows are kept, and values that cannot be cast become null. The job fails if a source is
    missing any of the nine columns.
    """
    unified_df = read_unified_demographics(open_source(spark, source), tables)
    return open_target(spark, target).write(
        UNIFIED_DEMOGRAPHICS, unified_df.drop(SOURCE_TABLE)
    )


def unify_demographics_validated(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    tables: Sequence[str] = DEMOGRAPHICS_SOURCES,
) -> DataFrame:
    """Union the demographics sources, rejecting rows with a missing id or an invalid value.

    Writes ``accepted_demographics`` and ``rejected_demographics``. Returns row counts grouped by
    source and ``bad_columns``, which is null for accepted rows.
    """
    sources = open_source(spark, source).read_all(tables)
    accepted_df, rejected_df = unify_validated(sources, DEMOGRAPHICS_SCHEMA)
    written_tables = open_target(spark, target).write_all(
        {
            "accepted_demographics": accepted_df.drop(SOURCE_TABLE),
            "rejected_demographics": rejected_df,
        }
    )
    reasons_df = written_tables["rejected_demographics"].select(
        SOURCE_TABLE, "bad_columns"
    )
    return (
        reasons_df.unionByName(
            accepted_df.select(SOURCE_TABLE), allowMissingColumns=True
        )
        .groupBy(SOURCE_TABLE, "bad_columns")
        .agg(count("*").alias("n_rows"))
    )


def standardize_demographics(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    tables: Sequence[str] = DEMOGRAPHICS_SOURCES,
) -> DataFrame:
    """Write ``standard_demographics``: unified sources with normalised values and ages in years."""
    unified_df = read_unified_demographics(open_source(spark, source), tables).drop(
        SOURCE_TABLE
    )
    return open_target(spark, target).write(
        "standard_demographics", standardize(unified_df)
    )


def resolve_column_types(
    spark: SparkSession, source: Location, tables: Sequence[str] = EVENT_SOURCES
) -> DataFrame:
    """Report each event column's source data types and its resolved type in the unified schema."""
    return schemas.resolve_types(
        open_source(spark, source).read(CATALOG_COLUMNS), tables
    )


def unify_adverse_events(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    tables: Sequence[str] = EVENT_SOURCES,
) -> DataFrame:
    """Union the event sources using the catalog-derived schema and write ``unified_adverse_events``.

    All rows are kept. Columns missing from a source and values that cannot be cast become null.
    """
    unified_df = read_unified_events(open_source(spark, source), tables)
    return open_target(spark, target).write(
        UNIFIED_EVENTS, unified_df.drop(SOURCE_TABLE)
    )


def unify_adverse_events_widened(
    spark: SparkSession, source: Location, tables: Sequence[str] = EVENT_SOURCES
) -> DataFrame:
    """Union the event sources, widening column types so that no value is truncated or lost."""
    sources = open_source(spark, source).read_all(tables)
    return unify(sources, schemas.merge_schemas([df.schema for df in sources.values()]))


def reconcile_unified_events(
    spark: SparkSession, source: Location, tables: Sequence[str] = EVENT_SOURCES
) -> DataFrame:
    """Report missing columns, failed casts and truncated values per event source and column."""
    store = open_source(spark, source)
    return reconcile(store.read_all(tables), resolve_event_schema(store, tables))
