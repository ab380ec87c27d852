"""Incremental loads that update stored tables without reprocessing earlier batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, when

from trialveil.errors import ConfigurationError
from trialveil.functions.masks import DEFAULT_MASKS, Masks
from trialveil.functions.text import named
from trialveil.operators.labs import is_cancelled
from trialveil.operators.masking import apply_masks, resolve_mask_chains
from trialveil.operators.merge import (
    KeyedTable,
    get_loaded_sources,
    replace_sources,
    upsert,
)
from trialveil.operators.rules import TableRules
from trialveil.operators.schemas import catalog_schema
from trialveil.operators.unify import SOURCE_TABLE, Sources
from trialveil.plans.inputs import load_table_rules
from trialveil.sources import FolderStore, Location, open_folder, open_source
from trialveil.sources.tables import CATALOG_COLUMNS, LAB_RESULTS

EVENTS_BY_SOURCE = "adverse_events_by_source"
LATEST_LAB_RESULTS = KeyedTable(
    "latest_lab_results", keys=["result_id"], order=["revision"]
)

# Result ids are assigned sequentially, so a bucket of consecutive ids covers a time range.
RESULTS_PER_BUCKET = 1 << 24


def add_event_source(
    spark: SparkSession, source: Location, target: Location, table: str
) -> DataFrame:
    """Load an event table into ``adverse_events_by_source``. Reloading it is idempotent."""
    inputs = open_source(spark, source).read_all([table, CATALOG_COLUMNS])
    store = open_folder(spark, target)
    return merge_event_sources(store, {table: inputs[table]}, inputs[CATALOG_COLUMNS])


def upsert_masked_labs(
    spark: SparkSession,
    source: Location,
    target: Location,
    table: str = LAB_RESULTS,
    masks: Masks = DEFAULT_MASKS,
    bucket_size: int = RESULTS_PER_BUCKET,
) -> DataFrame:
    """Mask the lab messages in ``table`` and upsert them into ``latest_lab_results``.

    Raises if lab results have no rules. A new table is partitioned into buckets of ``bucket_size`` ids.
    """
    source_store = open_source(spark, source)
    target_store = open_folder(spark, target, apart_from=[source_store])
    rules = load_table_rules(source_store, LAB_RESULTS, required=True)
    return merge_lab_batch(
        target_store, source_store.read(table), rules, masks, bucket_size
    )


def merge_event_sources(
    store: FolderStore, incoming_sources: Sources, catalog_columns: DataFrame
) -> DataFrame:
    """Load sources into ``adverse_events_by_source``, replacing their previously loaded rows.

    The schema is rebuilt from the catalog entries of all sources in the table. New columns
    are null in existing rows, and stored values are cast if their type changes.
    """
    source_names = set(incoming_sources)
    existing_fields = []
    if store.exists(EVENTS_BY_SOURCE):
        existing_df = store.read(EVENTS_BY_SOURCE)
        source_names |= get_loaded_sources(existing_df)
        existing_fields = existing_df.drop(SOURCE_TABLE).schema.fields
    schema = catalog_schema(catalog_columns, sorted(source_names))
    for field in existing_fields:
        if field.name not in schema.names:
            schema.add(field)
    return replace_sources(store, EVENTS_BY_SOURCE, incoming_sources, schema)


def merge_lab_batch(
    store: FolderStore,
    batch_df: DataFrame,
    rules: TableRules,
    masks: Masks = DEFAULT_MASKS,
    bucket_size: int = RESULTS_PER_BUCKET,
) -> DataFrame:
    """Mask a batch of raw lab messages, upsert it into the store and return the current results.

    ``latest_lab_results`` keeps each result's highest revision. A cancelled result becomes a tombstone
    with only its id and revision, so a late-arriving lower revision cannot restore it. Only the
    buckets containing the batch's ids are read, and an existing table keeps its original ``bucket_size``.
    """
    chains = resolve_mask_chains(batch_df, rules, masks)
    if "revision" in chains or set(chains.get("result_id", [])) - {"encrypt"}:
        raise ConfigurationError(
            "merging needs revision in clear, and result_id at most hashed"
        )
    value_columns = [
        name for name in batch_df.columns if name not in ("result_id", "revision")
    ]
    cancelled = is_cancelled()
    tombstoned_df = batch_df.withColumns(
        {name: when(~cancelled, named(name)) for name in value_columns}
        | {"cancelled": cancelled}
    )
    # Mask the merge key first so it matches the stored keys. Mask other columns only for retained rows.
    key_masked_df = apply_masks(
        tombstoned_df, {"result_id": rules.get("result_id", ())}, masks
    )
    value_rules = {
        name.lower(): chains[name] for name in value_columns if name in chains
    }
    if store.exists(LATEST_LAB_RESULTS.name):
        existing_df = store.read_parts(LATEST_LAB_RESULTS.name, [])
        bucket_size = existing_df.schema["cancelled"].metadata["bucket_size"]

    def prepare_for_write(df: DataFrame) -> DataFrame:
        masked_df = apply_masks(df, value_rules, masks)
        return masked_df.withMetadata("cancelled", {"bucket_size": bucket_size})

    numeric_key = crc32("result_id") if "result_id" in chains else col("result_id")
    upsert(
        store,
        LATEST_LAB_RESULTS,
        key_masked_df,
        floor(numeric_key / bucket_size),
        prepare_for_write,
    )
    return read_current_lab_results(store)


def read_current_lab_results(store: FolderStore) -> DataFrame:
    """Return the latest masked results across all merged batches, excluding cancelled results."""
    return (
        store.read(LATEST_LAB_RESULTS.name).filter(~col("cancelled")).drop("cancelled")
    )
