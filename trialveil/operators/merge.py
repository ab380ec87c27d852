"""Incremental writes whose cost scales with the size of the change rather than the table.

A table is stored in a bounded number of partitions, and each operation reads and writes only some
of them. All operations are idempotent, so a job that fails partway through can simply be rerun.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from trialveil.errors import SchemaError
from trialveil.functions.text import named
from trialveil.operators.frames import latest_per_key
from trialveil.operators.joins import (
    MAX_BROADCAST_KEYS,
    has_hot_key,
    hot_keys,
    null_safe_join,
)
from trialveil.operators.unify import SOURCE_TABLE, Sources, conform_to_schema, unify
from trialveil.session import (
    discard,
    checkpoint_to_parquet,
    settings,
    get_shuffle_partitions,
)
from trialveil.sources.folder import PART, FolderStore

MAX_BUCKETS = 4096

# Number of partitions in one size tier that are compacted into one partition of the next tier.
PARTS_PER_FOLD = 16

# Give each task enough rows to avoid small files, but few enough to sort in memory.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 250_000

# Number of consecutive ids sent to the same task, since adjacent rows compress well together.
# A full task holds about a thousand such runs, which keeps task sizes balanced.
IDS_PER_RUN = 256

# Each task keeps writers open for up to this many buckets before falling back to a sorted write.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

IS_UPDATE_COLUMN = "_replaces"


@dataclass(frozen=True)
class KeyedTable:
    """A table whose current row for each value of ``keys`` is the one with the greatest ``order``."""

    name: str
    keys: Sequence[str]
    order: Sequence[str]

    def latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order)


def upsert(
    store: FolderStore,
    table: KeyedTable,
    batch: DataFrame,
    bucket: Column,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Upsert a batch into the affected buckets, leaving one row per key.

    ``bucket`` must be an integer expression that depends only on the keys and is the same in every
    call. Prefer one that increases over time: most updates affect recent rows, and a late update
    touches only one extra bucket. The result does not depend on batch boundaries or batch order.

    Only the key and order columns of stored rows are shuffled for comparison with the batch. Ties
    on order keep the stored row, and unchanged buckets are not rewritten.
    ``batch`` is read more than once, so checkpoint it if it is expensive or non-deterministic.

    ``transform`` (e.g. masking) is applied to inserts and updates before they are written anywhere.
    It must leave the key and order columns unchanged and pass through unknown columns.
    """
    bucket_id = coalesce(pmod(bucket, lit(MAX_BUCKETS)), lit(0))
    _require_matching_schema(store, table, transform(batch))
    bucket_sizes, skewed_keys = _get_bucket_sizes_and_hot_keys(table, batch, bucket_id)
    if skewed_keys:
        # Deduplicate hot keys map-side first to avoid a skewed shuffle.
        is_hot = has_hot_key(table.keys, skewed_keys)
        batch = batch.filter(~is_hot).unionByName(table.latest(batch.filter(is_hot)))
    if not store.exists(table.name):
        initial_df = transform(
            _get_inserts_and_updates(
                table, batch, batch.limit(0), bucket_id, bucket_sizes
            )
        )
        store.replace_parts(table.name, initial_df.drop(IS_UPDATE_COLUMN), col(PART))
        return

    stored_df = store.read_parts(table.name, bucket_sizes)
    bucket_sizes.update(
        dict(stored_df.groupBy(bucket_id.cast("string")).count().collect())
    )
    changes_df = checkpoint_to_parquet(
        transform(
            _get_inserts_and_updates(
                table, batch, stored_df, bucket_id, bucket_sizes
            ).drop(PART)
        )
    )
    try:
        update_counts = dict(
            changes_df.groupBy(bucket_id.cast("string"))
            .agg(count_if(IS_UPDATE_COLUMN))
            .collect()
        )
        if not update_counts:
            return
        affected_df = store.read_parts(table.name, update_counts)
        updated_keys_df = changes_df.filter(col(IS_UPDATE_COLUMN)).select(
            *map(named, table.keys)
        )
        unchanged_df = _anti_join_keys(
            affected_df, updated_keys_df, sum(update_counts.values())
        )
        with settings(store.spark, UNSORTED_WRITE_CONF):
            store.replace_parts(
                table.name,
                unchanged_df.unionByName(changes_df.drop(IS_UPDATE_COLUMN)),
                bucket_id,
            )
    finally:
        discard(changes_df)


def append(store: FolderStore, table: KeyedTable, batch: DataFrame) -> None:
    """Append a batch's latest rows as a new partition. Suited to unordered keys such as hashes.

    The batch is not compared with stored rows: :func:`read_current_rows` deduplicates on read.
    Partitions use tiered compaction, so both the partition count and the number of times a row is
    rewritten grow only logarithmically with the number of batches.
    """
    part_ids = list(map(int, store.parts(table.name)))
    new_part_id, span = max(part_ids, default=0) + 1, 1
    while new_part_id % (span * PARTS_PER_FOLD) == 0:
        span *= PARTS_PER_FOLD
    parts_to_compact = [
        str(part_id) for part_id in part_ids if part_id > new_part_id - span
    ]
    df = _require_matching_schema(store, table, batch)
    if parts_to_compact:
        df = store.read_parts(table.name, parts_to_compact).unionByName(df)
    store.replace_parts(
        table.name, table.latest(df), lit(new_part_id), emptied=parts_to_compact
    )


def read_current_rows(store: FolderStore, table: KeyedTable) -> DataFrame:
    """Read the latest row per key from a table written by :func:`append`."""
    return table.latest(store.read(table.name))


def get_loaded_sources(unified_df: DataFrame) -> set[str]:
    """Return the sources loaded into a table by :func:`replace_sources`, including empty ones."""
    return set(unified_df.schema[SOURCE_TABLE].metadata.get("sources", []))


def replace_sources(
    store: FolderStore, name: str, sources: Sources, schema: StructType
) -> DataFrame:
    """Overwrite the rows of the given sources in a unified table, evolving it to ``schema``.

    Each source has its own partition. New columns need no rewrite, as they read as null in older
    files. Only a type change requires rewriting the other sources' rows.
    """
    incoming_df = unify(sources, schema)
    source_column = col(SOURCE_TABLE)
    stored_df = store.read(name) if store.exists(name) else incoming_df
    dropped_columns = set(stored_df.columns).difference(incoming_df.columns)
    if dropped_columns:
        raise SchemaError(
            f"the new schema of table {name!r} lacks {', '.join(sorted(dropped_columns))}"
        )

    metadata = {"sources": sorted(get_loaded_sources(stored_df).union(sources))}
    if set(stored_df.dtypes) <= set(incoming_df.dtypes):
        store.replace_parts(
            name,
            incoming_df.withMetadata(SOURCE_TABLE, metadata),
            source_column,
            sources,
        )
    else:
        other_sources_df = conform_to_schema(
            stored_df.filter(~source_column.isin(list(sources))), incoming_df.schema
        )
        combined_df = other_sources_df.unionByName(incoming_df)
        store.rewrite_parts(
            name, combined_df.withMetadata(SOURCE_TABLE, metadata), source_column
        )
    return store.read(name)


def _get_bucket_sizes_and_hot_keys(
    table: KeyedTable, batch: DataFrame, label: Column
) -> tuple[Counter[str], list[int]]:
    """Return the batch's row count per bucket and its hot keys.

    The same scan counts rows per key hash slot, using enough slots that a single hot key brings its
    slot to twice the average. The batch is sampled for hot keys only if it has such skewed slots.
    """
    n_slots = 4 * get_shuffle_partitions(batch.sparkSession)
    slot = pmod(xxhash64(*map(named, table.keys)), lit(n_slots))
    assignments_df = batch.select(
        label.cast("string").alias("bucket"), slot.alias("slot")
    )
    counts = (
        assignments_df.groupingSets([["bucket"], ["slot"]], "bucket", "slot")
        .count()
        .collect()
    )
    bucket_sizes = Counter(
        {row.bucket: row["count"] for row in counts if row.slot is None}
    )
    threshold = 2 * bucket_sizes.total() / n_slots
    skewed_slots = [
        row.slot for row in counts if row.bucket is None and row["count"] >= threshold
    ]
    return bucket_sizes, hot_keys(batch.filter(slot.isin(skewed_slots)), table.keys)


def _get_inserts_and_updates(
    table: KeyedTable,
    batch: DataFrame,
    stored_df: DataFrame,
    label: Column,
    bucket_sizes: Counter[str],
) -> DataFrame:
    """Return the batch's latest rows that have a new key or supersede a stored row.

    Updates are flagged in ``IS_UPDATE_COLUMN``. ``bucket_sizes`` holds the combined row count of
    ``batch`` and ``stored_df`` per bucket. Each task emits its rows ordered by bucket, which is
    added as ``PART``, so the write needs no extra sort.
    """
    versions_df = stored_df.select(
        *map(named, [*table.keys, *table.order]), lit(True).alias("_stored")
    )
    combined_df = batch.withColumn("_stored", lit(False)).unionByName(
        versions_df, allowMissingColumns=True
    )
    repartitioned_df = _repartition_evenly(
        combined_df, table.keys, label, bucket_sizes
    ).withColumn(PART, label)
    group_keys = [PART, "_task", *table.keys]
    is_update = bool_or("_stored").alias(IS_UPDATE_COLUMN)
    latest_df = latest_per_key(
        repartitioned_df, group_keys, [*table.order, "_stored"], is_update
    )
    return latest_df.filter(~col("_stored")).drop("_stored", "_task")


def _repartition_evenly(
    df: DataFrame, keys: Sequence[str], label: Column, bucket_sizes: Counter[str]
) -> DataFrame:
    """Repartition by key into evenly sized tasks, adding the task id as ``_task``.

    Buckets are concatenated and split into equal ranges, so each task writes to few buckets. The
    key's hash sets a row's position in its bucket. Unlike range partitioning, this needs no sampling.
    """
    hash_columns = list(map(named, keys))
    if len(hash_columns) == 1 and isinstance(
        df.select(hash_columns).schema[0].dataType, IntegralType
    ):
        hash_columns = [hash_columns[0] - hash_columns[0] % IDS_PER_RUN]
    row_counts = [
        bucket_sizes[str(bucket)]
        for bucket in range(max(map(int, bucket_sizes), default=0) + 1)
    ]
    bucket_offset = _array_lookup(accumulate(row_counts, initial=0), label)
    position = bucket_offset + pmod(
        xxhash64(*hash_columns), _array_lookup(row_counts, label)
    )
    n_tasks = _compute_task_count(df.sparkSession, bucket_sizes.total())
    task_id = (position * n_tasks / bucket_sizes.total()).cast("int")
    return df.withColumn("_task", task_id).repartitionById(n_tasks, "_task")


def _array_lookup(values: Iterable[int], index: Column) -> Column:
    return get(expr(f"array({', '.join(map(str, values))})"), index.cast("int"))


def _anti_join_keys(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Anti-join against ``keys``, shuffling only if there are too many keys to broadcast."""
    if n_keys <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    else:
        n_tasks = _compute_task_count(df.sparkSession, df.count())
        join_columns = list(map(named, keys.columns))
        df = df.repartition(n_tasks, *join_columns)
        keys = keys.repartition(n_tasks, *join_columns)
    return null_safe_join(df, keys, keys.columns, "left_anti")


def _compute_task_count(spark: SparkSession, n_rows: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
    )
    return max(math.ceil(n_rows / MAX_ROWS_PER_TASK), parallelism, 1)


def _require_matching_schema(
    store: FolderStore, table: KeyedTable, batch: DataFrame
) -> DataFrame:
    stored_df = store.read_parts(table.name, []) if store.exists(table.name) else batch
    if dict(stored_df.dtypes) != dict(batch.dtypes):
        raise SchemaError(
            f"the batch's columns or types differ from those of {table.name!r}"
        )
    return batch
