"""Tests for merging batches and source deliveries into stored tables. IDs are synthetic."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    lit,
    sha2,
    spark_partition_id,
    when,
)

from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows,
    count_scanned_rows,
    sha256,
    measure_shuffle_bytes,
    create_df,
)
from trialveil.errors import ConfigurationError, SchemaError
from trialveil.operators import merge
from trialveil.operators.merge import KeyedTable, append, read_current_rows, upsert
from trialveil.plans.incremental import merge_event_sources, merge_lab_batch
from trialveil.session import settings
from trialveil.sources.catalog import COLUMNS_SCHEMA

VERSIONED_TABLE = KeyedTable("t", keys=["id"], order=["version"])
VERSIONED_SCHEMA = "id int, version int, text string"
LAB_SCHEMA = "result_id bigint, revision int, lbstat string, sex string"


def upsert_by_tens(store, keyed, batch):
    upsert(store, keyed, batch, bucket=floor(col("id") / 10))


def corrupt_files(partition_dir):
    """Overwrite a partition's Parquet files with invalid bytes so that any read of them fails."""
    files = list(partition_dir.glob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"rubbish")


@pytest.mark.parametrize("merge_batch", [upsert_by_tens, append])
def test_merge_keeps_latest_version_per_key(spark, target, merge_batch):
    keys = [None, *range(-5, 30)]
    versions = [None, 1, 2]
    rows = [
        (key, version, f"{key}.{version}") for key in keys for version in versions
    ] * 2
    random.Random(0).shuffle(rows)
    for batch in ([], rows[:40], rows[40:100], [], rows[100:], rows[:40]):
        merge_batch(target, VERSIONED_TABLE, create_df(spark, VERSIONED_SCHEMA, *batch))
    stored_df = (
        read_current_rows(target, VERSIONED_TABLE)
        if merge_batch is append
        else target.read("t")
    )
    assert_rows(stored_df, *((key, 2, f"{key}.2") for key in keys))


def test_upsert_with_old_key_does_not_read_unaffected_buckets(spark, target, tmp_path):
    upsert_by_tens(
        target,
        VERSIONED_TABLE,
        create_df(spark, VERSIONED_SCHEMA, *((n, 1, "") for n in range(50))),
    )
    for bucket in (1, 2, 3):
        corrupt_files(tmp_path / f"target/t/part={bucket}")
    upsert_by_tens(
        target,
        VERSIONED_TABLE,
        create_df(spark, VERSIONED_SCHEMA, *((n, 2, "") for n in (0, 49, 50))),
    )
    assert_rows(
        target.read_parts("t", ["0", "4", "5"]).groupBy("version").count(),
        (1, 18),
        (2, 3),
    )
    assert target.leftovers() == []


def test_update_does_not_shuffle_stored_values(spark, target):
    text = sha2(col("id").cast("string"), 512).alias("text")
    df = spark.range(5000).select("id", lit(1).alias("version"), text)
    upsert(target, VERSIONED_TABLE, df, lit(0))
    update_df = df.filter("id = 7").withColumn("version", lit(2))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: upsert(target, VERSIONED_TABLE, update_df, lit(0))
    )
    assert 0 < shuffle_bytes < 5000 * 128 / 4
    assert_rows(target.read("t").groupBy("version").count(), (1, 4999), (2, 1))


def test_upsert_scans_batch_once_to_count_and_once_to_merge(spark, target):
    batch = target.write("batch", spark.range(20_000).withColumn("version", lit(1)))
    with settings(spark, LARGE_TABLE_CONF):
        n_scanned_initial = count_scanned_rows(
            spark, lambda: upsert(target, VERSIONED_TABLE, batch, lit(0))
        )
        n_scanned_rerun = count_scanned_rows(
            spark, lambda: upsert(target, VERSIONED_TABLE, batch, lit(0))
        )
    assert (n_scanned_initial, n_scanned_rerun) == (2 * 20_000, 2 * (20_000 + 20_000))
    assert target.read("t").count() == 20_000


def test_skewed_buckets_produce_balanced_tasks_spanning_few_buckets(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(merge, "MIN_ROWS_PER_TASK", 50_000)
    monkeypatch.setattr(merge, "MAX_ROWS_PER_TASK", 50_000)
    bucket_sizes = Counter({"0": 150_000, "3": 10, "7": 49_990})
    bucket = floor(col("id") / 10**6)
    ids_df = spark.range(150_000).union(spark.range(3_000_000, 3_000_010))
    batch = ids_df.union(spark.range(7_000_000, 7_499_900, 10)).withColumn(
        "version", lit(1)
    )
    latest_df = merge._get_inserts_and_updates(
        VERSIONED_TABLE, batch, batch.limit(0), bucket, bucket_sizes
    )
    latest_df.sortWithinPartitions("part").explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    tasks = (
        latest_df.groupBy(spark_partition_id())
        .agg(count("*"), collect_set(bucket))
        .collect()
    )
    assert len(tasks) == 4
    assert all(n_rows < 60_000 for _, n_rows, _ in tasks)
    assert sum(len(buckets) for _, _, buckets in tasks) == 5


def test_detects_hot_keys_in_high_cardinality_batch(spark):
    row_id = col("id")
    key = when(row_id % 5 == 0, 7).when(row_id % 5 > 1, row_id)
    batch = spark.range(100_000).select(key.alias("id"))
    with settings(spark, LARGE_TABLE_CONF):
        bucket_sizes, hot_keys = merge._get_bucket_sizes_and_hot_keys(
            VERSIONED_TABLE, batch, lit(0)
        )
    assert bucket_sizes == {"0": 100_000}
    assert_rows(
        batch.filter(merge.has_hot_key(["id"], hot_keys)).distinct(), (7,), (None,)
    )


@pytest.mark.parametrize("key_type", ["bigint", "string", "decimal(20,0)"])
def test_deduplicates_null_and_extreme_keys_across_tasks(
    spark, target, monkeypatch, key_type
):
    monkeypatch.setattr(merge, "MAX_ROWS_PER_TASK", 8)
    keys = [None, -(2**63), -257, -1, 0, 255, 256, 2**63 - 1]
    bucket = floor(col("id").cast("double") % 3)
    for versions in ([None, 1, 1], [], [2, 2, 0], [1]):
        rows = [(key, version, str(version)) for key in keys for version in versions]
        batch = create_df(spark, "id long, version int, text string", *rows)
        upsert(
            target,
            VERSIONED_TABLE,
            batch.withColumn("id", col("id").cast(key_type)),
            bucket,
        )
    stored_df = target.read("t").withColumn("id", col("id").cast("long"))
    assert_rows(stored_df, *((key, 2, "2") for key in keys))


def test_unchanged_buckets_are_not_rewritten(spark, target):
    upsert_by_tens(
        target,
        VERSIONED_TABLE,
        create_df(spark, VERSIONED_SCHEMA, (1, 2, "a"), (11, 2, "b")),
    )
    original_files = set(target.read("t").inputFiles())
    upsert_by_tens(
        target,
        VERSIONED_TABLE,
        create_df(spark, VERSIONED_SCHEMA, (1, 2, "a"), (11, 1, ""), (21, 1, "c")),
    )
    assert original_files < set(target.read("t").inputFiles())
    assert_rows(target.read("t"), (1, 2, "a"), (11, 2, "b"), (21, 1, "c"))


def test_merges_hot_keys_when_updates_exceed_broadcast_limit(
    spark, target, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 1)
    upsert_by_tens(
        target,
        VERSIONED_TABLE,
        create_df(spark, VERSIONED_SCHEMA, *((n, 1, "") for n in (None, 1, 2, 3))),
    )
    hot_key_df = spark.range(30_000).selectExpr(
        "1 AS id", "int(id % 3) AS version", "'new' AS text"
    )
    batch = hot_key_df.union(
        create_df(spark, VERSIONED_SCHEMA, (None, 2, "new"), (2, 0, "late"))
    )
    with settings(spark, LARGE_TABLE_CONF):
        upsert_by_tens(target, VERSIONED_TABLE, batch)
    assert_rows(
        target.read("t"), (None, 2, "new"), (1, 2, "new"), (2, 1, ""), (3, 1, "")
    )


def test_append_does_not_read_stored_rows(spark, target, tmp_path):
    append(target, VERSIONED_TABLE, create_df(spark, VERSIONED_SCHEMA, (1, 1, "")))
    corrupt_files(tmp_path / "target/t/part=1")
    append(
        target,
        VERSIONED_TABLE,
        create_df(spark, VERSIONED_SCHEMA, (1, 2, ""), (1, 3, "")),
    )
    assert_rows(target.read_parts("t", ["2"]), (1, 3, ""))


def test_append_compacts_partitions_in_tiers(spark, target, monkeypatch):
    monkeypatch.setattr(merge, "PARTS_PER_FOLD", 2)
    for version in range(1, 8):
        append(
            target,
            VERSIONED_TABLE,
            create_df(spark, VERSIONED_SCHEMA, (1, version, "")),
        )
    assert target.parts("t") == ["4", "6", "7"]
    assert_rows(target.read("t").select("version"), (4,), (6,), (7,))


def test_lab_table_keeps_initial_bucket_size(spark, target):
    for revision, size in ((1, 10), (2, 1000)):
        batch = create_df(spark, LAB_SCHEMA, (25, revision, "FINAL", "M"))
        current_df = merge_lab_batch(target, batch, {}, bucket_size=size)
    assert_rows(current_df, (25, 2, "FINAL", "M"))


@pytest.mark.parametrize(
    "columns",
    [
        "id int, version int, text int",
        "id int, version int, other string",
        "id bigint, version bigint, text string",
        "id smallint, version int, text string",
    ],
)
def test_upsert_rejects_schema_mismatch(spark, target, columns):
    upsert_by_tens(
        target, VERSIONED_TABLE, create_df(spark, VERSIONED_SCHEMA, (1, 1, ""))
    )
    with pytest.raises(SchemaError):
        upsert_by_tens(target, VERSIONED_TABLE, create_df(spark, columns, (1, 2, None)))


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_cancellations_apply_regardless_of_batch_order(spark, target, order):
    batches = [
        [(1, 1, "FINAL", "M"), (2, 1, "FINAL", "M"), (3, 1, "FINAL", "M")],
        [(1, 2, "CANCELLED", "M"), (2, 2, "CANCELLED", "M")],
        [(2, 3, None, "F")],
    ]
    rules = {"sex": ["recode"], "lbstat": ["redact"]}
    for index in order:
        current_df = merge_lab_batch(
            target, create_df(spark, LAB_SCHEMA, *batches[index]), rules
        )
    assert_rows(current_df, (2, 3, None, "Female"), (3, 1, "", "Male"))


def test_lab_merge_allows_hashed_id_but_rejects_masked_revision(spark, target):
    for revision in (1, 2):
        batch = create_df(spark, LAB_SCHEMA, (7, revision, "FINAL", "M"))
        current_df = merge_lab_batch(target, batch, {"result_id": ["encrypt"]})
    assert_rows(current_df.select("result_id", "revision"), (sha256("7"), 2))
    with pytest.raises(ConfigurationError):
        merge_lab_batch(target, batch, {"revision": ["generalize"]})


def test_source_merge_evolves_schema_and_replaces_only_its_own_rows(spark, target):
    catalog_df = create_df(
        spark,
        COLUMNS_SCHEMA,
        ("s", "a", "n", 1, "integer"),
        ("s", "b", "n", 1, "integer"),
        ("s", "b", "note", 2, "text"),
        ("s", "c", "n", 1, "text"),
    )

    def merge_source(name, schema, *rows):
        return merge_event_sources(
            target, {name: create_df(spark, schema, *rows)}, catalog_df
        )

    initial_df = merge_source("a", "n int", 1, 1)
    merge_source("b", "n int, note string", (2, "old"), (3, "old"))
    evolved_df = merge_source("b", "n int, note string", (2, "new"))
    assert_rows(evolved_df, ("a", 1, None), ("a", 1, None), ("b", 2, "new"))
    assert set(initial_df.inputFiles()) <= set(evolved_df.inputFiles())

    merge_source("c", "n string")
    assert_rows(merge_source("a", "n int", 4), ("a", "4", None), ("b", "2", "new"))
