"""Tests for release publishing, subject erasure and release diffs. IDs and names are synthetic."""

import duckdb
import pytest
from pyspark.sql.functions import col, sha2

from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows,
    count_scanned_rows,
    sha256,
    measure_shuffle_bytes,
    create_df,
)
from trialveil import session
from trialveil.errors import ConfigurationError
from trialveil.operators import erasure, joins
from trialveil.operators.comparison import diff_tables
from trialveil.plans import lifecycle
from trialveil.plans.incremental import merge_lab_batch
from trialveil.session import settings
from trialveil.sources import FolderStore, Overlay

ID_HASH_RULES = [
    ("demographics", "usubjid", "encrypt"),
    *[("lab_results", "usubjid", "encrypt")] * 2,
]


@pytest.fixture
def source_with(trial_of):
    def build_source(*extra_rules):
        return trial_of(
            mask_rules=[
                "table_name, column_name, transformations",
                *ID_HASH_RULES,
                *extra_rules,
            ],
            demographics=[
                "usubjid, subjname",
                ("a", "Ann Example"),
                ("b", None),
                ("A", "Other"),
            ],
            lab_results=["usubjid", "a", "a", "b", "b", "", None],
            ae_source1=["usubjid", "b"],
        )

    return build_source


def read_column_recursively(folder, column):
    """Return a column's distinct values from all Parquet files under a folder, even hidden ones."""
    scan_sql = f"read_parquet('{folder}/**/*.parquet', union_by_name = true)"
    return {
        value for (value,) in duckdb.sql(f"SELECT {column} FROM {scan_sql}").fetchall()
    }


def test_republishing_removes_previous_release_data(
    spark, source_with, target, tmp_path
):
    lifecycle.publish_release(spark, source_with(), target)
    (tmp_path / "target/letter.txt").write_text("from someone else")
    corrected_source = source_with(("demographics", "subjname", "redact"))
    report_df = lifecycle.publish_release(spark, corrected_source, target)
    assert_rows(
        report_df.filter("column_name = 'subjname'"),
        ("demographics", "subjname", 3, 1, 2),
    )
    assert read_column_recursively(tmp_path / "target", "subjname") == {"", None}
    assert (tmp_path / "target/letter.txt").exists()


def test_erasure_follows_mask_rules_and_is_idempotent(
    spark, source_with, target, tmp_path
):
    raw_source = source_with(("ae_source1", "aeterm", "redact"))
    lifecycle.publish_release(spark, raw_source, target)
    original_files = target.read("ae_source1").inputFiles()
    erasure_df = create_df(spark, "usubjid string", "a", "a", "", None, "never seen")
    inputs = {
        "mask_rules": raw_source.read("mask_rules"),
        lifecycle.SUBJECTS_TO_ERASE: erasure_df,
    }
    source = Overlay(FolderStore(spark, str(tmp_path / "no raw tables")), inputs)

    assert_rows(
        lifecycle.erase_subjects(spark, source, target),
        ("ae_source1", 1, 1, 0, 1),
        ("demographics", 3, 2, 1, 2),
        ("lab_results", 6, 4, 1, 1),
    )
    remaining_ids = {"b", sha256("b"), sha256("A"), sha256(sha256("b")), None}
    assert read_column_recursively(tmp_path / "target", "usubjid") == remaining_ids
    assert target.read("ae_source1").inputFiles() == original_files
    assert (
        lifecycle.erase_subjects(spark, source, target)
        .filter("n_before != n_after")
        .isEmpty()
    )


def test_large_erasure_list_does_not_shuffle_retained_rows(spark, source_with, target):
    subject_id = (col("id") % 100).cast("string")
    text = sha2(col("id").cast("string"), 512)
    df = spark.range(10_000).select(
        sha2(subject_id, 256).alias("usubjid"), text.alias("text")
    )
    target.write("demographics", df.coalesce(2))
    inputs = {
        lifecycle.SUBJECTS_TO_ERASE: create_df(
            spark, "usubjid string", "1", "2", "never seen"
        )
    }
    source = Overlay(source_with(), inputs)

    def run_erasure():
        report_df = lifecycle.erase_subjects(spark, source, target)
        assert_rows(report_df, ("demographics", 10_000, 9800, 2, 98))

    with settings(spark, LARGE_TABLE_CONF):
        assert 0 < measure_shuffle_bytes(spark, run_erasure) < 10_000 * 128 / 4


@pytest.mark.parametrize("n_words", [1, 16, 1 << 19])
def test_erasure_is_exact_regardless_of_filter_saturation(spark, monkeypatch, n_words):
    monkeypatch.setattr(joins, "FILTER_WORDS", n_words)
    ids = [str(i) for i in range(400)]
    df = create_df(spark, "usubjid string", *[*ids, "", None] * 2)
    with settings(spark, LARGE_TABLE_CONF):
        remaining_df = erasure.remove_subjects(
            df, create_df(spark, "usubjid string", *ids[:200])
        )
        assert_rows(remaining_df, *zip([*ids[200:], "", None] * 2))


def test_erasure_reads_id_list_once_and_copies_each_table_in_one_scan(
    spark, source_with, target
):
    df = spark.range(10_000).select(sha2((col("id") % 100).cast("string"), 256))
    table_names = ["ae_source1", "demographics"]
    target.write_all(dict.fromkeys(table_names, df.toDF("usubjid")))
    erasure_df = session.checkpoint_to_parquet(
        spark.range(5000).selectExpr("string(id % 2) AS usubjid")
    )
    raw_source = source_with(("ae_source1", "usubjid", "encrypt"))
    source = Overlay(raw_source, {lifecycle.SUBJECTS_TO_ERASE: erasure_df})

    def run_erasure():
        report_df = lifecycle.erase_subjects(spark, source, target)
        assert_rows(report_df, *((name, 10_000, 9800, 2, 98) for name in table_names))

    # Each table is counted, checked for subjects to erase, copied and read back.
    min_scanned_rows = 5000 + 2 * (3 * 10_000 + 9800)
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            min_scanned_rows
            <= count_scanned_rows(spark, run_erasure)
            < min_scanned_rows + 100
        )


@pytest.mark.parametrize(
    "n_words, max_lookalikes", [(1, 1000), (16, 1000), (1 << 19, 0), (1, 0)]
)
def test_erasure_preserves_false_positives_nulls_and_duplicates(
    spark, source_with, target, monkeypatch, n_words, max_lookalikes
):
    monkeypatch.setattr(joins, "FILTER_WORDS", n_words)
    monkeypatch.setattr(erasure, "MAX_LOOKALIKES", max_lookalikes)
    ids = [str(i) for i in range(500)]
    erased_ids = list(map(sha256, ids[100:300]))
    retained_ids = [*map(sha256, ids[300:]), "", None]
    target.write(
        "demographics",
        create_df(spark, "usubjid string", *[*erased_ids, *retained_ids] * 2),
    )
    target.write("lab_results", create_df(spark, "usubjid string"))
    erasure_df = create_df(spark, "usubjid string", *[*ids[:300], "", None] * 2)
    source = Overlay(source_with(), {lifecycle.SUBJECTS_TO_ERASE: erasure_df})
    original_scratch_dirs = set(session._scratch_dirs)
    with settings(spark, LARGE_TABLE_CONF):
        report_df = lifecycle.erase_subjects(spark, source, target)
    assert_rows(
        report_df, ("demographics", 804, 404, 200, 200), ("lab_results", 0, 0, 0, 0)
    )
    assert_rows(target.read("demographics"), *zip(retained_ids * 2))
    assert session._scratch_dirs == original_scratch_dirs


def test_merged_table_accepts_new_batches_after_erasure(spark, source_with, target):
    def merge_rows(*rows):
        batch = create_df(
            spark, "result_id long, revision int, lbstat string, usubjid string", *rows
        )
        return merge_lab_batch(
            target, batch, {"usubjid": ["encrypt", "encrypt"]}, bucket_size=10
        )

    merge_rows((1, 1, "FINAL", "a"), (2, 1, "FINAL", "b"), (25, 1, "FINAL", "b"))
    inputs = {lifecycle.SUBJECTS_TO_ERASE: create_df(spark, "usubjid string", "a")}
    lifecycle.erase_subjects(spark, Overlay(source_with(), inputs), target)
    assert_rows(
        merge_rows((25, 2, "FINAL", "b")).select("result_id", "revision"),
        (2, 1),
        (25, 2),
    )
    assert_rows(lifecycle.list_leftovers(spark, target))


def test_erasure_rejects_table_with_unknown_id_masking(spark, source_with, target):
    target.write("unheard_of", create_df(spark, "usubjid string", sha256("a")))
    inputs = {lifecycle.SUBJECTS_TO_ERASE: create_df(spark, "usubjid string", "a")}
    with pytest.raises(ConfigurationError, match="unheard_of"):
        lifecycle.erase_subjects(spark, Overlay(source_with(), inputs), target)


def test_diff_is_exact_across_schema_changes(spark):
    old_rows = [(1, "x", 5), (2, None, 5), (3, "x", 5), (4, None, 5), (5, "x", 5)]
    new_rows = [
        (1, "x", "5", None),
        (2, None, "5", None),
        (3, "x ", "6", None),
        (4, "", "5", 1),
    ]
    diff_df = diff_tables(
        create_df(spark, "id int, b string, a int", *old_rows),
        create_df(
            spark, "id int, b string, a string, c int", *new_rows, (6, None, None, None)
        ),
        ["id"],
    )
    assert_rows(
        diff_df.drop("old", "new"),
        (3, "changed", "a,b"),
        (4, "changed", "b,c"),
        (5, "removed", None),
        (6, "added", None),
    )
