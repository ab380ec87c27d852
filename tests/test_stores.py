"""Tests for the Parquet, CSV and embedded database stores."""

import csv
import uuid
from datetime import date

import pytest

from tests.support import assert_rows, collect_row_counts, create_df
from trialveil.errors import ConfigurationError, TargetIsSourceError, WriteError
from trialveil.plans.cohort import cohort_summary
from trialveil.sources import CsvStore, folder
from trialveil.sources.catalog import list_catalog_tables, with_derived_catalog

# Synthetic strings that expose quoting and escaping bugs.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " a ",
        "null",
        "\\N",
        '"',
        '""',
        'a"b',
        "a,b",
        "\\",
        'a\\"',
        "#x",
        "\t",
    ),
    *(
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "\ufeffx",
        "Ünï ☃ \U0001f600",
        "x" * 100_000,
    ),
]


def test_write_rejects_overwriting_its_source_table(spark, target):
    stored_df = target.write("t", create_df(spark, "a int", 1))
    with pytest.raises(TargetIsSourceError):
        target.write("t", stored_df.groupBy("a").count())


def test_overwritten_table_is_readable_as_plain_parquet(spark, target, tmp_path):
    for value in (1, 2):
        target.write("t", create_df(spark, "a int", value))
    assert_rows(spark.read.parquet(str(tmp_path / "target/t")), (2,))
    assert set(tmp_path.rglob("*.parquet")) == set(tmp_path.glob("target/t/*.parquet"))


def test_overwrite_keeps_backup_of_data_from_another_run(spark, target, monkeypatch):
    target.write("t", create_df(spark, "a int", 1))
    monkeypatch.setattr(folder, "OWN_MARK", "_run-later")
    assert_rows(target.write("t", create_df(spark, "a int", 2)), (2,))
    assert_rows(spark.read.parquet(*target.leftovers()), (1,))


def test_crash_between_renames_preserves_existing_table(spark, target, monkeypatch):
    target.write("t", create_df(spark, "a int", 1))

    def failing_move(path, new_path, original_move=target._files.move):
        if path.startswith(folder.STAGING):
            raise OSError("staged crash")
        original_move(path, new_path)

    monkeypatch.setattr(target._files, "move", failing_move)
    with pytest.raises(WriteError):
        target.write("t", create_df(spark, "a int", 2))
    assert_rows(target.read("t"), (1,))


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_hidden", "all*"])
def test_write_rejects_unsafe_table_names(spark, target, name):
    with pytest.raises(ConfigurationError):
        target.write(name, spark.range(1))


def test_csv_export_is_partitioned_by_study_with_headers_and_schema(spark, tmp_path):
    df = create_df(
        spark, "studyid string, n int", ("S1", 1), ("007", 2), ("", 3), (None, 4)
    )
    stored_df = CsvStore(spark, str(tmp_path), folder_per="studyid").write("t", df)
    assert collect_row_counts(stored_df) == collect_row_counts(df)
    (csv_file,) = tmp_path.glob("t/studyid_folder=S1/*.csv")
    assert csv_file.read_text() == "studyid,n\nS1,1\n"
    assert list(csv_file.parents[1].glob("_schema*.json"))


def test_derives_catalog_from_stored_tables(spark, target):
    target.write("t", create_df(spark, "id bigint, at timestamp_ntz, n int"))
    store = with_derived_catalog(target)
    assert list_catalog_tables(store) == ["t"]
    types_df = store.read("catalog_columns").select("column_name", "data_type")
    assert_rows(types_df, ("id", "bigint"), ("at", "timestamp"), ("n", "integer"))
