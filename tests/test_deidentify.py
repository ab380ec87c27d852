"""Tests for what the rule-based masking jobs write, skip and report. Ids and names are fake."""

import logging

import pytest
from pyspark.sql.functions import col, concat_ws, left, lit

from tests.support import (
    RULE_SCHEMA,
    assert_rows,
    collect_row_counts,
    sha256,
    create_df,
    with_failing_task,
    override_tables,
)
from trialveil.errors import (
    ConfigurationError,
    DataQualityError,
    ReadError,
    TargetIsSourceError,
    WriteError,
)
from trialveil.functions.masks import DEFAULT_MASKS, Mask, standard_masks
from trialveil.operators.masking import MaskRule, apply_masks, run_strict_check
from trialveil.operators.rules import clean_rules, collect_rules
from trialveil.plans import audits, deidentify, releases
from trialveil.sources import FolderStore, Overlay
from trialveil.sources.catalog import TABLES_SCHEMA, with_derived_catalog

PEOPLE_SCHEMA = "usubjid string, sex string, name string"
RULES = [(f"sdtm.{name}", "SEX", "recode") for name in "abc"] + [
    ("a", "name", "redact")
]


@pytest.fixture
def trial(spark, tmp_path):
    """Return a factory for a source of four overridable tables: three with rules, one without."""

    def build(rules=RULES, **overrides):
        tables = dict.fromkeys(
            "abcd", create_df(spark, PEOPLE_SCHEMA, ("s1", "F", "Ann Example"))
        )
        inputs = (
            tables | overrides | {"mask_rules": create_df(spark, RULE_SCHEMA, *rules)}
        )
        return with_derived_catalog(
            override_tables(spark, str(tmp_path / "source"), **inputs)
        )

    return build


@pytest.fixture
def bad_table(spark):
    return create_df(
        spark,
        PEOPLE_SCHEMA,
        ("s1", "F", None),
        ("s2", "female", None),
        ("s3", None, None),
    )


def test_rules_are_cleaned_and_ordered_by_name(spark):
    rules = [("sdtm.sdtm.t", "A", "skew"), ("t", "a", "encrypt"), ("t", "a", "skew")]
    ignored = [("t", None, "skew"), (None, "a", "skew")]
    cleaned = clean_rules(
        create_df(spark, RULE_SCHEMA, *rules, *ignored, ("SDTM.t", "a", "other"))
    )
    assert collect_rules(cleaned) == {
        "t": {"a": ("encrypt", "skew", "skew")},
        "SDTM.t": {"a": ("other",)},
    }


def test_masks_are_chained_in_place_and_invalid_rules_are_skipped(spark):
    df = create_df(spark, "Day string, kept int, `a.b` int", ("1/1/20", 7, 42))
    rules = {
        "day": ["skew", "skew"],
        "kept": ["shuffle"],
        "a.b": ["generalize"],
        "x": ["redact"],
    }
    masked = apply_masks(df, rules)
    assert masked.columns == df.columns
    assert_rows(masked, ("11/01/20", 7, "40-49"))


def test_rules_can_reference_custom_masks(spark):
    masks = {**DEFAULT_MASKS, "initial": Mask(lambda value, _: left(value, lit(1)))}
    assert_rows(
        apply_masks(create_df(spark, "n string", "Ann"), {"n": ["initial"]}, masks),
        ("A",),
    )


def test_strict_check_validates_input_of_each_chained_mask(spark):
    df = create_df(spark, "sex string, age string", ("M", "4"), ("F", "old"))
    result = run_strict_check(df, {"sex": ["recode", "recode"], "age": ["generalize"]})
    assert (result.n_rows, result.n_bad_rows) == (2, 2)
    assert result.bad_values == {
        MaskRule("sex", "recode"): 2,
        MaskRule("age", "generalize"): 1,
    }


def test_lenient_run_writes_tables_with_rules_and_logs_skipped_tables(
    spark, trial, bad_table, target, caplog
):
    source = trial([*RULES, ("b", "phone", "redact")], b=bad_table, c=bad_table)
    with caplog.at_level(logging.INFO, "trialveil"):
        deidentify.deidentify_lenient(spark, source, target)
    assert target.names() == ["a", "b", "c"]
    assert_rows(
        target.read("b"), ("s1", "Female", None), ("s2", None, None), ("s3", None, None)
    )
    assert "table d has no rules" in caplog.text
    assert "table b has no column phone" in caplog.text
    assert "'sex': 'Female'" in caplog.text
    assert "Ann Example" not in caplog.text


def test_strict_run_stops_at_first_invalid_table(spark, trial, bad_table, target):
    target.write_all(dict.fromkeys("bc", create_df(spark, "earlier int", 1)))
    with pytest.raises(
        DataQualityError, match="table 'b': column 'sex' has 2 values"
    ) as exc_info:
        deidentify.deidentify_strict(
            spark, trial(b=bad_table), target, raise_on_defect=True
        )
    assert_rows(
        exc_info.value.result,
        ("a", "written", 1, None),
        ("b", "failed", 0, 2),
        ("c", "not_reached", 0, None),
        ("d", "skipped", 0, None),
    )
    assert_rows(target.read("a"), ("s1", "Female", ""))
    assert_rows(target.read("b").union(target.read("c")), (1,), (1,))


def test_strict_run_fails_on_missing_column(spark, trial, target, caplog):
    outcomes = deidentify.deidentify_strict(
        spark, trial([("a", "phone", "shuffle")]), target
    )
    assert ("a", "failed", 0, 0) in collect_row_counts(outcomes)
    assert "column 'phone' has a rule but is missing" in caplog.text
    assert target.names() == []


def test_strict_run_requires_rules_and_readable_tables(spark, trial, target, tmp_path):
    def make_source(*names):
        catalog = create_df(
            spark, TABLES_SCHEMA, *(("newdata", name, "VIEW") for name in names)
        )
        return Overlay(trial([("gone", "x", "redact")]), {"catalog_tables": catalog})

    failures = [
        (str(tmp_path / "nothing"), ReadError, "mask_rules"),
        (trial(rules=[]), ConfigurationError, "no masking rules"),
        (make_source(), ConfigurationError, "no tables"),
        (make_source("gone"), ReadError, "gone"),
    ]
    for source, error, message in failures:
        with pytest.raises(error, match=message):
            deidentify.deidentify_strict(spark, source, target)


def test_all_or_nothing_writes_only_when_every_table_is_valid(
    spark, trial, bad_table, target
):
    deidentify.deidentify_all_or_nothing(spark, trial(c=bad_table), target)
    assert target.names() == []
    deidentify.deidentify_all_or_nothing(spark, trial(), target)
    assert target.names() == ["a", "b", "c"]


def test_resume_reprocesses_only_unfinished_tables_and_tables_with_changed_rules(
    spark, trial, target, monkeypatch
):
    def failing_write(name, df, original_write=target.write):
        return original_write(name, with_failing_task(df) if name == "c" else df)

    with monkeypatch.context() as patch, pytest.raises(WriteError):
        patch.setattr(target, "write", failing_write)
        deidentify.deidentify_resumable(spark, trial(), target)
    assert not target.exists("c")
    original_fingerprint = target.fingerprint("a")

    updated_source = trial([*RULES, ("b", "name", "redact")])
    report = deidentify.deidentify_resumable(spark, updated_source, target)
    assert_rows(
        report.select("table_name", "finished_in"), ("a", 1), ("b", 2), ("c", 2)
    )
    assert target.fingerprint("a") == original_fingerprint
    assert_rows(target.read("b"), ("s1", "Female", ""))


def test_resume_detects_changed_source_or_salt(spark, trial, target, tmp_path):
    raw_store = FolderStore(spark, str(tmp_path / "raw"))
    people = trial().read("a")
    rules = create_df(
        spark, RULE_SCHEMA, *((name, "usubjid", "encrypt") for name in "ab")
    )
    raw_store.write_all({"a": people, "b": people, "mask_rules": rules})

    def run(salt):
        source = with_derived_catalog(raw_store)
        masks = standard_masks(salt)
        report = deidentify.deidentify_resumable(spark, source, target, masks=masks)
        return report.drop("n_subjects")

    run("pepper")
    raw_store.write("b", people.union(people))
    assert_rows(
        run("pepper"), ("a", 1, 1, sha256("peppers1")), ("b", 2, 2, sha256("peppers1"))
    )
    assert_rows(
        run("chili"), ("a", 3, 1, sha256("chilis1")), ("b", 3, 2, sha256("chilis1"))
    )
    assert "chili" not in str(target.read(deidentify.PROGRESS_TABLE).collect())


def test_sampling_writes_nothing_if_any_table_has_no_rules(spark, trial_of, target):
    rules = [
        "table_name, column_name, transformations",
        ("demographics", "usubjid", "encrypt"),
    ]
    with pytest.raises(ConfigurationError, match="ae_source1"):
        releases.sample_masked_subjects(spark, trial_of(mask_rules=rules), target)
    assert target.names() == []


def test_rejects_same_location_for_masked_and_raw_tables(spark, trial, target):
    source = trial()
    with pytest.raises(TargetIsSourceError):
        deidentify.deidentify_lenient(spark, source, source.location + "/")
    with pytest.raises(TargetIsSourceError):
        releases.deidentify_labs_quarantine(spark, source, target, quarantine=target)


def test_any_validation_failure_rejects_entire_table(spark, trial, bad_table, target):
    assert releases.deidentify_events_strict(
        spark, trial(b=bad_table), target, "b"
    ).isEmpty()
    assert releases.deidentify_events_strict(spark, trial(), target, "d").isEmpty()
    assert target.names() == []


def test_quarantine_isolates_raw_rows_without_data_loss(
    spark, odd_tables, target, tmp_path
):
    quarantine = FolderStore(spark, str(tmp_path / "quarantine"))
    releases.deidentify_labs_quarantine(spark, odd_tables, target, quarantine)
    raw = FolderStore(spark, odd_tables).read("lab_results")
    released = target.read("lab_results")
    quarantined = quarantine.read("quarantined_lab_results")
    key = ["result_id", "revision"]
    assert target.names() == ["lab_results"]
    assert collect_row_counts(released.select(key)) + collect_row_counts(
        quarantined.select(key)
    ) == collect_row_counts(raw.select(key))
    assert quarantined.drop("bad_columns").exceptAll(raw).isEmpty()


def test_study_release_contains_only_masked_tables(spark, small_sample, target):
    releases.study_release(spark, small_sample, target)
    assert target.names() == [
        "masked_adverse_events",
        "masked_demographics",
        "release_summary",
    ]
    for name in target.names()[:2]:
        assert (
            target.read(name).filter(~col("usubjid").rlike("^[0-9a-f]{64}$")).isEmpty()
        )
    free_text = concat_ws("", "aeterm", "reporter", "narrative")
    assert target.read("masked_adverse_events").filter(free_text != "").isEmpty()


def test_rule_audit_reports_empty_rules_and_catalog(spark, trial):
    source = Overlay(
        trial(rules=[]), {"catalog_tables": create_df(spark, TABLES_SCHEMA)}
    )
    issues = audits.audit_rules(spark, source).select("issue", "n_rules")
    assert_rows(issues, ("no_rules", 0), ("no_tables", 0))


def test_link_audit_detects_double_hashed_and_unhashed_ids(spark, trial, bad_table):
    hash_rules = [
        (name, "usubjid", "encrypt") for name in ("demographics", "a", "b", "b")
    ]
    source = trial([*RULES, *hash_rules], a=bad_table, demographics=trial().read("a"))
    links = audits.audit_masked_links(spark, source)
    assert_rows(links, ("a", 3, 1, 1), ("b", 1, 1, 0), ("c", 1, 1, 0))
