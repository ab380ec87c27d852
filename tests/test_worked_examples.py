"""Job tests on small synthetic inputs, with results computed by hand from the intended behavior."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows, sha256
from trialveil.plans import audits, cohort, releases, safety, subjects

RULE_COLUMNS = "table_name, column_name, transformations"


def test_shift_birth_dates(spark, trial_of):
    birth_dates = [date(2020, 2, 25), date(1999, 12, 30), date(1900, 1, 1), None]
    source = trial_of(demographics=["brthdt, age", *((dob, 7) for dob in birth_dates)])
    expected_dates = [date(2020, 3, 1), date(2000, 1, 4), date(1900, 1, 6), None]
    shifted_df = cohort.shift_birth_dates(spark, source).select("brthdt", "age")
    assert_rows(shifted_df, *((dob, 7) for dob in expected_dates))


def test_only_the_cohort_has_shifted_birth_dates(spark, trial_of, target):
    dob = date(1950, 1, 30)
    source = trial_of(
        demographics=["brthdt, age, race", (dob, 71, "Asian"), (dob, 70, "Asian")]
    )
    cohort.cohort_summary(spark, source, target)
    assert_rows(target.read("cohort").select("brthdt", "age"), (date(1950, 2, 4), 71))
    assert_rows(target.read("participation").select("brthdt"), (dob,), (dob,))
    assert_rows(target.read("avg_age_by_race"), ("Asian", 70.5))
    assert_rows(target.read("cohort_total_age"), (71,))


def test_participation_days(spark, trial_of):
    cases = {
        ("2021-03-01T23:00", "2021-03-03T01:00"): 2,
        (" 2020 ", "2020-3"): 60,
        ("2021-1-9", "2021-01-02"): -7,
        ("2021-02-30", "2021-03-03"): None,
        ("1/3/21", None): None,
    }
    days_df = cohort.participation_days(
        spark, trial_of(demographics=["rfstdtc, rfendtc", *cases])
    )
    assert_rows(
        days_df.drop("dm_id", "usubjid"), *((*period, n) for period, n in cases.items())
    )


def test_baseline_by_arm(spark, trial_of):
    demographics = [
        "usubjid, studyid, armcd, sex, dthfl, age",
        ("a", "S", "B", "M", "Y", 99),
        ("a", "S", "A", "F", None, 20),
        ("b", "S", "A", "m", "Y", 30),
        ("c", "S", None, "M", "y", 70),
        ("", "S", "A", "F", "Y", 1),
    ]
    assert_rows(
        cohort.baseline_by_arm(spark, trial_of(demographics=demographics)),
        ("arm", "S", "A", 2, 1, 0, 1, 25.0, 25.0, math.sqrt(50)),
        ("arm", "S", None, 1, 0, 1, 0, 70.0, 70.0, None),
        ("study", "S", None, 3, 1, 1, 1, 40.0, 30.0, math.sqrt(700)),
    )


def test_labs_relative_days(spark, trial_of):
    demographics = ["usubjid, rfstdtc", ("a", "2000-01-01"), ("a", "2021-03")]
    labs = [
        ("a", "1/3/21"),
        ("a", "27-Feb-2021"),
        ("a", "9999-12-31"),
        ("A", "1/3/21"),
        ("", None),
    ]
    source = trial_of(demographics=demographics, lab_results=["usubjid, lbdtc", *labs])
    assert_rows(
        releases.labs_relative_days(spark, source).select("pseudonym", "relative_day"),
        *((sha256("a"), day) for day in (0, -2, None)),
        (sha256("A"), None),
        (None, None),
    )


@pytest.fixture
def classes_of_five_four_and_one(trial_of):
    records = [("F", age, "A") for age in (70, 71, 72, 73, 79)]
    records += [(sex, 75, arm) for sex, arm in zip(["f", "U", None, ""], "AAAB")] + [
        ("F", 80, "A")
    ]
    rows = (("S", "NOR", *record) for record in records)
    return trial_of(demographics=["studyid, country, sex, age, armcd", *rows])


def test_suppress_small_groups(spark, classes_of_five_four_and_one):
    released_df = releases.suppress_small_groups(spark, classes_of_five_four_and_one)
    actual_df = released_df.select("country", "sex", "age_band", "suppressed")
    assert_rows(
        actual_df,
        *[("NOR", "Female", "70-79", False)] * 5,
        *[(None, None, None, True)] * 5,
    )


def test_reidentification_risk(spark, classes_of_five_four_and_one):
    risk_df = audits.reidentification_risk(spark, classes_of_five_four_and_one)
    assert_rows(risk_df, ("S", 10, 3, 1, 1, 5, 0.3))


def test_attribute_disclosure_risk(spark, classes_of_five_four_and_one):
    risk_df = audits.attribute_disclosure_risk(
        spark, classes_of_five_four_and_one, min_size=4
    )
    assert_rows(risk_df, ("S", 9, 2, 1, 5, 8 / 9))


def test_adaptive_age_bands(spark, trial_of):
    ages_by_site = {1: [*range(1, 20), None], 2: [30] * 6 + [40] * 4, 3: [50] * 4}
    rows = ((site, age) for site in ages_by_site for age in ages_by_site[site])
    bands_df = releases.adaptive_age_bands(
        spark, trial_of(demographics=["siteid, age", *rows])
    )
    assert_rows(
        bands_df.drop("dm_id"),
        *[(1, 5, 5), (6, 10, 5), (None, None, None)] * 5,
        *[(11, 19, 9)] * 9,
        *[(30, 40, 10)] * 10,
    )


def test_pseudonym_crosswalk(spark, trial_of):
    source = trial_of(
        dm_source2=["usubjid", "a", "a", "a ", ""], lab_results=["usubjid", "a", None]
    )
    crosswalk_df = releases.pseudonym_crosswalk(spark, source)
    assert_rows(crosswalk_df, (sha256("a"), "a", 2, 3), (sha256("a "), "a ", 1, 1))


@pytest.fixture
def ruled_catalog(trial_of):
    rules = [
        ("sdtm.a", "ID", "encrypt"),
        ("sdtm.sdtm.a", "id", "encrypt"),
        ("a", "Day", "encrypt"),
        ("a", "id", "redact"),
        ("b", "id", "Encrypt"),
        ("SDTM.c", "id", "skew"),
        ("c", None, "skew"),
    ]
    tables = [("newdata", "a"), ("newdata", "b"), ("newdata", "c"), ("NEWDATA", "d")]
    return trial_of(
        mask_rules=[RULE_COLUMNS, *rules],
        catalog_tables=["table_schema, table_name", *tables],
        catalog_columns=[
            "table_schema, table_name, column_name",
            *((*t, "id") for t in tables),
        ],
    )


def test_discover_tables(spark, ruled_catalog):
    tables_df = audits.discover_tables(spark, ruled_catalog)
    assert_rows(tables_df, ("a", 4, True), ("b", 1, True), ("c", 0, False))


def test_rules_index(spark, ruled_catalog):
    assert_rows(
        audits.rules_index(spark, ruled_catalog),
        ("a", "encrypt", "day,id,id", 3),
        ("a", "redact", "id", 1),
        ("b", "Encrypt", "id", 1),
        ("SDTM.c", "skew", "id", 1),
    )


def test_rule_coverage_gaps(spark, ruled_catalog):
    gaps_df = audits.rule_coverage_gaps(spark, ruled_catalog)
    expected_gap = ("id", "encrypt,redact", 1)
    assert_rows(gaps_df, ("b", *expected_gap, True), ("c", *expected_gap, False))


@pytest.fixture
def labs_with_bad_values(trial_of):
    rules = [
        ("sex", "recode"),
        ("sex", "redact"),
        ("age", "generalize"),
        ("lbdtc", "skew"),
    ]
    labs = [
        ("M", "41", "1/1/21"),
        ("m", "45", "2021-01"),
        (None, "", ""),
        ("F", ">89", None),
    ]
    return trial_of(
        mask_rules=[
            RULE_COLUMNS,
            *(("lab_results", *rule) for rule in [*rules, ("gone", "skew")]),
        ],
        lab_results=["sex, age, lbdtc", *labs],
    )


def test_audit_mask_values(spark, labs_with_bad_values):
    counts_df = audits.audit_mask_values(spark, labs_with_bad_values).drop("table_name")
    assert_rows(
        counts_df,
        ("sex", "recode", 4, 2),
        ("age", "generalize", 4, 2),
        ("lbdtc", "skew", 4, 1),
    )


def test_audit_masked_release(spark, labs_with_bad_values):
    audit_df = audits.audit_masked_release(spark, labs_with_bad_values).drop(
        "table_name"
    )
    assert_rows(
        audit_df,
        ("sex", 3, 0, 1, 3, 1),
        ("age", 3, 0, 1, 4, 1),
        ("lbdtc", 2, 1, 0, 3, 2),
    )


def test_audit_masked_intervals(spark, trial_of):
    end_dates = ["2021-03-09", "2021-03-09T10:00", "2021-04", None]
    rules = [("demographics", "rfstdtc", "skew"), ("demographics", "rfendtc", "skew")]
    source = trial_of(
        mask_rules=[RULE_COLUMNS, *rules, ("ae_source1", "aeendtc", "redact")],
        demographics=[
            "rfstdtc, rfendtc",
            *(("2021-03-01", end_date) for end_date in end_dates),
        ],
        ae_source1=["aestdtc, aeendtc", (date(2021, 1, 1), date(2021, 1, 2))],
    )
    intervals_df = audits.audit_masked_intervals(spark, source)
    assert_rows(intervals_df, ("demographics", 3, 1, 2, 0), ("ae_source1", 1, 0, 0, 1))


@pytest.fixture
def disagreeing_sources(trial_of):
    columns = "usubjid, sex, age, armcd, siteid"
    source1_rows = [
        ("a", "M", None, "", 7),
        ("a", "F", None, None, 7),
        ("", "M", 1, "X", 1),
    ]
    return trial_of(
        dm_source1=[columns, *source1_rows],
        dm_source2=[columns, ("a", "A", Decimal("45.5"), None, 7)],
        dm_source3=[
            columns,
            ("a", "", "45", "PBO", "007"),
            ("b", None, None, None, None),
        ],
    )


def test_subject_master(spark, disagreeing_sources):
    master_df = subjects.subject_master(spark, disagreeing_sources)
    actual_df = master_df.drop("ageu", "dthdt", "dthfl", "arm")
    assert_rows(
        actual_df, ("a", "F", 45.5, "PBO", 7, 3, 4), ("b", None, None, None, None, 1, 1)
    )


def test_source_conflicts(spark, disagreeing_sources):
    assert_rows(
        subjects.source_conflicts(spark, disagreeing_sources), ("a", "sex", 3, 2)
    )


def test_orphan_subjects(spark, trial_of):
    source = trial_of(
        demographics=["usubjid", "T-1", "t-1", "", "-"],
        ae_source2=["usubjid", "T-1", " t1", " t1", "T-2"],
        lab_results=["usubjid", "", None, " "],
    )
    assert_rows(
        subjects.orphan_subjects(spark, source),
        ("ae_source2", " t1", 2, "T-1"),
        ("ae_source2", "T-2", 1, None),
        *(("lab_results", subject_id, 1, None) for subject_id in ("", None, " ")),
    )


def test_register_contradictions(spark, trial_of):
    subject_row = ("a", "S", 1, "F", "2021-03-01", "2021-03-09")
    labs = [("a", 1, "F", "1/3/21"), ("a", 2, "M", "28/2/21"), ("a", 2, "?", "10/3/21")]
    source = trial_of(
        demographics=["usubjid, studyid, siteid, sex, rfstdtc, rfendtc", subject_row],
        lab_results=[
            "usubjid, siteid, sex, lbdtc",
            *labs,
            ("unknown", 2, "M", "1/1/99"),
        ],
    )
    counts_df = subjects.register_contradictions(spark, source)
    assert_rows(counts_df, ("lab_results", "S", 3, 2, 1, 1, 1))


def test_latest_event_reports(spark, trial_of):
    old = datetime(2020, 1, 1)
    new = datetime(2021, 1, 1)
    columns = "ae_id, usubjid, aeseq, updated_at"
    source = trial_of(
        ae_source1=[
            columns,
            *[(1, "a", 1, old)] * 2,
            (2, "a", 2, new),
            (3, "a", 2, new),
        ],
        ae_source2=[columns, (1, "a", 1, new), (9, "a", 2, new), (5, "a", None, new)],
        ae_source3=[columns, (7, "a", 1, None), (8, "", 1, new)],
    )
    latest_df = safety.latest_event_reports(spark, source)
    actual_df = latest_df.select("aeseq", "source_table", "ae_id", "n_reports")
    assert_rows(actual_df, (1, "ae_source2", 1, 3), (2, "ae_source1", 3, 3))


@pytest.fixture
def arm_with_events(trial_of):
    periods = {
        "a": ("2021-03-01", "2021-03-10"),
        "b": ("2021-03", "2021-03-15"),
        "c": (None, None),
    }
    reports = [
        ("a", 1, "Rash", "2021-03-01"),
        ("a", 1, "Rash", "2021-03-02"),
        ("a", 2, "Rash", "2021-03-11"),
        ("b", 1, "Rash", "2021-02-28"),
        ("b", 2, None, "2021-03-15T23:00"),
        ("c", 1, "Rash", "2021-03-05"),
    ]
    subject_rows = (
        (subject_id, "S", "A", *period) for subject_id, period in periods.items()
    )
    return trial_of(
        demographics=["usubjid, studyid, armcd, rfstdtc, rfendtc", *subject_rows],
        ae_source3=["usubjid, aeseq, aedecod, aestdtc", *reports],
    )


def test_event_incidence_by_arm(spark, arm_with_events):
    incidence_df = safety.event_incidence_by_arm(spark, arm_with_events)
    assert_rows(
        incidence_df, ("S", "A", "Rash", 1, 3, 1 / 3), ("S", "A", None, 1, 3, 1 / 3)
    )


def test_event_rate_by_arm(spark, arm_with_events):
    assert_rows(
        safety.event_rate_by_arm(spark, arm_with_events), ("S", "A", 2, 25, 2, 2922.0)
    )


def test_masked_lab_means(spark, trial_of):
    labs = [
        *[(1, 1, "FINAL", "a", "100"), (1, 2, "CORRECTED", "a", " 4.5")] * 2,
        *[(2, 1, "FINAL", "a", "100"), (2, 2, "CANCELLED", "a", "100")],
        *[
            (3, 1, None, "b", "-1.5"),
            (4, 1, "FINAL", "b", "<5"),
            (5, 1, "FINAL", "B", "100"),
        ],
    ]
    source = trial_of(
        demographics=["usubjid, armcd, age", ("a", "A", 40), ("b", "A", 49)],
        lab_results=["result_id, revision, lbstat, usubjid, lborres", *labs],
    )
    assert_rows(safety.masked_lab_means(spark, source), ("A", "40-49", None, 3, 2, 1.5))
