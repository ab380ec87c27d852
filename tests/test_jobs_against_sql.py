"""Compare each job that has a SQL equivalent with DuckDB on sample, edge-case and empty data."""

import pytest

from tests.support import assert_matches_sql, override_tables
from trialveil.plans import (
    audits,
    audits_sql,
    cohort,
    cohort_sql,
    columns,
    columns_sql,
    deidentify,
    deidentify_sql,
    releases,
    releases_sql,
    safety,
    safety_sql,
    subjects,
    subjects_sql,
    unification,
    unification_sql,
)
from trialveil.sources import FolderStore
from trialveil.sources.tables import SUBJECT_TABLES

SQL_BY_JOB = {
    cohort.cohort_summary: cohort_sql.COHORT_METRICS,
    cohort.filter_cohort: cohort_sql.ELDERLY_COHORT,
    cohort.shift_birth_dates: cohort_sql.SHIFTED_BIRTH_DATES,
    cohort.participation_days: cohort_sql.PARTICIPATION_DAYS,
    cohort.baseline_by_arm: cohort_sql.BASELINE_BY_ARM,
    columns.mask_encrypt: columns_sql.HASHED_IDENTIFIERS,
    columns.mask_skew: columns_sql.SHIFTED_SAMPLING_DATES,
    columns.mask_generalize: columns_sql.BANDED_AGES,
    columns.mask_recode: columns_sql.SEX_LABELS,
    columns.mask_redact: columns_sql.REDACTED_REPORTS,
    unification.unify_demographics: unification_sql.UNIFIED_DEMOGRAPHICS,
    unification.unify_demographics_validated: unification_sql.DEMOGRAPHICS_VALIDATION_RESULTS,
    unification.standardize_demographics: unification_sql.STANDARDIZED_DEMOGRAPHICS,
    unification.resolve_column_types: unification_sql.RESOLVED_TYPES,
    unification.unify_adverse_events: unification_sql.UNIFIED_EVENTS,
    unification.unify_adverse_events_widened: unification_sql.WIDENED_EVENTS,
    unification.reconcile_unified_events: unification_sql.EVENT_RECONCILIATION,
    deidentify.deidentify_lenient: deidentify_sql.MASKED_VALUE_COUNTS,
    deidentify.deidentify_strict: deidentify_sql.STRICT_OUTCOMES,
    deidentify.deidentify_all_or_nothing: deidentify_sql.ALL_OR_NOTHING_OUTCOMES,
    releases.study_release: releases_sql.RELEASE_SUMMARY,
    releases.deidentify_demographics: releases_sql.MASKED_DEMOGRAPHICS,
    releases.deidentify_events_strict: releases_sql.STRICTLY_MASKED_EVENTS,
    releases.deidentify_labs_quarantine: releases_sql.LAB_DESTINATIONS,
    releases.labs_relative_days: releases_sql.LAB_RELATIVE_DAYS,
    releases.suppress_small_groups: releases_sql.SUPPRESSED_DEMOGRAPHICS,
    releases.adaptive_age_bands: releases_sql.ADAPTIVE_AGE_BANDS,
    releases.pseudonym_crosswalk: releases_sql.PSEUDONYM_CROSSWALK,
    audits.discover_tables: audits_sql.RULES_PER_TABLE,
    audits.rules_index: audits_sql.RULES_INDEX,
    audits.audit_rules: audits_sql.RULE_DEFECTS,
    audits.rule_coverage_gaps: audits_sql.COVERAGE_GAPS,
    audits.audit_mask_values: audits_sql.BAD_VALUE_COUNTS,
    audits.audit_masked_release: audits_sql.MASKING_EFFECTS,
    audits.audit_masked_links: audits_sql.LINK_CHANGES,
    audits.audit_masked_intervals: audits_sql.INTERVAL_CHANGES,
    audits.free_text_id_leaks: audits_sql.ID_MENTIONS,
    audits.reidentification_risk: audits_sql.RISK_BY_STUDY,
    audits.attribute_disclosure_risk: audits_sql.ARM_DIVERSITY_BY_STUDY,
    subjects.subject_master: subjects_sql.MASTER_RECORDS,
    subjects.source_conflicts: subjects_sql.SOURCE_CONFLICTS,
    subjects.orphan_subjects: subjects_sql.ORPHANS,
    subjects.register_contradictions: subjects_sql.SUBJECT_INCONSISTENCIES,
    subjects.link_rollover_subjects: subjects_sql.LINKED_SUBJECTS,
    safety.latest_event_reports: safety_sql.LATEST_REPORTS,
    safety.event_incidence_by_arm: safety_sql.INCIDENCE_BY_ARM,
    safety.event_rate_by_arm: safety_sql.RATE_BY_ARM,
    safety.masked_lab_means: safety_sql.LAB_MEANS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_tables, job):
    assert_matches_sql(job(spark, any_tables), any_tables, SQL_BY_JOB[job])


@pytest.fixture(scope="module")
def upper_case_ids(spark, odd_tables):
    tables = FolderStore(spark, odd_tables).read_all(SUBJECT_TABLES)
    renamed = {
        name: df.withColumnRenamed("usubjid", "USUBJID") for name, df in tables.items()
    }
    return override_tables(spark, odd_tables, **renamed)


ID_MODULES = {module.__name__ for module in (releases, safety, subjects)}
SUBJECT_ID_JOBS = [job for job in SQL_BY_JOB if job.__module__ in ID_MODULES]
SUBJECT_ID_JOBS += [
    audits.audit_masked_links,
    audits.free_text_id_leaks,
    cohort.baseline_by_arm,
]


@pytest.mark.parametrize("job", SUBJECT_ID_JOBS, ids=lambda job: job.__name__)
def test_id_column_name_is_case_insensitive(spark, odd_tables, upper_case_ids, job):
    result_df = job(spark, upper_case_ids).withColumnRenamed("USUBJID", "usubjid")
    assert_matches_sql(result_df, odd_tables, SQL_BY_JOB[job])
