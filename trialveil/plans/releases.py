"""Masked releases of specific tables, and the crosswalk from pseudonyms to subject IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from trialveil.functions.logic import total
from trialveil.functions.masks import DEFAULT_MASKS, Masks, encrypt
from trialveil.functions.text import has_column
from trialveil.operators import labs, sampling, scrubbing
from trialveil.operators.age_bands import with_adaptive_bands
from trialveil.operators.disclosure import MIN_CLASS_SIZE, suppress_small_classes
from trialveil.operators.frames import union_all
from trialveil.operators.masking import (
    apply_masks,
    run_strict_check,
    split_invalid_rows,
)
from trialveil.operators.subjects import build_crosswalk
from trialveil.operators.unify import SOURCE_TABLE
from trialveil.plans import unification
from trialveil.plans.deidentify import (
    EXAMPLE_SALT,
    validate_salt,
    report_defects,
    write_masked,
)
from trialveil.plans.inputs import check_has_rules, load_rules, load_table_rules
from trialveil.session import map_concurrently
from trialveil.sources import Location, open_source, open_target
from trialveil.sources.tables import (
    DEMOGRAPHICS,
    LAB_RESULTS,
    MAIN_EVENTS,
    PAPER_EVENTS,
    SUBJECT_TABLES,
)

RELEASE_READERS = {
    "masked_demographics": unification.read_unified_demographics,
    "masked_adverse_events": unification.read_unified_events,
}

# Masking rules for a study release. Each applies to whichever unified tables have the column.
RELEASE_RULES = {
    "usubjid": ["encrypt"],
    "siteid": ["encrypt"],
    "sex": ["recode"],
    "age": ["generalize"],
    "dthdt": ["skew"],
    "aestdtc": ["skew"],
    "aeendtc": ["skew"],
    "aedtc": ["skew"],
    "aeterm": ["redact"],
    "reporter": ["redact"],
    "narrative": ["redact"],
}

# Columns, in any table that has them, that supply the identifiers to scrub from narratives.
ID_COLUMNS = ("usubjid", "prior_usubjid")
NAME_COLUMNS = ("subjname", "invnam", "reporter")

# Maps each sampled table to its row count column in the result.
SAMPLED_TABLES = {
    DEMOGRAPHICS: "demographics_rows",
    MAIN_EVENTS: "event_rows",
    LAB_RESULTS: "lab_rows",
}


def study_release(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Build a release from raw sources: unify, mask, write, and summarize the masked tables.

    Writes ``masked_demographics``, ``masked_adverse_events`` and ``release_summary``, and returns
    the summary. Each source is read once, and no unmasked intermediate data is persisted.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target, apart_from=[source_store])

    def unify_and_mask(table_name: str) -> DataFrame:
        unified_df = RELEASE_READERS[table_name](source_store).drop(SOURCE_TABLE)
        return target_store.write(
            table_name, apply_masks(unified_df, RELEASE_RULES, masks)
        )

    demographics, events = map_concurrently(spark, unify_and_mask, RELEASE_READERS)
    return target_store.write(
        "release_summary", _summarize_release(demographics, events)
    )


def deidentify_demographics(
    spark: SparkSession,
    source: Location,
    masks: Masks = DEFAULT_MASKS,
    require_rules: bool = False,
) -> DataFrame:
    """Return the demographics table with its masking rules applied in lenient mode."""
    source_store = open_source(spark, source)
    return apply_masks(
        source_store.read(DEMOGRAPHICS),
        load_table_rules(source_store, DEMOGRAPHICS, require_rules),
        masks,
    )


def deidentify_events_strict(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    table: str = MAIN_EVENTS,
    masks: Masks = DEFAULT_MASKS,
    raise_on_defect: bool = False,
) -> DataFrame:
    """Mask, write and return one event table, provided it passes strict validation.

    Missing rules, a rule for a missing column, or any invalid value leaves the target untouched and
    the result empty. The defect is logged, and raised as ``DataQualityError`` if
    ``raise_on_defect`` is set.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target, apart_from=[source_store])
    events_df = source_store.read(table)
    rules = load_table_rules(source_store, table)
    check_result = run_strict_check(events_df, rules, masks)
    if check_result.defects:
        empty_df = apply_masks(events_df.filter(lit(False)), rules, masks)
        return report_defects({table: check_result}, empty_df, raise_on_defect)
    return write_masked(target_store, table, events_df, rules, masks)


def deidentify_labs_quarantine(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    quarantine: Location | None = None,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Mask and release valid lab rows, and quarantine invalid rows with their failure reasons.

    Writes ``lab_results`` to ``target`` and ``quarantined_lab_results`` to ``quarantine``.
    Quarantined rows are unmasked and must be stored separately from the release. Returns the
    destination of each row, without exposing raw values.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target, apart_from=[source_store])
    quarantine_store = open_target(spark, quarantine, apart_from=[target_store])
    rules = load_table_rules(source_store, LAB_RESULTS, required=target is not None)
    valid_df, invalid_df = split_invalid_rows(
        source_store.read(LAB_RESULTS), rules, masks
    )
    write_tasks = [
        lambda: target_store.write(LAB_RESULTS, valid_df),
        lambda: quarantine_store.write(f"quarantined_{LAB_RESULTS}", invalid_df),
    ]
    released_df, quarantined_df = map_concurrently(
        spark, lambda task: task(), write_tasks
    )

    key_columns = ["result_id", "revision"]
    value_columns = ["usubjid", "sex", "age", "lbdtc"]
    quarantined_report_df = quarantined_df.select(
        *key_columns, lit("quarantined").alias("destination"), "bad_columns"
    )
    released_report_df = released_df.select(
        *key_columns, lit("released").alias("destination"), *value_columns
    )
    return quarantined_report_df.unionByName(
        released_report_df, allowMissingColumns=True
    )


def deidentify_labs_salted(
    spark: SparkSession,
    source: Location,
    salt: str = EXAMPLE_SALT,
    max_shift: int = 365,
    band_width: int = 5,
    top_age: int = 90,
) -> DataFrame:
    """Mask lab results with a salted hash, a per-subject date shift and top-coded age bands.

    Unlike the default masks, this cannot be undone by hashing guessed IDs or subtracting five days.
    """
    validate_salt(salt)
    labs_df = open_source(spark, source).read(LAB_RESULTS)
    masked_df = labs.mask_with_salt(labs_df, salt, max_shift, band_width, top_age)
    return masked_df.select("result_id", "revision", "usubjid", "age", "lbdtc")


def labs_relative_days(spark: SparkSession, source: Location) -> DataFrame:
    """Replace lab collection dates with days since the subject's first day in the study."""
    tables = open_source(spark, source).read_all([LAB_RESULTS, DEMOGRAPHICS])
    pseudonym = encrypt(col("usubjid")).alias("pseudonym")
    relative_days_df = labs.with_relative_day(tables[LAB_RESULTS], tables[DEMOGRAPHICS])
    return relative_days_df.select(
        "result_id", "revision", pseudonym, "lbtestcd", "relative_day"
    )


def scrub_narratives(
    spark: SparkSession, source: Location, masks: Masks = DEFAULT_MASKS
) -> DataFrame:
    """Scrub known identifiers from event narratives, leaving the rest of the text readable.

    Subject IDs from any table are pseudonymized regardless of case or hyphenation. Tokens from
    subject, investigator and reporter names are replaced with a placeholder. Dates are shifted, or
    redacted if they cannot be shifted. Anything else, such as a relative's name, is left unchanged,
    so the result requires manual review before release.
    """
    tables = open_source(spark, source).read_all(SUBJECT_TABLES)

    def union_column_values(columns: tuple[str, ...]) -> DataFrame:
        matches = [
            (df, c) for df in tables.values() for c in columns if has_column(df, c)
        ]
        return union_all(
            df.select(col(column).alias("value")) for df, column in matches
        )

    registered_ids_df = tables[DEMOGRAPHICS].select("usubjid")
    lookup_df = scrubbing.build_identifier_lookup(
        registered_ids_df,
        union_column_values(ID_COLUMNS),
        union_column_values(NAME_COLUMNS),
    )
    narratives_df = tables[PAPER_EVENTS].select("ae_id", col("narrative").alias("text"))
    return scrubbing.scrub(
        narratives_df, ["ae_id"], lookup_df, masks
    ).withColumnRenamed("text", "narrative")


def suppress_small_groups(
    spark: SparkSession, source: Location, min_size: int = MIN_CLASS_SIZE
) -> DataFrame:
    """Mask demographics, suppressing country, race, sex and age band for small groups."""
    return suppress_small_classes(
        open_source(spark, source).read(DEMOGRAPHICS), min_size
    )


def adaptive_age_bands(
    spark: SparkSession, source: Location, min_size: int = MIN_CLASS_SIZE
) -> DataFrame:
    """Assign each demographics row the narrowest age band ``min_size`` allows per site and sex."""
    demographics_df = open_source(spark, source).read(DEMOGRAPHICS)
    banded_df = with_adaptive_bands(demographics_df, ["siteid", "sex"], min_size)
    return banded_df.select("dm_id", "age_low", "age_high", "n_in_band")


def sample_masked_subjects(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    share: float = 0.1,
    seed: int = 42,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Write a masked test dataset containing all rows for a fraction of the registered subjects.

    Sampling is deterministic: reruns and new data never change whether a subject is selected.
    Nothing is written to ``target`` unless all three tables have masking rules. Returns each
    sampled subject's pseudonym and row counts.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target, apart_from=[source_store])
    rules_by_table = load_rules(source_store)
    for table_name in SAMPLED_TABLES:
        check_has_rules(
            table_name, rules_by_table.get(table_name, {}), required=target is not None
        )
    tables = source_store.read_all(SAMPLED_TABLES)
    samples = {
        table_name: sampling.sample_by_subject(df, share, seed)
        for table_name, df in tables.items()
    }

    def write_sample(table_name: str) -> None:
        df = samples[table_name]
        if table_name != DEMOGRAPHICS:
            df = sampling.filter_registered_subjects(df, samples[DEMOGRAPHICS])
        target_store.write(
            table_name, apply_masks(df, rules_by_table.get(table_name, {}), masks)
        )

    map_concurrently(spark, write_sample, samples)
    counts_df = sampling.count_rows_per_subject(samples).filter(col(DEMOGRAPHICS) > 0)
    masked_df = apply_masks(counts_df, {"usubjid": ["encrypt"]}, masks)
    return masked_df.withColumnsRenamed({"usubjid": "pseudonym", **SAMPLED_TABLES})


def pseudonym_crosswalk(
    spark: SparkSession, source: Location, vault: Location | None = None, salt: str = ""
) -> DataFrame:
    """Write the crosswalk that maps each pseudonym to its subject ID, for safety follow-up.

    It allows re-identification, so ``vault`` must be access-restricted and separate from any
    release.
    """
    tables = open_source(spark, source).read_all(SUBJECT_TABLES)
    return open_target(spark, vault).write(
        "pseudonym_crosswalk", build_crosswalk(tables, salt)
    )


def _summarize_release(demographics: DataFrame, events: DataFrame) -> DataFrame:
    """Count rows, subjects and reports by sex and age band, pre-aggregating both join inputs."""
    subject_counts_df = demographics.groupBy(
        "usubjid", "sex", col("age").alias("age_band")
    ).count()
    report_counts_df = events.groupBy("usubjid").agg(
        count("*").alias("n_reports"), count_if(col("aeser") == "Y").alias("n_serious")
    )
    return (
        subject_counts_df.join(report_counts_df, "usubjid", "left")
        .groupBy("sex", "age_band")
        .agg(
            F.sum("count").alias("n_rows"),
            count("usubjid").alias("n_subjects"),
            total(col("n_reports")).alias("n_reports"),
            total(col("n_serious")).alias("n_serious"),
        )
    )
