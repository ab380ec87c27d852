"""Adverse event analysis: latest reports, and incidence and event rates by treatment arm."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff
from pyspark.sql.types import StructType

from trialveil.functions.convert import to_calendar_date
from trialveil.operators.frames import latest_per_key, index_of
from trialveil.operators.joins import lookup_join, null_safe_join
from trialveil.operators.subjects import get_current_subjects, filter_non_empty_ids
from trialveil.operators.unify import SOURCE_TABLE, unify

EVENT_KEY = ["usubjid", "aeseq"]
ARM_KEY = ["studyid", "armcd"]
DAYS_PER_100_YEARS = 36525.0


def get_latest_reports(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the latest report and report count for each event, counting exact duplicates once.

    Ties on ``updated_at`` go to the first source in ``sources``, then to the highest ``ae_id``.
    """
    reports_df = _unify_reports(
        sources,
        "usubjid string, aeseq int, ae_id bigint, aedecod string, aesev string, aeser string, "
        "updated_at timestamp_ntz",
    )
    detail_columns = ["ae_id", "aedecod", "aesev", "aeser", "updated_at"]
    deduplicated_df = (
        reports_df.dropna(subset="aeseq")
        .select(*EVENT_KEY, SOURCE_TABLE, *detail_columns)
        .distinct()
    )
    source_priority = -index_of(list(sources), col(SOURCE_TABLE))
    return latest_per_key(
        deduplicated_df,
        EVENT_KEY,
        ["updated_at", source_priority, "ae_id"],
        count("*").alias("n_reports"),
    )


def incidence_by_arm(
    register_df: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the proportion of subjects per arm with each event on or after their first study day.

    Only the latest onset per subject and term matters, so reports are aggregated before the join.
    """
    subjects_df = get_current_subjects(
        register_df,
        *ARM_KEY,
        to_calendar_date(register_df, "rfstdtc").alias("first_day"),
    )
    affected_df = (
        _unify_reports(sources, "usubjid string, aedecod string, aestdtc date")
        .groupBy("usubjid", "aedecod")
        .agg(F.max("aestdtc").alias("last_onset"))
        .join(subjects_df, "usubjid")
        .filter(col("last_onset") >= col("first_day"))
        .groupBy(*ARM_KEY, "aedecod")
        .agg(count("*").alias("n_affected"))
    )
    arm_sizes_df = subjects_df.groupBy(ARM_KEY).agg(count("*").alias("n_subjects"))
    return null_safe_join(affected_df, arm_sizes_df, ARM_KEY).withColumn(
        "incidence", col("n_affected") / col("n_subjects")
    )


def rate_by_arm(register_df: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each arm's event rate per 100 subject-years, for events with onset during the study."""
    first_day = col("first_day")
    last_day = col("last_day")
    subjects_df = get_current_subjects(
        register_df,
        *ARM_KEY,
        to_calendar_date(register_df, "rfstdtc").alias("first_day"),
        to_calendar_date(register_df, "rfendtc").alias("last_day"),
    ).filter(last_day >= first_day)
    exposure_df = subjects_df.groupBy(ARM_KEY).agg(
        count("*").alias("n_subjects"),
        F.sum(datediff(last_day, first_day) + 1).alias("subject_days"),
    )
    reports_df = _unify_reports(
        sources, "usubjid string, aeseq int, aestdtc date"
    ).dropna(subset="aeseq")
    event_counts_df = (
        lookup_join(reports_df, subjects_df, ["usubjid"], "inner")
        .filter(col("aestdtc").between(first_day, last_day))
        .groupBy(ARM_KEY)
        .agg(count_distinct(*EVENT_KEY).alias("n_events"))
    )
    rate = col("n_events") * DAYS_PER_100_YEARS / col("subject_days")
    return (
        null_safe_join(exposure_df, event_counts_df, ARM_KEY, "left")
        .fillna({"n_events": 0})
        .withColumn("events_per_100_years", rate)
    )


def _unify_reports(sources: Mapping[str, DataFrame], schema_ddl: str) -> DataFrame:
    return filter_non_empty_ids(unify(sources, StructType.fromDDL(schema_ddl)))
