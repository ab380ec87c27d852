"""Laboratory results: current revisions, date de-identification, means and data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, datediff, try_divide

from trialveil.functions import masks
from trialveil.functions.convert import to_calendar_date
from trialveil.functions.numbers import plain_decimal
from trialveil.operators.frames import latest_per_key
from trialveil.operators.joins import lookup_join
from trialveil.operators.subjects import get_current_subjects

CANCELLED = "CANCELLED"


def is_cancelled() -> Column:
    """Check whether a raw revision cancels its result. False for any other status or null."""
    return col("lbstat").eqNullSafe(CANCELLED)


def get_current_results(labs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` of each result's latest revision, unless that revision cancels it."""
    revisions = labs.select(
        "result_id", "revision", is_cancelled().alias("_cancelled"), *columns
    )
    latest = latest_per_key(revisions, ["result_id"], ["revision"])
    return latest.filter(~col("_cancelled")).drop("_cancelled")


def means_by_arm_and_age(labs: DataFrame, register: DataFrame) -> DataFrame:
    """Average the current results of each test by arm and age band, joining on pseudonym.

    Results are pre-aggregated per subject and test. This removes skew from subjects with many
    results before the join and leaves far fewer ids to hash.
    """
    pseudonym = masks.encrypt(col("usubjid"))
    result = plain_decimal(col("lborres")).alias("result")
    per_subject = (
        get_current_results(labs, "usubjid", "lbtestcd", result)
        .groupBy("usubjid", "lbtestcd")
        .agg(
            count("*").alias("n_results"),
            count("result").alias("n_numeric"),
            F.sum("result").alias("result_sum"),
        )
        .withColumn("usubjid", pseudonym)
    )
    age_band = masks.generalize(col("age"), register.schema["age"].dataType)
    subjects = get_current_subjects(register, "armcd", "age").select(
        pseudonym.alias("usubjid"), "armcd", age_band.alias("age_band")
    )
    return (
        per_subject.join(subjects, "usubjid")
        .groupBy("armcd", "age_band", "lbtestcd")
        .agg(
            F.sum("n_results").alias("n_results"),
            count("*").alias("n_subjects"),
            try_divide(F.sum("result_sum"), F.sum("n_numeric")).alias("mean_result"),
        )
    )


def with_relative_day(labs: DataFrame, register: DataFrame) -> DataFrame:
    """Replace ``lbdtc`` with ``relative_day``, where day 0 is the subject's study start date."""
    start_dates = get_current_subjects(
        register, to_calendar_date(register, "rfstdtc").alias("_first_day")
    )
    relative_day = datediff(masks.skewable_date(col("lbdtc")), "_first_day")
    joined = lookup_join(labs, start_dates, ["usubjid"])
    return joined.withColumn("relative_day", relative_day).drop("lbdtc", "_first_day")


def mask_with_salt(
    labs: DataFrame, salt: str, max_shift: int, band_width: int, age_cap: int
) -> DataFrame:
    """Mask results with salted id hashes, top-coded age bands and dates shifted back per subject.

    All of a subject's dates are shifted by the same offset, preserving the intervals between them.
    """
    subject_id = col("usubjid")
    shift = masks.subject_shift_days(subject_id, salt, max_shift)
    return labs.withColumns(
        {
            "usubjid": masks.encrypt(subject_id, salt),
            "age": masks.generalize(
                col("age"), labs.schema["age"].dataType, band_width, age_cap
            ),
            "lbdtc": date_sub(masks.skewable_date(col("lbdtc")), shift),
        }
    )


def daily_quality(labs: DataFrame) -> DataFrame:
    """Count values that strict masking rejects, per received date and lab. Supports streaming."""
    return labs.groupBy(
        col("received_at").cast("date").alias("received_day"), "lbnam"
    ).agg(
        count("*").alias("n_rows"),
        count_if(masks.is_invalid_code(col("sex"))).alias("bad_recode"),
        count_if(masks.is_bad_date(col("lbdtc"))).alias("bad_date"),
        count_if(masks.is_bad_number(col("age"))).alias("bad_age"),
    )
