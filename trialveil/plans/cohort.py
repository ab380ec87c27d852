"""Cohort statistics from the demographics table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trialveil.operators import cohort as operators
from trialveil.operators.cohort import Cohort
from trialveil.operators.frames import explode_records, union_all
from trialveil.operators.subjects import get_current_subjects
from trialveil.sources import Location, open_source, open_target
from trialveil.sources.tables import DEMOGRAPHICS


def cohort_summary(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    cohort: Cohort = Cohort(),
) -> DataFrame:
    """Write participation days, mean age by race, the cohort and its total age; return the metrics.

    The outputs are ``participation``, ``avg_age_by_race``, ``cohort`` and ``cohort_total_age``.
    The source is read once: the first output contains every row, and the others are derived from it.
    """
    store = open_target(spark, target)
    participation_df = store.write(
        "participation",
        operators.with_participation_days(_read_register(spark, source)),
    )
    derived_tables = store.write_all(
        {
            "avg_age_by_race": operators.average_by(participation_df, "race", "age"),
            "cohort": operators.select_cohort(
                participation_df.drop("date_diff"), cohort
            ),
        }
    )
    total_age_df = store.write(
        "cohort_total_age", operators.sum_column(derived_tables["cohort"], "age")
    )
    return union_all(
        [
            _unpivot_metrics(
                derived_tables["avg_age_by_race"],
                {"avg_age": col("avg_age")},
                per_race=True,
            ),
            _unpivot_metrics(derived_tables["cohort"], {"cohort_rows": count("*")}),
            _unpivot_metrics(total_age_df, {"total_age": col("total_age")}),
            _unpivot_metrics(
                participation_df,
                {
                    "date_diff_rows": count("date_diff"),
                    "date_diff_sum": F.sum("date_diff"),
                },
            ),
        ]
    )


def filter_cohort(
    spark: SparkSession, source: Location, cohort: Cohort = Cohort()
) -> DataFrame:
    """Return a cohort, by default Asian subjects older than 70, with shifted birth dates."""
    return operators.select_cohort(_read_register(spark, source), cohort)


def shift_birth_dates(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Shift all birth dates forward five days and write the table as ``shifted_demographics``."""
    shifted_df = operators.shift_date(_read_register(spark, source), "brthdt")
    return open_target(spark, target).write("shifted_demographics", shifted_df)


def participation_days(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the days between the study start and end dates for each demographics record."""
    demographics_df = _read_register(spark, source).select(
        "dm_id", "usubjid", "rfstdtc", "rfendtc"
    )
    return operators.with_participation_days(demographics_df)


def participation_quantiles_approx(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the 5th, 25th, 50th, 75th and 95th percentiles of participation days per study."""
    return operators.participation_quantiles(_read_register(spark, source))


def baseline_by_arm(spark: SparkSession, source: Location) -> DataFrame:
    """Summarise subjects' sex, deaths and age per study and treatment arm, with study totals."""
    subjects_df = get_current_subjects(
        _read_register(spark, source), "studyid", "armcd", "sex", "dthfl", "age"
    )
    return operators.baseline_table(subjects_df)


def _read_register(spark: SparkSession, source: Location) -> DataFrame:
    return open_source(spark, source).read(DEMOGRAPHICS)


def _unpivot_metrics(
    table: DataFrame, metrics: dict[str, Column], per_race: bool = False
) -> DataFrame:
    race = col("race") if per_race else lit(None).cast("string")
    return table.select(
        explode_records(
            {"metric": lit(metric), "race": race, "amount": value.cast("double")}
            for metric, value in metrics.items()
        )
    )
