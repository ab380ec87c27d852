"""Cohort selection and baseline statistics from the subject register."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_add,
    datediff,
    grouping,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from trialveil.functions.convert import to_calendar_date
from trialveil.functions.logic import total
from trialveil.functions.masks import SHIFT_DAYS
from trialveil.operators.frames import explode_records

PERCENTILES = (5, 25, 50, 75, 95)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


@dataclass(frozen=True)
class Cohort:
    """Cohort criteria: an exact match on race and an exclusive lower bound on age."""

    race: str = "Asian"
    older_than: int = 70

    def includes(self) -> Column:
        """Return the cohort membership predicate, which can be null if age or race is null."""
        return (col("age") > self.older_than) & (col("race") == self.race)


def shift_date(df: DataFrame, column: str, days: int = SHIFT_DAYS) -> DataFrame:
    """Replace a date column with its values shifted by ``days``."""
    return df.withColumn(column, date_add(to_calendar_date(df, column), days))


def select_cohort(register: DataFrame, cohort: Cohort = Cohort()) -> DataFrame:
    """Return the cohort's rows with shifted birth dates. The filter is pushed down to the scan."""
    return shift_date(register.filter(cohort.includes()), "brthdt")


def average_by(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Average ``value_col`` per ``group_col`` as ``avg_<value_col>``, including the null group."""
    return df.groupBy(group_col).agg(avg(value_col).alias(f"avg_{value_col}"))


def sum_column(df: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` into one row as ``total_<value_col>``; null if there are no values."""
    return df.agg(F.sum(value_col).alias(f"total_{value_col}"))


def with_participation_days(register: DataFrame) -> DataFrame:
    """Add ``date_diff``, the calendar days between a subject's study start and end dates."""
    days = datediff(
        to_calendar_date(register, "rfendtc"), to_calendar_date(register, "rfstdtc")
    )
    return register.withColumn("date_diff", days)


def participation_quantiles(
    register: DataFrame, pcts: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of participation days. Each task shuffles one small sketch per study."""
    fractions = [pct / 100 for pct in pcts]
    quantiles = (
        with_participation_days(register)
        .groupBy("studyid")
        .agg(
            F.count("date_diff").alias("n_rows"),
            percentile_approx("date_diff", fractions, QUANTILE_ACCURACY).alias("days"),
        )
    )
    records = (
        {"pct": lit(pct), "n_rows": col("n_rows"), "approx_days": col("days")[index]}
        for index, pct in enumerate(pcts)
    )
    return quantiles.filter(col("n_rows") > 0).select(
        "studyid", explode_records(records)
    )


def summarize_by_race(register: DataFrame, cohort: Cohort = Cohort()) -> DataFrame:
    """Return row count, mean age, cohort size and cohort total age per race. Supports streaming."""
    return register.groupBy("race").agg(
        F.count("*").alias("n_rows"),
        avg("age").alias("avg_age"),
        count_if(cohort.includes()).alias("cohort_rows"),
        F.sum(when(cohort.includes(), col("age"))).alias("total_age"),
    )


def baseline_table(subjects: DataFrame) -> DataFrame:
    """Summarize sex, deaths and age per study arm (scope ``arm``) and per study (scope ``study``).

    Subjects are pre-aggregated into a small histogram by year of age. The exact median is computed
    from that histogram, so no task has to hold all of a study's subjects.
    """
    counts = {
        "n_subjects": F.count("*"),
        "n_female": count_if(col("sex") == "F"),
        "n_male": count_if(col("sex") == "M"),
        "n_deaths": count_if(col("dthfl") == "Y"),
    }
    histogram = subjects.groupingSets(
        [["studyid", "armcd", "age"], ["studyid", "age"]], "studyid", "armcd", "age"
    ).agg(
        when(grouping("armcd") == 1, "study").otherwise("arm").alias("scope"),
        F.count("age").alias("n_aged"),
        *(count.alias(name) for name, count in counts.items()),
    )

    group_cols = ["scope", "studyid", "armcd"]
    group_window = Window.partitionBy(group_cols)
    age = col("age").cast("double")
    frequency = col("n_aged")
    ranked = histogram.withColumns(
        {
            "rank": F.sum(frequency).over(group_window.orderBy("age")),
            "size": F.sum(frequency).over(group_window),
            "age_sum": F.sum(age * frequency).over(group_window),
        }
    )
    mean = try_divide("age_sum", "size")
    median_low = F.min(when(2 * col("rank") >= col("size"), age))
    median_high = F.min(when(2 * col("rank") > col("size"), age))
    squared_deviations = F.sum(frequency * (age - mean) * (age - mean))
    return ranked.groupBy(group_cols).agg(
        *(total(col(name)).alias(name) for name in counts),
        F.max(mean).alias("avg_age"),
        ((median_low + median_high) / 2).alias("median_age"),
        sqrt(try_divide(squared_deviations, F.sum(frequency) - 1)).alias("sd_age"),
    )
