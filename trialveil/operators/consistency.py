"""Consistency checks of subject attributes in event and lab records against the register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from trialveil.functions.convert import to_calendar_date
from trialveil.functions.masks import recode
from trialveil.operators.joins import lookup_join
from trialveil.operators.subjects import get_current_subjects, filter_non_empty_ids
from trialveil.operators.unify import SOURCE_TABLE


def count_contradictions(records: DataFrame, register: DataFrame) -> DataFrame:
    """Count registered subjects' rows and their conflicts with the register, per source and study.

    ``records`` must have ``source_table``, ``usubjid``, ``siteid``, ``sex`` and ``day``. A missing
    value on either side does not count as a conflict.
    """
    subjects = get_current_subjects(
        register,
        "studyid",
        col("siteid").alias("registered_site"),
        col("sex").alias("registered_sex"),
        to_calendar_date(register, "rfstdtc").alias("first_day"),
        to_calendar_date(register, "rfendtc").alias("last_day"),
    )
    checks = {
        "n_other_site": col("siteid") != col("registered_site"),
        "n_other_sex": recode(col("sex")) != recode(col("registered_sex")),
        "n_before_study": col("day") < col("first_day"),
        "n_after_study": col("day") > col("last_day"),
    }
    counts = (count_if(is_conflict).alias(name) for name, is_conflict in checks.items())
    return (
        lookup_join(filter_non_empty_ids(records), subjects, ["usubjid"], "inner")
        .groupBy(SOURCE_TABLE, "studyid")
        .agg(count("*").alias("n_rows"), *counts)
    )
