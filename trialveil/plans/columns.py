"""Jobs that apply a single mask to columns that typically need it, without using the rule table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trialveil.operators.masking import apply_masks
from trialveil.sources import Location, open_source
from trialveil.sources.tables import DEMOGRAPHICS, LAB_RESULTS, PAPER_EVENTS

LAB_MESSAGE_KEYS = ["result_id", "revision"]


def mask_encrypt(spark: SparkSession, source: Location) -> DataFrame:
    """Hash the subject id, name and site in demographics, preserving joins across tables."""
    demographics_df = open_source(spark, source).read(DEMOGRAPHICS)
    return _mask_columns(
        demographics_df, ["dm_id"], "encrypt", ["usubjid", "subjname", "siteid"]
    )


def mask_skew(spark: SparkSession, source: Location) -> DataFrame:
    """Shift lab sampling dates forward five days, preserving each value's date format."""
    return _mask_columns(
        open_source(spark, source).read(LAB_RESULTS),
        LAB_MESSAGE_KEYS,
        "skew",
        ["lbdtc"],
    )


def mask_generalize(spark: SparkSession, source: Location) -> DataFrame:
    """Replace the ages in lab results with ten-year bands."""
    return _mask_columns(
        open_source(spark, source).read(LAB_RESULTS),
        LAB_MESSAGE_KEYS,
        "generalize",
        ["age"],
    )


def mask_recode(spark: SparkSession, source: Location) -> DataFrame:
    """Map the sex codes in demographics to their labels."""
    return _mask_columns(
        open_source(spark, source).read(DEMOGRAPHICS), ["dm_id"], "recode", ["sex"]
    )


def mask_redact(spark: SparkSession, source: Location) -> DataFrame:
    """Redact the reported term, narrative and weight in adverse event reports, preserving nulls."""
    events_df = open_source(spark, source).read(PAPER_EVENTS)
    return _mask_columns(
        events_df, ["ae_id"], "redact", ["aeterm", "narrative", "weight_kg"]
    )


def _mask_columns(
    df: DataFrame, keys: Sequence[str], mask: str, columns: Sequence[str]
) -> DataFrame:
    return apply_masks(
        df.select(*keys, *columns), {column: [mask] for column in columns}
    )
