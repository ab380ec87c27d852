"""Deterministic subject-level sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from trialveil.operators.frames import union_with_label
from trialveil.operators.joins import lookup_join
from trialveil.operators.subjects import filter_non_empty_ids, get_registered_ids

HASH_BUCKETS = 2**32


def is_sampled(subject_id: Column, fraction: float, seed: int) -> Column:
    """Return true for about ``fraction`` of all ids, based only on a hash of the id and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {fraction}")
    bucket = pmod(xxhash64(lit(seed).cast("bigint"), subject_id), lit(HASH_BUCKETS))
    return bucket < fraction * HASH_BUCKETS


def sample_by_subject(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return the rows of sampled subjects. Sampling is consistent across tables without a join."""
    return filter_non_empty_ids(df).filter(is_sampled(col("usubjid"), fraction, seed))


def filter_registered_subjects(df: DataFrame, register: DataFrame) -> DataFrame:
    """Return the rows whose subject id is in the register."""
    return lookup_join(df, get_registered_ids(register), ["usubjid"], "left_semi")


def count_rows_per_subject(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per subject id, with one count column named after each table."""
    ids = union_with_label(
        {name: df.select("usubjid") for name, df in tables.items()}, "table_name"
    )
    return ids.groupBy("usubjid").agg(
        *(count_if(col("table_name") == name).alias(name) for name in tables)
    )
