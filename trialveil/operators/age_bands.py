"""Adaptive age bands that are as narrow as each group's size allows.

Implements median partitioning on one attribute; see LeFevre, DeWitt and Ramakrishnan, "Mondrian
multidimensional k-anonymity" (2006). To avoid skew, it runs on a histogram with one row per group
and age, so a site with a third of all subjects costs no more than any other.

Within a group, rows are ranked by age starting at 1. A band covers the rank interval
``(start, end]``, and a histogram row's ``rank`` is the cumulative row count through its age.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from trialveil.operators.disclosure import MIN_CLASS_SIZE
from trialveil.operators.frames import union_all
from trialveil.operators.joins import lookup_join
from trialveil.session import checkpoint, get_shuffle_partitions

# Consecutive median splits share one shuffle, so run several between checkpoints.
HALVINGS_PER_CHECKPOINT = 12


def with_adaptive_bands(
    df: DataFrame, group_cols: Sequence[str], min_size: int = MIN_CLASS_SIZE
) -> DataFrame:
    """Add each row's age band bounds (``age_low``, ``age_high``) and band size (``n_in_band``).

    Within each group, bands are split at their median age as long as both sides have at least
    ``min_size`` rows. Rows with a null age, or in a group smaller than ``min_size``, get nulls.
    """
    if min_size < 1:
        raise ValueError(f"the least band size must be positive, not {min_size}")
    histogram_df = df.dropna(subset="age").groupBy(*group_cols, "age").count()
    group_window = Window.partitionBy(*group_cols)
    bands_df = _repartition_by_group(histogram_df, group_cols).select(
        *group_cols,
        "age",
        F.sum("count").over(group_window.orderBy("age")).alias("rank"),
        lit(0).cast("bigint").alias("start"),
        F.sum("count").over(group_window).alias("end"),
    )
    lookup_df = _split_until_converged(
        bands_df.filter(col("end") >= min_size), group_cols, min_size
    )
    return lookup_join(df, lookup_df, [*group_cols, "age"], null_safe=True)


def _split_until_converged(
    bands_df: DataFrame, group_cols: Sequence[str], min_size: int
) -> DataFrame:
    """Split bands until none can be split, excluding converged bands after each checkpoint."""
    band_window = Window.partitionBy(*group_cols, "start")
    band_cols = {
        "age_low": F.min("age").over(band_window),
        "age_high": F.max("age").over(band_window),
        "n_in_band": col("end") - col("start"),
    }
    split_at_median = _make_median_split(group_cols, min_size)
    converged_dfs = []
    while True:
        for _ in range(HALVINGS_PER_CHECKPOINT):
            bands_df = split_at_median(bands_df)
        bands_df = checkpoint(bands_df.withColumns(band_cols))
        converged_dfs.append(
            bands_df.filter(~col("halved")).select(*group_cols, "age", *band_cols)
        )
        active_df = bands_df.filter(col("halved"))
        if active_df.isEmpty():
            return union_all(converged_dfs)
        bands_df = _repartition_by_group(active_df, group_cols)


def _repartition_by_group(
    histogram_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Repartition by group. An explicit count stops Spark from coalescing the work into a few tasks."""
    return histogram_df.repartition(
        get_shuffle_partitions(histogram_df.sparkSession), *group_cols
    )


def _make_median_split(
    group_cols: Sequence[str], min_size: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that splits each band after its median age.

    A band is split only if both sides have at least ``min_size`` rows.
    """
    rank = col("rank")
    start = col("start")
    end = col("end")
    split_rank = col("cut")
    band_window = Window.partitionBy(*group_cols, "start")
    median_rank = F.min(when(2 * rank >= start + end, rank)).over(band_window)
    can_split = least(split_rank - start, end - split_rank) >= min_size
    split_cols = {
        "start": when(can_split & (rank > split_rank), split_rank).otherwise(start),
        "end": when(can_split & (rank <= split_rank), split_rank).otherwise(end),
        "halved": can_split,
    }
    return lambda bands_df: bands_df.withColumn("cut", median_rank).withColumns(
        split_cols
    )
