"""Check that masking preserves the join keys and date intervals that analysts rely on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from trialveil.functions.convert import to_calendar_date
from trialveil.functions.logic import total
from trialveil.functions.masks import DEFAULT_MASKS, Masks
from trialveil.functions.text import is_non_empty
from trialveil.operators.frames import union_table_reports
from trialveil.operators.mask_reports import RulesByTable, Tables
from trialveil.operators.masking import apply_masks
from trialveil.operators.rules import TableRules


def count_link_changes(
    tables: Tables,
    rules: RulesByTable,
    register_df: DataFrame,
    register_rules: TableRules,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Count the rows in each table whose id joins to the register before and after masking.

    Links break when the two sides mask the id differently, e.g. because of a duplicate rule. Rows
    are pre-aggregated by id before each join to avoid skew from high-volume subjects or blanked ids.
    """
    counts_df = union_table_reports(
        register_df.sparkSession,
        {name: _id_counts(df, rules[name], masks) for name, df in tables.items()},
        "before string, after string, count bigint",
    )
    register_ids_df = _id_counts(register_df, register_rules, masks)
    n_rows = col("count")
    return (
        counts_df.join(
            _registered_id_lookup(register_ids_df, "before"), "before", "left"
        )
        .groupBy("table_name", "after", "linked_before")
        .agg(F.sum(n_rows).alias("count"))
        .join(
            _registered_id_lookup(register_ids_df, "after").distinct(), "after", "left"
        )
        .groupBy("table_name")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            total(n_rows, where=col("linked_before")).alias("n_linked_before"),
            total(n_rows, where=col("linked_after")).alias("n_linked_after"),
        )
    )


def count_interval_changes(
    spark: SparkSession,
    tables: Tables,
    rules: RulesByTable,
    intervals: Mapping[str, tuple[str, str]],
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Count the date intervals in each table that masking preserves, changes or makes null.

    An interval changes when only one endpoint is shifted, e.g. when the other has a time component.
    """
    reports = {}
    for name, (start_column, end_column) in intervals.items():
        df = tables[name]
        masked_df = apply_masks(
            df.withColumn("_days", _days_between(df, start_column, end_column)),
            rules[name],
            masks,
        )
        days_before = col("_days")
        days_after = _days_between(masked_df, start_column, end_column)
        reports[name] = masked_df.filter(days_before.isNotNull()).agg(
            count("*").alias("n_intervals"),
            count_if(days_after == days_before).alias("n_kept"),
            count_if(days_after != days_before).alias("n_changed"),
            count_if(days_after.isNull()).alias("n_lost"),
        )
    schema_ddl = "n_intervals bigint, n_kept bigint, n_changed bigint, n_lost bigint"
    return union_table_reports(spark, reports, schema_ddl)


def _id_counts(df: DataFrame, rules: TableRules, masks: Masks) -> DataFrame:
    counts_df = df.groupBy("usubjid").count().withColumn("before", col("usubjid"))
    masked_df = apply_masks(counts_df, {"usubjid": rules.get("usubjid", ())}, masks)
    return masked_df.select("before", col("usubjid").alias("after"), "count")


def _registered_id_lookup(register_ids_df: DataFrame, id_column: str) -> DataFrame:
    linked_flag = lit(True).alias(f"linked_{id_column}")
    return register_ids_df.filter(is_non_empty(col(id_column))).select(
        id_column, linked_flag
    )


def _days_between(df: DataFrame, start_column: str, end_column: str) -> Column:
    return datediff(
        to_calendar_date(df, end_column), to_calendar_date(df, start_column)
    )
