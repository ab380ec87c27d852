"""Reports that profile masking inputs and outputs. Each needs one scan per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from trialveil.functions.logic import total
from trialveil.functions.masks import DEFAULT_MASKS, Masks
from trialveil.functions.text import is_non_empty, named
from trialveil.operators.frames import (
    unpivot_columns,
    explode_records,
    union_table_reports,
    with_placeholder_rows,
)
from trialveil.operators.masking import (
    apply_masks,
    invalid_value_flags,
    resolve_mask_chains,
)
from trialveil.operators.rules import COLUMN_KEY, TableRules

Tables = Mapping[str, DataFrame]
RulesByTable = Mapping[str, TableRules]


def count_invalid_values(
    spark: SparkSession,
    tables: Tables,
    rules: RulesByTable,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Count total rows and invalid raw values for each rule whose input can be invalid."""
    counts = {}
    for name, df in tables.items():
        records = [
            {
                "column_name": lit(column),
                "transformations": lit(mask),
                "n_rows": count("*"),
                "n_bad": count_if(is_invalid),
            }
            for (column, mask), is_invalid in invalid_value_flags(
                df, rules[name], masks
            ).items()
        ]
        if records:
            counts[name] = df.agg(explode_records(records))
    schema = "column_name string, transformations string, n_rows bigint, n_bad bigint"
    return union_table_reports(spark, counts, schema)


def count_masked_values(
    spark: SparkSession,
    masked_tables: Tables,
    rules: RulesByTable,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Count rows per value, including null, for each masked column in ``masked_tables``."""
    counts = {
        name: unpivot_columns(df, list(chains)).groupBy("column_name", "value").count()
        for name, df in masked_tables.items()
        if (chains := resolve_mask_chains(df, rules[name], masks))
    }
    report = union_table_reports(
        spark, counts, "column_name string, value string, count bigint"
    )
    return report.withColumnsRenamed({"value": "masked_value", "count": "n_rows"})


def count_non_null_values(
    spark: SparkSession,
    masked_tables: Tables,
    rules: RulesByTable,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Count total rows and non-null values for each masked column in ``masked_tables``."""
    counts = {}
    for name, df in masked_tables.items():
        records = [
            {
                "column_name": lit(column),
                "n_rows": count("*"),
                "n_values": count(named(column)),
            }
            for column in resolve_mask_chains(df, rules[name], masks)
        ]
        if records:
            counts[name] = df.agg(explode_records(records))
    return union_table_reports(
        spark, counts, "column_name string, n_rows bigint, n_values bigint"
    )


def summarize_masking_effects(
    spark: SparkSession,
    tables: Tables,
    rules: RulesByTable,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Report unchanged values, nulled values and cardinality loss per masked column of raw tables."""
    chains = {
        name: resolve_mask_chains(df, rules[name], masks) for name, df in tables.items()
    }
    changes = union_table_reports(
        spark,
        {
            name: _count_value_changes(tables[name], rules[name], masks)
            for name in tables
            if chains[name]
        },
        "column_name string, before string, after string, n_rows bigint",
    )
    before = col("before")
    after = col("after")
    n_rows = col("n_rows")
    per_masked_value = (
        with_placeholder_rows(changes, chains)
        .groupBy(*COLUMN_KEY, "after")
        .agg(
            total(n_rows, where=is_non_empty(before)).alias("n_filled"),
            total(n_rows, where=is_non_empty(before) & (before == after)).alias(
                "n_unchanged"
            ),
            count(before).alias("distinct_before"),
        )
    )
    return per_masked_value.groupBy(COLUMN_KEY).agg(
        F.sum("n_filled").alias("n_filled"),
        F.sum("n_unchanged").alias("n_unchanged"),
        total(col("n_filled"), where=after.isNull()).alias("n_nulled"),
        F.sum("distinct_before").alias("distinct_before"),
        count(after).alias("distinct_after"),
    )


def _count_value_changes(df: DataFrame, rules: TableRules, masks: Masks) -> DataFrame:
    """Count rows per distinct value of each masked column, with its raw and masked forms as strings.

    Values are aggregated before masking, so each distinct value is masked only once.
    """
    names = list(resolve_mask_chains(df, rules, masks))
    columns = [named(name) for name in names]
    # Each aggregated row is non-null in at most one of the columns.
    column_name = coalesce(*(when(named(name).isNotNull(), name) for name in names))
    value = array_max(array(*(column.cast("string") for column in columns)))
    # Spark eliminates a mask's common subexpressions only in a projection, and only if they are
    # always evaluated. So use array_max instead of coalesce, and keep the filter above the aggregate.
    raw_counts = (
        df.groupingSets([[column] for column in columns], *columns)
        .agg(when(column_name.isNotNull(), count("*")).alias("_n_rows"))
        .dropna(subset="_n_rows")
        .withColumns({"_column": column_name, "_before": value})
    )
    changes = apply_masks(raw_counts, rules, masks).select(
        "_column", "_before", value, "_n_rows"
    )
    return changes.toDF("column_name", "before", "after", "n_rows")
