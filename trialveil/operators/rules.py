"""Clean, summarize and validate the rule table, which maps table columns to masks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    lower,
    replace,
    size,
    when,
)

from trialveil.functions.masks import DEFAULT_MASKS, Masks
from trialveil.functions.text import join_sorted
from trialveil.session import collect_metadata

# The schema prefix that rule authors put before table names.
TABLE_PREFIX = "sdtm."

RULE_COLUMNS = ["table_name", "column_name", "transformations"]
COLUMN_KEY = ["table_name", "column_name"]

# Rules for one table: maps each lower-cased column name to its transformations, in execution order.
TableRules = Mapping[str, Sequence[str]]


def clean_rules(raw_rules_df: DataFrame, prefix: str = TABLE_PREFIX) -> DataFrame:
    """Drop incomplete rules, remove ``prefix`` from table names and lower-case column names."""
    return raw_rules_df.dropna(subset=RULE_COLUMNS).select(
        replace("table_name", lit(prefix), lit("")).alias("table_name"),
        lower("column_name").alias("column_name"),
        "transformations",
    )


def collect_rules(rules_df: DataFrame) -> dict[str, TableRules]:
    """Collect cleaned rules to the driver, grouped by table, for building query plans.

    The rule table is unordered, so each column's transformations are sorted alphabetically.
    Duplicates are kept.
    """
    rules_by_table = {}
    for table, column, transformation in sorted(
        collect_metadata(rules_df.select(RULE_COLUMNS))
    ):
        table_rules = rules_by_table.setdefault(table, {})
        table_rules[column] = (*table_rules.get(column, ()), transformation)
    return rules_by_table


def index_rules(rules_df: DataFrame) -> DataFrame:
    """List the columns to mask per table and transformation, keeping duplicates."""
    return rules_df.groupBy("table_name", "transformations").agg(
        join_sorted(collect_list("column_name")).alias("column_names"),
        count("*").alias("n_rules"),
    )


def count_rules_per_table(tables_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count the rules for each listed table and flag whether a masking run would process it."""
    return (
        tables_df.select("table_name")
        .join(rules_df, "table_name", "left")
        .groupBy("table_name")
        .agg(count("transformations").alias("n_rules"))
        .withColumn("will_mask", col("n_rules") > 0)
    )


def find_rule_defects(
    raw_rules_df: DataFrame,
    tables_df: DataFrame,
    columns_df: DataFrame,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Validate the raw rule table against a schema's tables and columns, returning all defects.

    Each rule reports the first issue that applies: ``unknown_table``, ``missing_column``,
    ``unknown_transformation``, ``repeated_rule`` or ``several_masks``. Additional rows report
    ``table_without_rules``, ``incomplete_rule`` (rules containing a null), ``no_rules`` and
    ``no_tables``.
    """
    rules_df = clean_rules(raw_rules_df)
    tables_df = tables_df.select("table_name")
    n_rules = count("*").alias("n_rules")
    incomplete_df = raw_rules_df.filter(concat(*RULE_COLUMNS).isNull())
    general_issues = {
        "table_without_rules": tables_df.join(rules_df, "table_name", "left_anti"),
        "incomplete_rule": incomplete_df.agg(n_rules).filter(col("n_rules") > 0),
        "no_rules": rules_df.agg(n_rules).filter(col("n_rules") == 0),
        "no_tables": tables_df.agg(n_rules).filter(col("n_rules") == 0),
    }
    defects_df = _find_defective_rules(rules_df, tables_df, columns_df, masks)
    for issue, issue_df in general_issues.items():
        labelled_df = issue_df.withColumn("issue", lit(issue))
        defects_df = defects_df.unionByName(labelled_df, allowMissingColumns=True)
    return defects_df.fillna({"n_rules": 0})


def find_coverage_gaps(
    rules_df: DataFrame, columns_df: DataFrame, masks: Masks = DEFAULT_MASKS
) -> DataFrame:
    """Find unmasked columns that share a name with a masked column in another table.

    ``released`` is true if the column's table has rules, so a lenient run would write it unmasked.
    """
    columns_df = columns_df.select(COLUMN_KEY)
    masked_columns_df = rules_df.filter(_is_known_mask(masks)).join(
        columns_df, COLUMN_KEY, "left_semi"
    )
    mask_usage_df = masked_columns_df.groupBy("column_name").agg(
        join_sorted(collect_set("transformations")).alias("masks_elsewhere"),
        size(collect_set("table_name")).cast("bigint").alias("n_masked_tables"),
    )
    tables_with_rules_df = rules_df.select(
        "table_name", lit(True).alias("released")
    ).distinct()
    return (
        columns_df.join(masked_columns_df, COLUMN_KEY, "left_anti")
        .join(mask_usage_df, "column_name")
        .join(tables_with_rules_df, "table_name", "left")
        .fillna({"released": False})
        .select(*COLUMN_KEY, "masks_elsewhere", "n_masked_tables", "released")
    )


def _find_defective_rules(
    rules_df: DataFrame, tables_df: DataFrame, columns_df: DataFrame, masks: Masks
) -> DataFrame:
    n_column_masks = count_if(_is_known_mask(masks)).over(
        Window.partitionBy(COLUMN_KEY)
    )
    issue = (
        when(col("has_table").isNull(), "unknown_table")
        .when(col("has_column").isNull(), "missing_column")
        .when(~_is_known_mask(masks), "unknown_transformation")
        .when(col("n_rules") > 1, "repeated_rule")
        .when(n_column_masks > 1, "several_masks")
    )
    return (
        rules_df.groupBy(RULE_COLUMNS)
        .agg(count("*").alias("n_rules"))
        .join(tables_df.withColumn("has_table", lit(True)), "table_name", "left")
        .join(
            columns_df.select(*COLUMN_KEY, lit(True).alias("has_column")),
            COLUMN_KEY,
            "left",
        )
        .select(issue.alias("issue"), *RULE_COLUMNS, "n_rules")
        .filter(col("issue").isNotNull())
    )


def _is_known_mask(masks: Masks) -> Column:
    return col("transformations").isin(list(masks))
