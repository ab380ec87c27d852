"""Read-only audits of masking rules, source data and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trialveil.functions.masks import DEFAULT_MASKS, Masks
from trialveil.functions.text import has_column
from trialveil.operators import mask_reports, release_checks, rule_suggestions, rules
from trialveil.operators.disclosure import (
    MIN_CLASS_SIZE,
    diversity_by_study,
    risk_by_study,
)
from trialveil.operators.frames import union_with_label
from trialveil.operators.free_text import count_id_mentions
from trialveil.operators.profile import profile_columns
from trialveil.plans.inputs import read_rules, load_listed_table_rules
from trialveil.sources import Location, open_source
from trialveil.sources.catalog import (
    filter_by_schema,
    list_catalog_tables,
    collect_table_names,
)
from trialveil.sources.tables import (
    CATALOG_COLUMNS,
    CATALOG_TABLES,
    DEMOGRAPHICS,
    EVENT_SOURCES,
    LAB_RESULTS,
    MASK_RULES,
    PAPER_EVENTS,
    SOURCE_SCHEMA,
)

# Start and end columns of the interval that analysts measure in each table.
INTERVALS = {
    DEMOGRAPHICS: ("rfstdtc", "rfendtc"),
    **dict.fromkeys(EVENT_SOURCES, ("aestdtc", "aeendtc")),
}


def discover_tables(
    spark: SparkSession, source: Location, schema: str = SOURCE_SCHEMA
) -> DataFrame:
    """List a schema's tables and flag those that a masking run would process."""
    store = open_source(spark, source)
    return rules.count_rules_per_table(
        filter_by_schema(store.read(CATALOG_TABLES), schema), read_rules(store)
    )


def rules_index(spark: SparkSession, source: Location) -> DataFrame:
    """Return the cleaned rules, with their columns grouped by table and transformation."""
    return rules.index_rules(read_rules(open_source(spark, source)))


def audit_rules(
    spark: SparkSession,
    source: Location,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Find all defects in the rule table using only catalog metadata."""
    inputs = open_source(spark, source).read_all(
        [MASK_RULES, CATALOG_TABLES, CATALOG_COLUMNS]
    )
    tables = filter_by_schema(inputs[CATALOG_TABLES], schema)
    columns = filter_by_schema(inputs[CATALOG_COLUMNS], schema)
    return rules.find_rule_defects(inputs[MASK_RULES], tables, columns, masks)


def rule_coverage_gaps(
    spark: SparkSession,
    source: Location,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Find columns that are masked in one table but unmasked in another."""
    store = open_source(spark, source)
    columns = filter_by_schema(store.read(CATALOG_COLUMNS), schema)
    return rules.find_coverage_gaps(read_rules(store), columns, masks)


def suggest_mask_rules(
    spark: SparkSession,
    source: Location,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Suggest masks for columns without rules, from the names and contents of those with rules."""
    store = open_source(spark, source)
    columns = filter_by_schema(store.read(CATALOG_COLUMNS), schema)
    tables = store.read_all(collect_table_names(columns))
    column_kinds = rule_suggestions.infer_column_kinds(spark, tables)
    return rule_suggestions.suggest_masks(
        columns, column_kinds, read_rules(store), masks
    )


def audit_mask_values(
    spark: SparkSession,
    source: Location,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Count the invalid values across all tables that would fail a strict masking run."""
    return mask_reports.count_invalid_values(
        spark, *_load_tables_with_rules(spark, source, schema), masks
    )


def audit_masked_release(
    spark: SparkSession,
    source: Location,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Count the values per masked column that lenient masking leaves unchanged or sets to null."""
    return mask_reports.summarize_masking_effects(
        spark, *_load_tables_with_rules(spark, source, schema), masks
    )


def audit_masked_links(
    spark: SparkSession,
    source: Location,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Count the rows that join to the register before and after masking, per table with rules."""
    store = open_source(spark, source)
    tables, rules_by_table = _load_tables_with_rules(spark, store, schema)
    register = (
        tables.pop(DEMOGRAPHICS) if DEMOGRAPHICS in tables else store.read(DEMOGRAPHICS)
    )
    subject_tables = {
        name: df for name, df in tables.items() if has_column(df, "usubjid")
    }
    register_rules = rules_by_table.get(DEMOGRAPHICS, {})
    return release_checks.count_link_changes(
        subject_tables, rules_by_table, register, register_rules, masks
    )


def audit_masked_intervals(
    spark: SparkSession,
    source: Location,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Count the study participation and event durations that masking would change or lose."""
    tables, rules_by_table = _load_tables_with_rules(spark, source, schema)
    intervals = {name: columns for name, columns in INTERVALS.items() if name in tables}
    return release_checks.count_interval_changes(
        spark, tables, rules_by_table, intervals, masks
    )


def profile_columns_approx(
    spark: SparkSession, source: Location, schema: str = SOURCE_SCHEMA
) -> DataFrame:
    """Estimate each column's cardinality to help find identifiers that need a masking rule."""
    store = open_source(spark, source)
    return profile_columns(spark, store.read_all(list_catalog_tables(store, schema)))


def free_text_id_leaks(spark: SparkSession, source: Location) -> DataFrame:
    """Find registered subject ids inside event narratives and lab comments."""
    tables = open_source(spark, source).read_all(
        [PAPER_EVENTS, LAB_RESULTS, DEMOGRAPHICS]
    )
    narratives = tables[PAPER_EVENTS].select(
        col("ae_id").alias("row_id"),
        lit(1).alias("revision"),
        col("narrative").alias("text"),
    )
    comments = tables[LAB_RESULTS].select(
        col("result_id").alias("row_id"), "revision", col("lbcomm").alias("text")
    )
    texts = union_with_label(
        {PAPER_EVENTS: narratives, LAB_RESULTS: comments}, "table_name"
    )
    mentions = count_id_mentions(
        texts, tables[DEMOGRAPHICS], ["table_name", "row_id"], ["revision"]
    )
    return mentions.select("table_name", "row_id", "mentioned_id", "n_mentions")


def reidentification_risk(
    spark: SparkSession, source: Location, min_size: int = MIN_CLASS_SIZE
) -> DataFrame:
    """Measure re-identification risk per study from country, race, sex and age band."""
    return risk_by_study(open_source(spark, source).read(DEMOGRAPHICS), min_size)


def attribute_disclosure_risk(
    spark: SparkSession,
    source: Location,
    sensitive: str = "armcd",
    min_size: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Measure per study how often an equivalence class has a single ``sensitive`` value."""
    return diversity_by_study(
        open_source(spark, source).read(DEMOGRAPHICS), sensitive, min_size
    )


def _load_tables_with_rules(
    spark: SparkSession, source: Location, schema: str
) -> tuple[dict[str, DataFrame], mask_reports.RulesByTable]:
    store = open_source(spark, source)
    rules_by_table = load_listed_table_rules(store, schema)
    return (
        store.read_all(name for name in rules_by_table if rules_by_table[name]),
        rules_by_table,
    )
