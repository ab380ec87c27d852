"""Subject identity: current register entries, master records, conflicts, orphans and pseudonyms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when
from pyspark.sql.types import StringType

from trialveil.functions.masks import encrypt
from trialveil.functions.text import normalize_id, empty_to_null, is_non_empty
from trialveil.operators.components import connected_components
from trialveil.operators.frames import count_present, latest_per_key, union_with_label
from trialveil.operators.joins import lookup_join
from trialveil.operators.unify import SOURCE_TABLE


def filter_non_empty_ids(df: DataFrame) -> DataFrame:
    """Return the rows whose subject id is neither null nor empty."""
    return df.filter(is_non_empty(col("usubjid")))


def get_registered_ids(register: DataFrame) -> DataFrame:
    """Return the distinct subject ids in the register."""
    return filter_non_empty_ids(register).select("usubjid").distinct()


def get_current_subjects(register: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per subject with ``columns`` from their latest register entry."""
    entries = filter_non_empty_ids(register).select("usubjid", "dm_id", *columns)
    return latest_per_key(entries, ["usubjid"], ["dm_id"]).drop("dm_id")


def build_master_records(
    unified: DataFrame, source_priority: Sequence[str]
) -> DataFrame:
    """Merge unified rows into one master record per subject, with source and row counts.

    Each column takes the minimum value from the first source in ``source_priority`` that has one.
    """
    source = col(SOURCE_TABLE)
    agg_exprs = []
    for field in unified.drop(SOURCE_TABLE, "usubjid").schema:
        value = col(field.name)
        if isinstance(field.dataType, StringType):
            value = empty_to_null(value)
        min_per_source = (
            F.min(when(source == name, value)) for name in source_priority
        )
        agg_exprs.append(coalesce(*min_per_source).alias(field.name))
    return (
        filter_non_empty_ids(unified)
        .groupBy("usubjid")
        .agg(
            *agg_exprs,
            count_present(source_priority, source).alias("n_sources"),
            count("*").alias("n_rows"),
        )
    )


def find_conflicts(
    unified: DataFrame, sources: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    """Find subject and column pairs with conflicting values, ignoring nulls and empty strings."""
    source_flags = {
        f"in_{index}": col(SOURCE_TABLE) == name for index, name in enumerate(sources)
    }
    string_columns = {name: column.cast("string") for name, column in columns.items()}
    return (
        filter_non_empty_ids(unified)
        .withColumns(source_flags | string_columns)
        .unpivot(
            ["usubjid", *source_flags], list(string_columns), "column_name", "value"
        )
        .filter(is_non_empty(col("value")))
        .groupBy("usubjid", "column_name", "value")
        .agg(*(bool_or(flag).alias(flag) for flag in source_flags))
        .groupBy("usubjid", "column_name")
        .agg(
            count("*").alias("n_values"),
            sum(bool_or(flag).cast("bigint") for flag in source_flags).alias(
                "n_sources"
            ),
        )
        .filter(col("n_values") > 1)
    )


def find_orphan_ids(tables: Mapping[str, DataFrame], register: DataFrame) -> DataFrame:
    """Find each table's unregistered ids and suggest a registered match by normalized id.

    Rows are aggregated per id before joining, so subjects with many rows do not cause skew.
    """
    ids = get_registered_ids(register)
    match_key = normalize_id(col("usubjid"))
    candidates = ids.groupBy(match_key.alias("spelling")).agg(
        F.min("usubjid").alias("likely_usubjid")
    )
    return (
        _union_subject_ids(tables)
        .groupBy("table_name", "usubjid")
        .agg(count("*").alias("n_rows"))
        .join(ids, "usubjid", "left_anti")
        .withColumn("spelling", match_key)
        .join(candidates, "spelling", "left")
        .select("table_name", "usubjid", "n_rows", "likely_usubjid")
    )


def build_crosswalk(tables: Mapping[str, DataFrame], salt: str = "") -> DataFrame:
    """Map each pseudonym to its subject id, with table and row counts for that id."""
    counts = (
        filter_non_empty_ids(_union_subject_ids(tables))
        .groupBy("usubjid")
        .agg(
            count_present(list(tables), col("table_name")).alias("n_tables"),
            count("*").alias("n_rows"),
        )
    )
    return counts.select(encrypt(col("usubjid"), salt).alias("pseudonym"), "*")


def link_persons(register: DataFrame, salt: str = "") -> DataFrame:
    """Assign ids linked by ``prior_usubjid`` the pseudonym of their component's smallest id."""
    subject_id = col("usubjid")
    prior_id = col("prior_usubjid")
    ids = (
        register.unpivot([], ["usubjid", "prior_usubjid"], "role", "node")
        .filter(is_non_empty(col("node")))
        .groupBy("node")
        .agg(bool_or(col("role") == "usubjid").alias("registered"))
    )
    edges = register.filter(is_non_empty(subject_id) & is_non_empty(prior_id)).select(
        subject_id, prior_id
    )
    components = connected_components(edges)
    persons = components.groupBy("component").agg(
        F.min("node").alias("first_id"), count("*").alias("n_ids")
    )
    linked = lookup_join(components, persons, ["component"], "inner")
    return ids.join(linked, "node", "left").select(
        col("node").alias("usubjid"),
        "registered",
        encrypt(coalesce("first_id", "node"), salt).alias("person_pseudonym"),
        coalesce("n_ids", lit(1)).alias("n_ids"),
    )


def _union_subject_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(
        {name: df.select("usubjid") for name, df in tables.items()}, "table_name"
    )
