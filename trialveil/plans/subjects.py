"""Subject identity resolution jobs, which must run before ids are hashed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trialveil.functions.masks import skewable_date
from trialveil.operators import subjects as operators
from trialveil.operators.consistency import count_contradictions
from trialveil.operators.matching import match_to_register
from trialveil.operators.unify import unify
from trialveil.plans.unification import read_unified_demographics
from trialveil.sources import Location, open_source, open_target
from trialveil.sources.tables import (
    DEMOGRAPHICS,
    DEMOGRAPHICS_SOURCES,
    EVENT_SOURCES,
    LAB_RESULTS,
    NAMED_DEMOGRAPHICS,
)


def subject_master(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    tables: Sequence[str] = DEMOGRAPHICS_SOURCES,
) -> DataFrame:
    """Write ``subject_master``: one record per subject, filling missing values from later sources."""
    unified_df = read_unified_demographics(open_source(spark, source), tables)
    master_df = operators.build_master_records(unified_df, tables)
    return open_target(spark, target).write("subject_master", master_df)


def source_conflicts(
    spark: SparkSession, source: Location, tables: Sequence[str] = DEMOGRAPHICS_SOURCES
) -> DataFrame:
    """List subjects with conflicting values for sex, age in whole years, death date, arm or site."""
    unified_df = read_unified_demographics(open_source(spark, source), tables)
    compared_columns = {name: col(name) for name in ("sex", "dthdt", "armcd", "siteid")}
    age = col("age").cast("double")
    return operators.find_conflicts(
        unified_df, tables, {**compared_columns, "age": age - age % 1}
    )


def orphan_subjects(
    spark: SparkSession,
    source: Location,
    tables: Sequence[str] = (*EVENT_SOURCES, LAB_RESULTS),
) -> DataFrame:
    """Find event and lab subject ids missing from demographics, and suggest a likely match."""
    sources = open_source(spark, source).read_all([DEMOGRAPHICS, *tables])
    return operators.find_orphan_ids(
        {name: sources[name] for name in tables}, sources[DEMOGRAPHICS]
    )


def register_contradictions(
    spark: SparkSession, source: Location, tables: Sequence[str] = EVENT_SOURCES
) -> DataFrame:
    """Count event and lab rows whose site, sex or date conflicts with the subject's demographics.

    These rows may have the wrong subject id, which cannot be queried with the site after masking.
    """
    sources = open_source(spark, source).read_all([DEMOGRAPHICS, LAB_RESULTS, *tables])
    sources_with_day = {
        name: sources[name].withColumnRenamed("aestdtc", "day") for name in tables
    }
    sources_with_day[LAB_RESULTS] = sources[LAB_RESULTS].withColumn(
        "day", skewable_date(col("lbdtc"))
    )
    schema = StructType.fromDDL("usubjid string, siteid bigint, sex string, day date")
    return count_contradictions(unify(sources_with_day, schema), sources[DEMOGRAPHICS])


def link_rollover_subjects(
    spark: SparkSession, source: Location, salt: str = ""
) -> DataFrame:
    """Link subjects transitively through prior-study ids and assign one pseudonym per person."""
    return operators.link_persons(open_source(spark, source).read(DEMOGRAPHICS), salt)


def match_unidentified_subjects(
    spark: SparkSession, source: Location, table: str = NAMED_DEMOGRAPHICS
) -> DataFrame:
    """Match records without a usable id to demographics by name, birth date, sex and site."""
    sources = open_source(spark, source).read_all([table, DEMOGRAPHICS])
    return match_to_register(sources[table], sources[DEMOGRAPHICS])
