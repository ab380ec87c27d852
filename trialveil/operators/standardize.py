"""Standardize codes and age units in unified demographics.

Masks match codes exactly and ignore units, so without this step they would drop a sex of
``Female`` and treat an age of 18 months as 18 years.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, trim, upper, when

from trialveil.functions.text import empty_to_null
from trialveil.operators.joins import lookup_join
from trialveil.session import checkpoint_to_parquet

# Mappings from uppercase values to standard codes, and conversion factors for age units.
SEX_CODES = {"M": "M", "MALE": "M", "F": "F", "FEMALE": "F"}
FLAG_CODES = {"Y": "Y", "YES": "Y", "N": "N", "NO": "N"}
UNITS_PER_YEAR = {"YEARS": 1.0, "MONTHS": 12.0, "WEEKS": 365.25 / 7, "DAYS": 365.25}

MAX_PLAUSIBLE_AGE = 120


def standardize(demographics: DataFrame) -> DataFrame:
    """Standardize codes, convert ages to years and canonicalize arm names.

    A missing age unit defaults to years. Unknown codes, unknown units and implausible ages
    become null.
    """
    unit = coalesce(_normalize_code("ageu"), lit("YEARS"))
    age_years = col("age") / _map_values(unit, UNITS_PER_YEAR)
    is_plausible = age_years.between(0, MAX_PLAUSIBLE_AGE)
    return with_canonical_spelling(demographics, "arm").withColumns(
        {
            "sex": _map_values(_normalize_code("sex"), SEX_CODES),
            "dthfl": _map_values(_normalize_code("dthfl"), FLAG_CODES),
            "armcd": _normalize_code("armcd"),
            "age": when(is_plausible, age_years.cast("float")),
            "ageu": when(is_plausible, "YEARS"),
        }
    )


def with_canonical_spelling(df: DataFrame, column: str) -> DataFrame:
    """Replace case and padding variants with their most frequent spelling. Blanks become null."""
    canonical = (
        df.groupBy(trim(column).alias("spelling"))
        .count()
        .groupBy(_normalize_code("spelling").alias("_folded"))
        .agg(min_by("spelling", struct(-col("count"), "spelling")).alias("_usual"))
    )
    normalized = df.withColumn("_folded", _normalize_code(column))
    joined = lookup_join(normalized, checkpoint_to_parquet(canonical), ["_folded"])
    return joined.withColumn(column, col("_usual")).drop("_folded", "_usual")


def _normalize_code(column: str) -> Column:
    return empty_to_null(upper(trim(column)))


def _map_values(column: Column, mapping: Mapping[str, str | float]) -> Column:
    return coalesce(*(when(column == key, value) for key, value in mapping.items()))
