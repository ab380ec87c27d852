"""Re-identification risk metrics and quasi-identifier suppression for masked subjects.

An *equivalence class* is a study's register rows that share the same masked quasi-identifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from trialveil.functions import masks
from trialveil.functions.logic import total
from trialveil.functions.text import named
from trialveil.operators.joins import lookup_join

MIN_CLASS_SIZE = 5

QUASI_IDENTIFIERS = ["country", "race", "sex", "age_band"]
CLASS_KEY = ["studyid", *QUASI_IDENTIFIERS]


def risk_by_study(register: DataFrame, min_size: int = MIN_CLASS_SIZE) -> DataFrame:
    """Summarize equivalence class sizes and mean re-identification risk per study."""
    size = col("class_size")
    return (
        _class_sizes(_generalize_quasi_identifiers(register))
        .groupBy("studyid")
        .agg(
            F.sum(size).alias("n_rows"),
            count("*").alias("n_classes"),
            F.min(size).alias("smallest_class"),
            count_if(size == 1).alias("n_unique"),
            total(size, where=size < min_size).alias(f"n_below_{min_size}"),
            # Each class contributes size * (1 / size) = 1 to the sum of per-row risks.
            (count("*") / F.sum(size)).alias("mean_risk"),
        )
    )


def diversity_by_study(
    register: DataFrame, sensitive_col: str, min_size: int = MIN_CLASS_SIZE
) -> DataFrame:
    """Measure attribute disclosure per study in equivalence classes of at least ``min_size`` rows.

    A large class protects identity but still reveals a sensitive value shared by all its members;
    see Machanavajjhala et al., "l-diversity: privacy beyond k-anonymity" (2007). Null counts as a
    value. ``mean_guess`` is the fraction of rows that have their class's most frequent value.
    """
    size = col("class_size")
    is_homogeneous = col("n_values") == 1
    return (
        _generalize_quasi_identifiers(
            register.withColumn("_sensitive", named(sensitive_col))
        )
        .groupBy(*CLASS_KEY, "_sensitive")
        .count()
        .groupBy(CLASS_KEY)
        .agg(
            F.sum("count").alias("class_size"),
            count("*").alias("n_values"),
            F.max("count").alias("n_commonest"),
        )
        .filter(size >= min_size)
        .groupBy("studyid")
        .agg(
            F.sum(size).alias("n_rows"),
            count("*").alias("n_classes"),
            count_if(is_homogeneous).alias("n_uniform_classes"),
            total(size, where=is_homogeneous).alias("n_exposed_rows"),
            (F.sum("n_commonest") / F.sum(size)).alias("mean_guess"),
        )
    )


def suppress_small_classes(
    register: DataFrame, min_size: int = MIN_CLASS_SIZE
) -> DataFrame:
    """Mask every register row, nulling quasi-identifiers in classes smaller than ``min_size``."""
    generalized = _generalize_quasi_identifiers(register)
    small_classes = _class_sizes(generalized).filter(col("class_size") < min_size)
    is_suppressed = col("class_size").isNotNull()
    return lookup_join(generalized, small_classes, CLASS_KEY, null_safe=True).select(
        "dm_id",
        "studyid",
        masks.encrypt(col("usubjid")).alias("pseudonym"),
        "armcd",
        *(when(~is_suppressed, col(name)).alias(name) for name in QUASI_IDENTIFIERS),
        is_suppressed.alias("suppressed"),
    )


def _generalize_quasi_identifiers(register: DataFrame) -> DataFrame:
    age_band = masks.generalize(col("age"), register.schema["age"].dataType)
    return register.withColumns({"sex": masks.recode(col("sex")), "age_band": age_band})


def _class_sizes(generalized: DataFrame) -> DataFrame:
    return generalized.groupBy(CLASS_KEY).agg(count("*").alias("class_size"))
