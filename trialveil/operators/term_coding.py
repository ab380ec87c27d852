"""Predict coded adverse event terms from the verbatim terms that sites report.

Verbatim terms are split into character n-grams, so a typo affects only some of them. Each n-gram
votes for the coded term it co-occurs with most often, weighted by how specific it is to that
term: "eadac" gets a high weight and "night" a low one. The model is a DataFrame with one row per
n-gram, so it stays distributed regardless of the size of the term dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    struct,
    trim,
)

from trialveil.functions.text import is_blank, is_non_empty
from trialveil.operators.joins import lookup_join
from trialveil.session import checkpoint

NGRAM_LENGTH = 5

# Pseudocount added to each n-gram's total count to down-weight rare n-grams.
SMOOTHING_COUNT = 2
WEIGHT_EXPONENT = 4

# Weights are scaled to integers so that sums do not depend on aggregation order.
WEIGHT_SCALE = 10**9


def get_reports_with_verbatim(events: DataFrame) -> DataFrame:
    """Return one source's reports with a non-blank verbatim term, dropping exact duplicates."""
    return (
        events.filter(~is_blank(col("aeterm")))
        .select("ae_id", "aeterm", "aedecod")
        .distinct()
    )


def fit_ngram_votes(reports: DataFrame) -> DataFrame:
    """Compute the top ``term`` and its ``weight`` per n-gram (``fragment``) from coded reports."""
    n_reports = col("n_reports")
    confidence = F.max(n_reports) / (F.sum(n_reports) + SMOOTHING_COUNT)
    return (
        reports.filter(is_non_empty(col("aedecod")))
        .groupBy("aeterm", col("aedecod").alias("term"))
        .agg(count("*").alias("n_reports"))
        .withColumn(
            "fragment", explode(_char_ngrams(_normalize_verbatim(col("aeterm"))))
        )
        .groupBy("fragment", "term")
        .agg(F.sum(n_reports).alias("n_reports"))
        .groupBy("fragment")
        .agg(
            _top_term(n_reports).alias("term"),
            ceil(F.pow(confidence, WEIGHT_EXPONENT) * WEIGHT_SCALE).alias("weight"),
        )
    )


def with_predicted_term(reports: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``predicted_term``, scoring each distinct normalized verbatim term once."""
    normalized = reports.withColumn("wording", _normalize_verbatim(col("aeterm")))
    ngrams = (
        normalized.select("wording")
        .distinct()
        .withColumn("fragment", explode(_char_ngrams(col("wording"))))
    )
    predictions = (
        lookup_join(checkpoint(ngrams), checkpoint(votes), ["fragment"], "inner")
        .groupBy("wording", "term")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("wording")
        .agg(_top_term(col("weight")).alias("predicted_term"))
    )
    return lookup_join(normalized, checkpoint(predictions), ["wording"]).drop("wording")


def _normalize_verbatim(text: Column) -> Column:
    return trim(lower(regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))


def _char_ngrams(text: Column) -> Column:
    """Return the distinct n-grams, plus an empty one as a fallback to the most frequent term."""
    padded = concat(lit(" "), text, lit(" "))
    ngram_pattern = rf"(?=(.{{{NGRAM_LENGTH}}}|\A.+))"
    return array_union(
        regexp_extract_all(padded, lit(ngram_pattern), 1), array(lit(""))
    )


def _top_term(score: Column) -> Column:
    """Aggregate to the highest-scoring term, breaking ties by ascending code-point order."""
    return min_by("term", struct(-score, "term"))
