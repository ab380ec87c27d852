"""Subject erasure from masked tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, isnotnull, lit

from trialveil.functions.logic import total
from trialveil.functions.masks import DEFAULT_MASKS, Masks
from trialveil.functions.text import is_non_empty
from trialveil.operators.joins import lookup_join, split_by_bloom_filter
from trialveil.operators.masking import apply_masks
from trialveil.operators.rules import TableRules
from trialveil.operators.subjects import filter_non_empty_ids
from trialveil.session import is_small

SUBJECT_KEY = "_subject"

# Maximum false positives to broadcast: as pseudonyms, about the size of a full Bloom filter.
MAX_LOOKALIKES = 100_000


def mask_subject_ids(
    subjects: DataFrame, rules: TableRules, masks: Masks = DEFAULT_MASKS
) -> DataFrame:
    """Mask ``usubjid`` with a table's rules and return the distinct, non-empty results."""
    return filter_non_empty_ids(
        apply_masks(filter_non_empty_ids(subjects.select("usubjid")), rules, masks)
    ).distinct()


def remove_subjects(
    df: DataFrame, ids: DataFrame, false_positives: DataFrame | None = None
) -> DataFrame:
    """Drop rows whose ``usubjid`` exactly matches one of ``ids``, without deduplicating the rest.

    A Bloom filter is used if there are too many ids to broadcast. Given all ``false_positives``
    that :func:`classify_candidate_ids` found in ``df``, the filter is exact and one scan is enough.
    Otherwise, a second scan shuffles the rows that pass the filter to anti-join them with the ids.
    """
    keyed = _with_subject_key(df)
    erasure_keys = _with_subject_key(ids).select(SUBJECT_KEY)
    if is_small(ids):
        return lookup_join(keyed, erasure_keys, [SUBJECT_KEY], "left_anti").drop(
            SUBJECT_KEY
        )
    if false_positives is not None:
        retained_keys = broadcast(
            _with_subject_key(false_positives).select(
                SUBJECT_KEY, lit(True).alias("_spared")
            )
        )
        flagged = lookup_join(
            keyed, retained_keys, [SUBJECT_KEY], null_safe=True, hot=[]
        )
        _, unmatched = split_by_bloom_filter(
            flagged, erasure_keys, [SUBJECT_KEY], unwanted=isnotnull("_spared")
        )
        return unmatched.drop(SUBJECT_KEY, "_spared")
    candidates, unmatched = split_by_bloom_filter(keyed, erasure_keys, [SUBJECT_KEY])
    return unmatched.union(
        lookup_join(candidates, erasure_keys, [SUBJECT_KEY], "left_anti")
    ).drop(SUBJECT_KEY)


def prefilter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``usubjid`` is in ``ids``, plus false positives, without shuffling ``df``."""
    candidates, _ = split_by_bloom_filter(
        _with_subject_key(df), _with_subject_key(ids), [SUBJECT_KEY]
    )
    return candidates.drop(SUBJECT_KEY)


def classify_candidate_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each distinct ``usubjid`` that passes :func:`prefilter_by_ids`, as a string.

    ``is_listed`` flags those in ``ids``. The rest, which can include null, are false positives.
    """
    string_id = col("usubjid").cast("string").alias("usubjid")
    candidates = prefilter_by_ids(df, ids).select(string_id).distinct()
    listed_ids = ids.select(string_id, lit(True).alias("is_listed"))
    return candidates.join(listed_ids, "usubjid", "left").fillna({"is_listed": False})


def count_rows_and_subjects(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_subjects`` and ``n_listed`` (subjects in ``ids``)."""
    subject_counts = df.groupBy("usubjid").count()
    flagged = subject_counts.join(
        ids.withColumn("is_listed", lit(True)), "usubjid", "left"
    )
    return flagged.agg(
        total(col("count")).alias("n_rows"),
        count_if(is_non_empty(col("usubjid"))).alias("n_subjects"),
        count("is_listed").alias("n_listed"),
    )


def _with_subject_key(df: DataFrame) -> DataFrame:
    return df.withColumn(SUBJECT_KEY, col("usubjid").cast("string"))
