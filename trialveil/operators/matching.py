"""Link records with a missing or unknown id to subjects in the register.

Records and subjects are joined on *match keys*: combinations of normalized fields, each of which
tolerates a different data quality issue. The register is aggregated to one row per key value before
the join, so a record joins to at most one row per key, however common its name or birth date is.
This avoids pairwise comparisons within a block.
"""

from __future__ import annotations

from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    get,
    left,
    levenshtein,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    struct,
    substring,
    substring_index,
    translate,
    trim,
    upper,
    when,
    xxhash64,
)

from trialveil.functions.convert import to_calendar_date
from trialveil.functions.dates import parse_date, sentinel_to_null, strip_time
from trialveil.functions.logic import any_of
from trialveil.functions.masks import SEX_LABELS
from trialveil.functions.numbers import integer_part
from trialveil.functions.text import normalize_id, fold_case_and_accents
from trialveil.operators.frames import explode_records
from trialveil.operators.joins import lookup_join, prefilter_by_keys
from trialveil.operators.subjects import get_current_subjects
from trialveil.session import checkpoint_to_parquet

RECORD_COLUMNS = ["usubjid", "subjname", "brthdtc", "sex", "siteid", "age", "armcd"]

# In priority order. Age and arm distinguish the entries of a person enrolled in several studies.
MATCH_KEYS = [
    ("id",),
    ("name", "birth", "site", "age", "arm"),
    ("name", "birth", "site", "age"),
    ("name", "birth", "site", "arm"),
    ("name", "birth", "site"),
    ("name", "birth", "age", "arm"),
    ("name", "birth"),
    ("name", "site", "age", "arm"),
    ("family_name", "birth", "site"),
    ("given_name", "birth", "site"),
    ("birth", "site", "sex", "age", "arm"),
    ("name", "site"),
    ("birth", "site", "arm"),
    ("birth", "site", "sex"),
]

# (agreement, disagreement) weights per field. A missing field scores zero.
MATCH_WEIGHTS = {
    "id": (8, 0),
    "name": (8, -8),
    "birth": (7, -6),
    "site": (3, -2),
    "sex": (1, -4),
    "age": (1, -2),
    "arm": (1, -2),
}
MIN_SCORE = 11
MAX_NAME_EDITS = 2

# An id in the same format as the subject's is treated as a typo within this edit distance.
MAX_ID_EDITS = 1

# Ages can differ because sources record them on different dates.
MAX_AGE_GAP = 1


def match_to_register(source_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Return each distinct source record whose id is not in the register, with its ``status``.

    The highest-priority key with any candidates determines the result, ignoring a sole candidate
    that scores below ``MIN_SCORE``. The status is ``matched`` for one candidate, ``ambiguous`` for
    several (needs manual review) and ``unmatched`` for none.

    A record with a well-formed id that conflicts with the candidate's belongs to a subject missing
    from the register. If name and birth date match, it is an ``other_enrolment`` of the person in
    ``related_usubjid``; otherwise it is ``not_registered``.
    """
    subjects_df = checkpoint_to_parquet(
        get_current_subjects(
            register_df,
            col("dm_id").alias("entry"),
            _normalize_match_fields(to_calendar_date(register_df, "brthdt")).alias(
                "theirs"
            ),
        )
    )
    unknown_df = lookup_join(
        source_df.select(RECORD_COLUMNS),
        subjects_df.select("usubjid"),
        ["usubjid"],
        "left_anti",
    )
    records_df = checkpoint_to_parquet(
        unknown_df.groupBy(RECORD_COLUMNS)
        .agg(count("*").alias("n_rows"))
        .withColumn("birth", _normalize_date_text(col("brthdtc")))
        .withColumn("birth", parse_date(col("birth")))
        .select(
            struct(*RECORD_COLUMNS, "n_rows").alias("record"),
            _normalize_match_fields(col("birth")).alias("ours"),
        )
    )
    record_keys_df = records_df.select("*", _match_keys(col("ours")))
    subject_keys_df = subjects_df.select("entry", _match_keys(col("theirs"))).dropna(
        subset="key"
    )
    register_keys_df = (
        prefilter_by_keys(subject_keys_df, record_keys_df, ["rank", "key"])
        .groupBy("rank", "key")
        .agg(count("*").alias("n_candidates"), F.min("entry").alias("entry"))
    )
    candidates_df = checkpoint_to_parquet(
        lookup_join(record_keys_df, register_keys_df, ["rank", "key"])
    )
    scored_df = lookup_join(candidates_df, subjects_df, ["entry"]).withColumn(
        "score", _match_score()
    )
    return _resolve_matches(scored_df)


def _normalize_date_text(text: Column) -> Column:
    """Strip padding and time, and rewrite day-first dates with slashes and a two-digit year."""
    day_first_pattern = r"\A([0-9]{1,2})[./]([0-9]{1,2})[./](?:[0-9]{2})?([0-9]{2})\z"
    return regexp_replace(strip_time(text), day_first_pattern, "$1/$2/$3")


def _normalize_match_fields(birth_date: Column) -> Column:
    """Build a struct of fields normalized for comparison, with null for unusable values.

    The century is dropped from the birth date because sources often use two-digit years.
    """
    name_tokens = regexp_extract_all(
        fold_case_and_accents(col("subjname")), lit(r"\p{L}+"), 0
    )
    sex_code = upper(left(trim("sex"), lit(1)))
    digits_pattern = lit("[0-9]+")
    return struct(
        normalize_id(col("usubjid")).alias("id"),
        nullif(array_join(name_tokens, " "), lit("")).alias("name"),
        substring(
            sentinel_to_null(birth_date).cast("string"), 3, len("yy-mm-dd")
        ).alias("birth"),
        regexp_substr(col("siteid").cast("string"), digits_pattern)
        .try_cast("int")
        .alias("site"),
        when(sex_code.isin(list(SEX_LABELS)), sex_code).alias("sex"),
        integer_part(col("age").cast("string")).alias("age"),
        nullif(upper(trim("armcd")), lit("")).alias("arm"),
    )


def _match_keys(fields: Column) -> Column:
    """Explode into each match key's ``rank`` and hashed ``key`` (null if any part is missing)."""
    key_parts = {name: fields[name] for name in MATCH_WEIGHTS}
    key_parts["given_name"] = substring_index(fields["name"], " ", 1)
    key_parts["family_name"] = substring_index(fields["name"], " ", -1)
    is_missing = {name: part.isNull() for name, part in key_parts.items()}
    records = []
    for rank, field_names in enumerate(MATCH_KEYS):
        key = xxhash64(*(key_parts[name] for name in field_names))
        is_incomplete = any_of(is_missing[name] for name in field_names)
        records.append({"rank": lit(rank), "key": when(~is_incomplete, key)})
    return explode_records(records)


def _field_matches(field: str) -> Column:
    """Return whether the record and subject match on a field, or null if either value is null."""
    record_value = col("ours")[field]
    subject_value = col("theirs")[field]
    if field == "name":
        return levenshtein(record_value, subject_value, MAX_NAME_EDITS) >= 0
    if field == "age":
        return F.abs(record_value.cast("bigint") - subject_value) <= MAX_AGE_GAP
    return record_value == subject_value


def _match_score() -> Column:
    score = lit(0)
    for field, (reward, penalty) in MATCH_WEIGHTS.items():
        both_present = col("ours")[field].isNotNull() & col("theirs")[field].isNotNull()
        score += (
            when(~both_present, 0)
            .when(_field_matches(field), reward)
            .otherwise(penalty)
        )
    return score


def _has_conflicting_id() -> Column:
    """Return whether the record and subject ids share a format but differ by more than a typo."""
    ids = col("ours.id"), col("theirs.id")
    record_format, subject_format = (
        translate(id_, ascii_uppercase + digits, "A" * 26 + "0" * 10) for id_ in ids
    )
    return (
        (record_format == subject_format) & (levenshtein(*ids, MAX_ID_EDITS) < 0)
    ).eqNullSafe(True)


def _resolve_matches(scored_df: DataFrame) -> DataFrame:
    is_eligible = (col("n_candidates") > 1) | (col("score") >= MIN_SCORE)
    candidate_status = (
        when(col("n_candidates") > 1, "ambiguous")
        .when(~_has_conflicting_id(), "matched")
        .when(_field_matches("name") & _field_matches("birth"), "other_enrolment")
        .otherwise("not_registered")
    )
    candidate = struct(
        "rank", "n_candidates", "usubjid", "score", candidate_status.alias("status")
    )
    eligible_candidate = when(is_eligible, candidate)
    n_candidates = coalesce("hit.n_candidates", lit(0))
    status = coalesce("hit.status", lit("unmatched"))
    is_matched = status == "matched"
    key_names = lit([", ".join(field_names) for field_names in MATCH_KEYS])
    return (
        scored_df.groupBy("record")
        .agg(F.min(eligible_candidate).alias("hit"))
        .select(
            "record.*",
            status.alias("status"),
            when(is_matched, col("hit.usubjid")).alias("matched_usubjid"),
            when(status == "other_enrolment", col("hit.usubjid")).alias(
                "related_usubjid"
            ),
            when(n_candidates == 1, col("hit.score")).alias("score"),
            get(key_names, col("hit.rank")).alias("matched_on"),
            n_candidates.alias("n_candidates"),
        )
    )
