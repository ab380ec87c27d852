"""Scrub ids, names and dates from free text, leaving the rest unchanged.

Text is tokenized into dates, runs of letters and runs of digits. Only the tokens and their
positions are joined to the identifier lookup, which grows with the number of subjects. The few
matches are then replaced in the texts, which are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from trialveil.functions.dates import ANY_DATE
from trialveil.functions.masks import DEFAULT_MASKS, TEXT, Masks
from trialveil.functions.text import fold_case_and_accents
from trialveil.operators.joins import lookup_join, prefilter_by_keys
from trialveil.operators.masking import apply_masks
from trialveil.session import discard, checkpoint_to_parquet

WORD = r"[\p{L}\p{M}]+"
TOKEN = rf"{ANY_DATE}|{WORD}|\p{{N}}+"

NAME_PLACEHOLDER = "[name]"
DATE_PLACEHOLDER = "[date]"

# Sentinel lookup key shared by all dates.
DATE_LOOKUP_KEY = "#"

# Length of the prefix used to check whether a token could start a known id.
ID_PREFIX_LENGTH = 2


def build_identifier_lookup(
    registered_ids: DataFrame, other_ids: DataFrame, names: DataFrame
) -> DataFrame:
    """Build a lookup table with one row per ``word`` from three single-column DataFrames.

    An id is keyed by its letters and digits, and a name by each of its runs of letters. Keys are
    case- and accent-folded. Id rows include the ``registered`` spellings and a canonical spelling
    in ``usual``.
    """
    value = col("value")
    ids = registered_ids.toDF("value").withColumn("registered", value)
    ids = ids.unionByName(other_ids.toDF("value"), allowMissingColumns=True).distinct()
    name_tokens = regexp_extract_all(fold_case_and_accents(value), lit(WORD), 0)
    name_keys = (
        names.toDF("value").distinct().select(explode(name_tokens).alias("word"))
    )
    entries = ids.withColumn("word", _normalize_token(value)).unionByName(
        name_keys, allowMissingColumns=True
    )
    sort_key = struct(col("registered").isNull(), value != trim(value), value)
    return (
        entries.filter(col("word") != "")
        .groupBy("word")
        .agg(
            collect_set("registered").alias("registered"),
            F.min(when(value.isNotNull(), sort_key))["value"].alias("usual"),
        )
    )


def scrub(
    texts: DataFrame,
    keys: Sequence[str],
    lookup: DataFrame,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Return one row per key, with known identifiers and dates replaced in ``text``.

    ``lookup`` comes from :func:`build_identifier_lookup`. An id is replaced with the pseudonym of
    its registered spelling. A date that the ``skew`` mask cannot shift is redacted, since it would
    reveal the offset. ``n_replaced`` counts the replacements. Rows with the same key must be exact
    duplicates.
    """
    tokenized = texts.withColumn("pieces", _pieces(col("text")))
    lookup = checkpoint_to_parquet(lookup)
    lookup_keys = lookup.select("word").union(
        texts.sparkSession.range(1).select(lit(DATE_LOOKUP_KEY))
    )
    mentions = checkpoint_to_parquet(
        prefilter_by_keys(
            _extract_candidate_mentions(tokenized, keys, lookup), lookup_keys, ["word"]
        )
    )
    matches = checkpoint_to_parquet(
        _build_replacements(lookup_join(mentions, lookup, ["word"]), keys, masks)
    )
    discard(lookup)
    discard(mentions)

    # Resolve overlapping matches: prefer the earliest, then the longest, then ids over the rest.
    text_window = Window.partitionBy(*keys).orderBy(
        "first", desc("last"), desc("is_id")
    )
    preceding_rows = text_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_end = coalesce(F.max("last").over(preceding_rows), lit(0))
    resolved = matches.withColumn("after", previous_end).filter(
        col("last") > col("after")
    )
    match_list = collect_list(struct("after", "first", "last", "replacement"))
    matches_per_text = resolved.groupBy(*keys).agg(sort_array(match_list).alias("hits"))

    joined = texts.dropDuplicates(list(keys)).join(matches_per_text, list(keys), "left")
    has_matches = col("hits").isNotNull()
    return joined.withColumn("pieces", when(has_matches, _pieces(col("text")))).select(
        *keys,
        when(has_matches, _apply_replacements()).otherwise(col("text")).alias("text"),
        coalesce(array_size("hits"), lit(0)).cast("bigint").alias("n_replaced"),
    )


def _normalize_token(text: Column) -> Column:
    return regexp_replace(fold_case_and_accents(text), r"[^\p{L}\p{N}]+", "")


def _pieces(text: Column) -> Column:
    """Split text into alternating separators and tokens, with tokens at even 1-based positions."""
    pairs = zip_with(split(text, TOKEN), regexp_extract_all(text, lit(TOKEN), 0), _pair)
    return array_compact(flatten(pairs))


def _pair(gap: Column, token: Column) -> Column:
    return array(gap, token)


def _extract_candidate_mentions(
    tokenized: DataFrame, keys: Sequence[str], lookup: DataFrame
) -> DataFrame:
    """Return each token and candidate id span with its lookup key (``word``) and positions."""
    word = col("word")
    ids = lookup.filter(col("usual").isNotNull())
    id_prefixes, max_id_length = ids.agg(
        collect_set(word[1:ID_PREFIX_LENGTH]), F.max(F.length(word))
    ).first()
    all_prefixes = sorted(
        {
            prefix[:length]
            for prefix in id_prefixes
            for length in range(1, ID_PREFIX_LENGTH + 1)
        }
    )

    n_pieces = size("pieces")
    token_positions = sequence(lit(2), n_pieces - 1, lit(2))
    tokens = tokenized.withColumn("first", explode(when(n_pieces > 1, token_positions)))
    token = element_at("pieces", col("first"))
    has_id_prefix = fold_case_and_accents(token)[1:ID_PREFIX_LENGTH].isin(all_prefixes)
    max_offset = when(has_id_prefix, 2 * (max_id_length or 1) - 2).otherwise(0)
    end_positions = sequence(
        "first", least(col("first") + max_offset, n_pieces - 1), lit(2)
    )
    span_pieces = F.slice("pieces", "first", col("last") - col("first") + 1)
    spans = tokens.withColumn("last", explode(end_positions))
    mentions = spans.withColumn("mention", array_join(span_pieces, ""))

    mention = col("mention")
    is_single_token = col("first") == col("last")
    is_word = is_single_token & ~mention.rlike("[0-9]")
    is_date = is_single_token & mention.rlike(rf"\A{ANY_DATE}\z")
    has_valid_separators = ~mention.rlike(
        r"[^\p{L}\p{M}\p{N} ]{2}|[^\p{L}\p{M}\p{N}]{4}"
    )
    lookup_keys = (
        when(is_word, array(fold_case_and_accents(mention)))
        .when(is_date, array(_normalize_token(mention), lit(DATE_LOOKUP_KEY)))
        .when(has_valid_separators, array(_normalize_token(mention)))
    )
    return mentions.select(
        *keys, "first", "last", "mention", explode(lookup_keys).alias("word")
    )


def _build_replacements(
    candidates: DataFrame, keys: Sequence[str], masks: Masks
) -> DataFrame:
    mention = col("mention")
    is_date = col("word") == DATE_LOOKUP_KEY
    matches = candidates.filter(is_date | col("registered").isNotNull())
    resolved_id = when(array_contains("registered", mention), mention).otherwise(
        col("usual")
    )
    shiftable_date = when(is_date & ~masks["skew"].is_bad(mention, TEXT), mention)
    unmasked = matches.withColumns({"_id": resolved_id, "_date": shiftable_date})
    placeholder = when(is_date, DATE_PLACEHOLDER).otherwise(NAME_PLACEHOLDER)
    return apply_masks(unmasked, {"_id": ["encrypt"], "_date": ["skew"]}, masks).select(
        *keys,
        "first",
        "last",
        col("usual").isNotNull().alias("is_id"),
        coalesce("_id", "_date", placeholder).alias("replacement"),
    )


def _apply_replacements() -> Column:
    """Rebuild the text from ``pieces``, replacing each span listed in ``hits``."""

    def text_between(after: Column, before: Column) -> Column:
        n_pieces = greatest(before - after - 1, lit(0))
        return array_join(F.slice("pieces", after + 1, n_pieces), "")

    parts = transform(
        "hits", lambda hit: concat(text_between(hit.after, hit.first), hit.replacement)
    )
    suffix = text_between(element_at("hits", -1).last, size("pieces") + 1)
    return concat(array_join(parts, ""), suffix)
