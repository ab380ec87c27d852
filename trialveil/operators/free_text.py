"""Detection of identifiers in free text, which masking the identifier columns does not cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    upper,
)

from trialveil.operators.joins import lookup_join
from trialveil.session import checkpoint_to_parquet

# A token is a maximal run of these characters.
TOKEN_CHARACTER = "[A-Za-z0-9-]"


def count_id_mentions(
    df: DataFrame,
    register: DataFrame,
    row_key: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Count occurrences of each registered id as a token in ``text``, ignoring ASCII case.

    Counts are per ``row_key``, across all versions. Rows with the same ``row_key`` and
    ``version_cols`` are duplicates and count once. Tokens are extracted map-side, and only those
    whose first character and length could match an id are shuffled, which excludes nearly all prose.
    """
    ids = register.filter(col("usubjid").rlike(rf"\A{TOKEN_CHARACTER}+\z")).select(
        upper("usubjid").alias("mentioned_id")
    )
    tokens = regexp_extract_all("text", lit(_build_id_pattern(ids)), 0)
    candidates = (
        df.dropna(subset="text")
        .select(*row_key, *version_cols, posexplode(tokens).alias("position", "token"))
        .groupBy(*row_key, upper("token").alias("mentioned_id"))
        .agg(count_distinct(struct(*version_cols, "position")).alias("n_mentions"))
    )
    return lookup_join(
        checkpoint_to_parquet(candidates), ids.distinct(), ["mentioned_id"], "left_semi"
    )


def _build_id_pattern(ids: DataFrame) -> str:
    """Build a regex matching every id, with one alternative per first character (37 at most)."""
    suffix_len = length("mentioned_id") - 1
    lengths = (
        ids.groupBy(left("mentioned_id", lit(1)))
        .agg(F.min(suffix_len), F.max(suffix_len))
        .collect()
    )
    patterns = [
        f"{prefix}{TOKEN_CHARACTER}{{{min_len},{max_len}}}"
        for prefix, min_len, max_len in lengths
    ]
    alternation = "|".join(sorted(patterns)) or "(?!)"
    return rf"(?i)(?<!{TOKEN_CHARACTER})(?:{alternation})(?!{TOKEN_CHARACTER})"
