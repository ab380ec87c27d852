"""Deduplicate cumulative snapshots of logged conversations and render them as training text.

A chat service that logs the full history with every request stores many snapshots of the same
conversation. A rolling hash identifies every prefix of every conversation, and an anti-join drops
conversations that are a proper prefix of another. Only hashes are compared; text is shuffled only
for rendering.

Turns are split into parts of ``part_turns`` turn numbers, so a very long conversation is spread
across many tasks. Only the DataFrame API is used.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    xxhash64,
)

from trialveil.llm.staging import DIGEST_COLUMNS, digest, staged
from trialveil.operators.joins import lookup_join, null_safe_join

TURNS_PER_PART = 4096

PART_KEY = ["conv_id", "part"]
PREFIX_HASH_COLUMNS = ["prefix_high", "prefix_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters inserted before a turn's role, between its role and text, and after its text."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"


def find_maximal_conversations(
    turns_df: DataFrame, *, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` of each conversation that is not a prefix of a longer one.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by
    their sequence of roles and full texts, regardless of turn numbering. Duplicate conversations
    are reduced to the one with the smallest id, and ``n_copies`` holds the original count.

    A null role is treated as ``unknown`` and a null text as empty. Duplicate rows count once. Null
    turn numbers sort last, and ties on turn number are broken by hash. Rows with a null id form one
    conversation, which has the lowest priority among duplicates. Other columns are ignored, and
    empty input produces an empty result.
    """
    hashed_df = staged(
        _normalize_turns(turns_df, part_turns).drop("role", "text").distinct()
    )
    numbered_df = _add_running_totals(
        hashed_df, {"position": lit(1)}, F.sum, operator.add
    )
    hash_exprs = {
        name: xxhash64("position", c)
        for name, c in zip(PREFIX_HASH_COLUMNS, DIGEST_COLUMNS)
    }
    rolling_hash_df = _add_running_totals(
        numbered_df, hash_exprs, bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    prefixes_df = staged(
        rolling_hash_df.select("conv_id", "position", *PREFIX_HASH_COLUMNS)
    )

    full_hashes_df = prefixes_df.groupBy("conv_id").agg(
        *(max_by(c, "position").alias(c) for c in PREFIX_HASH_COLUMNS)
    )
    deduped_df = full_hashes_df.groupBy(PREFIX_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    prefix_counts_df = (
        prefixes_df.groupBy(PREFIX_HASH_COLUMNS)
        .agg(count("*").alias("n_passing"))
        .alias("passing")
    )
    same_hash = [col(f"whole.{c}") == col(f"passing.{c}") for c in PREFIX_HASH_COLUMNS]
    is_proper_prefix = col("n_passing") > col("n_copies")
    maximal_df = deduped_df.alias("whole").join(
        prefix_counts_df, [*same_hash, is_proper_prefix], "left_anti"
    )
    return maximal_df.select("conv_id", "n_copies")


def render_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations selected by :func:`find_maximal_conversations` as training text.

    Nulls, duplicates and ties are handled as in that function.

    Returns ``conv_id``, ``part``, ``n_copies``, ``n_turns`` and ``text``. A conversation with turn
    numbers in ``[0, part_turns)`` produces one row, with part 0. Others are split at multiples of
    ``part_turns``; concatenate their texts in ``part`` order, nulls last, to get the full text.
    """
    maximal_df = staged(find_maximal_conversations(turns_df, part_turns=part_turns))
    maximal_turns_df = lookup_join(
        _normalize_turns(turns_df, part_turns),
        maximal_df,
        ["conv_id"],
        "inner",
        null_safe=True,
    )
    rendered = concat(
        lit(template.before_role),
        "role",
        lit(template.before_text),
        "text",
        lit(template.after_text),
    )
    sorted_turns = sort_array(
        collect_set(struct("turn", *DIGEST_COLUMNS, rendered.alias("rendered")))
    )
    parts_df = maximal_turns_df.groupBy(*PART_KEY, "n_copies").agg(
        sorted_turns.alias("turns")
    )
    return parts_df.select(
        *PART_KEY,
        "n_copies",
        size("turns").cast("long").alias("n_turns"),
        array_join("turns.rendered", "").alias("text"),
    )


def _normalize_turns(turns_df: DataFrame, part_turns: int) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    return turns_df.select(
        "conv_id",
        floor(col("turn") / part_turns).alias("part"),
        "turn",
        *digest(role, text),
        role.alias("role"),
        text.alias("text"),
    )


def _add_running_totals(
    turns_df: DataFrame,
    exprs: Mapping[str, Column],
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running total per expression, combining the current part's with those of earlier parts."""
    turn_window = Window.partitionBy(PART_KEY).orderBy("turn", *DIGEST_COLUMNS)
    part_window = Window.partitionBy("conv_id").orderBy(col("part").asc_nulls_last())
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)

    part_totals_df = turns_df.groupBy(PART_KEY).agg(
        *(agg_fn(expr).alias(name) for name, expr in exprs.items())
    )
    carry = struct(
        *(agg_fn(col(name)).over(preceding_window).alias(name) for name in exprs)
    )
    carry_df = part_totals_df.select(*PART_KEY, carry.alias("carry"))
    non_null_carry_df = carry_df.filter(col("carry")[next(iter(exprs))].isNotNull())
    running_totals = {
        name: combine_fn(
            agg_fn(expr).over(running_window), coalesce(col("carry")[name], lit(0))
        )
        for name, expr in exprs.items()
    }
    return (
        null_safe_join(turns_df, non_null_carry_df, PART_KEY, "left")
        .withColumns(running_totals)
        .drop("carry")
    )
