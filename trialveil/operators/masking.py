"""Apply masking rules to a table and check it for values that the masks cannot handle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from trialveil.functions.logic import any_of
from trialveil.functions.masks import DEFAULT_MASKS, Masks
from trialveil.functions.text import named, active_flag_names
from trialveil.operators.rules import TableRules


class MaskRule(NamedTuple):
    """A single mask applied to a column. The column name keeps the table's casing."""

    column: str
    mask: str


@dataclass(frozen=True)
class StrictCheckResult:
    """Strict validation result. ``bad_values`` holds the invalid row count per failing rule."""

    n_rows: int
    n_bad_rows: int
    has_rules: bool
    missing_columns: list[str]
    bad_values: dict[MaskRule, int]

    @property
    def defects(self) -> list[str]:
        """The column and cause of each defect. Values are omitted because they may contain PII."""
        if not self.has_rules:
            return ["it has no rules"]
        missing = [
            f"column {name!r} has a rule but is missing"
            for name in self.missing_columns
        ]
        invalid = [
            f"column {column!r} has {count} values that {mask} cannot handle"
            for (column, mask), count in self.bad_values.items()
        ]
        return missing + invalid


def resolve_mask_chains(
    df: DataFrame, rules: TableRules, masks: Masks = DEFAULT_MASKS
) -> TableRules:
    """Return the masks for each column, skipping missing columns and unknown transformations."""
    chains = {
        column: [mask for mask in rules.get(column.lower(), ()) if mask in masks]
        for column in df.columns
    }
    return {column: chain for column, chain in chains.items() if chain}


def missing_columns(df: DataFrame, rules: TableRules) -> list[str]:
    """Return the columns that have a rule but are missing from the table."""
    return sorted(set(rules).difference(column.lower() for column in df.columns))


def apply_masks(
    df: DataFrame, rules: TableRules, masks: Masks = DEFAULT_MASKS
) -> DataFrame:
    """Mask each column that has a rule, without a shuffle. Supports streaming DataFrames."""
    for layer in _iter_mask_layers(resolve_mask_chains(df, rules, masks)):
        df = _apply_layer(df, layer, masks)
    return df


def invalid_value_flags(
    df: DataFrame, rules: TableRules, masks: Masks = DEFAULT_MASKS
) -> dict[MaskRule, Column]:
    """Return a column flagging invalid raw values for each distinct rule with a validity check."""
    chains = resolve_mask_chains(df, rules, masks)
    return _build_invalid_flags(
        df, [MaskRule(name, mask) for name in chains for mask in chains[name]], masks
    )


def run_strict_check(
    df: DataFrame, rules: TableRules, masks: Masks = DEFAULT_MASKS
) -> StrictCheckResult:
    """Validate all rules and values in one scan, reading only the columns that can be invalid.

    When a column has several masks, each is validated against the output of the previous one.
    """
    flag_columns: dict[MaskRule, list[Column]] = {}
    flagged_df = df
    for depth, layer in enumerate(
        _iter_mask_layers(resolve_mask_chains(df, rules, masks))
    ):
        flags = {}
        for index, (rule, is_invalid) in enumerate(
            _build_invalid_flags(flagged_df, layer, masks).items()
        ):
            flag_name = f"_bad_{depth}_{index}"
            flags[flag_name] = is_invalid
            flag_columns.setdefault(rule, []).append(col(flag_name))
        flagged_df = _apply_layer(flagged_df.withColumns(flags), layer, masks)

    rule_flags = {rule: any_of(columns) for rule, columns in flag_columns.items()}
    n_rows, n_bad_rows, *counts = flagged_df.agg(
        F.count("*"),
        count_if(any_of(rule_flags.values())),
        *map(count_if, rule_flags.values()),
    ).first()
    bad_values = {rule: count for rule, count in zip(rule_flags, counts) if count}
    return StrictCheckResult(
        n_rows, n_bad_rows, bool(rules), missing_columns(df, rules), bad_values
    )


def split_invalid_rows(
    df: DataFrame, rules: TableRules, masks: Masks = DEFAULT_MASKS
) -> tuple[DataFrame, DataFrame]:
    """Split a table into masked valid rows and unmasked invalid rows with their ``bad_columns``."""
    rule_flags = invalid_value_flags(df, rules, masks)
    column_flags = {
        column: any_of(
            flag for rule, flag in rule_flags.items() if rule.column == column
        )
        for column, _ in rule_flags
    }
    is_invalid = any_of(column_flags.values())
    valid_df = apply_masks(df.filter(~is_invalid), rules, masks)
    return valid_df, df.filter(is_invalid).withColumn(
        "bad_columns", active_flag_names(column_flags)
    )


def _iter_mask_layers(chains: TableRules) -> Iterator[list[MaskRule]]:
    """Yield masks in layers: the first mask of every column, then the second, and so on.

    A mask references its input several times, so nesting masks in one expression would multiply
    the work. Using one projection per layer computes each value once.
    """
    for depth in range(max(map(len, chains.values()), default=0)):
        yield [
            MaskRule(column, chain[depth])
            for column, chain in chains.items()
            if depth < len(chain)
        ]


def _apply_layer(df: DataFrame, layer: list[MaskRule], masks: Masks) -> DataFrame:
    parsed_columns, masked_columns = {}, {}
    for name, mask_name in layer:
        mask = masks[mask_name]
        value = named(name)
        dtype = df.schema[name].dataType
        if mask.parse is None:
            masked_columns[name] = mask.apply(value, dtype)
        else:
            temp_name = f"_parsed_{len(parsed_columns)}"
            parsed_columns[temp_name] = mask.parse(value, dtype)
            masked_columns[name] = mask.finish(value, dtype, col(temp_name))
    return (
        df.withColumns(parsed_columns).withColumns(masked_columns).drop(*parsed_columns)
    )


def _build_invalid_flags(
    df: DataFrame, rules: list[MaskRule], masks: Masks
) -> dict[MaskRule, Column]:
    return {
        rule: masks[rule.mask].is_bad(
            named(rule.column), df.schema[rule.column].dataType
        )
        for rule in dict.fromkeys(rules)
        if masks[rule.mask].is_bad is not None
    }
