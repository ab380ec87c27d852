"""Telling two versions of a table apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from trialveil.functions.text import named, raised_flags


def changes(earlier: DataFrame, later: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key on which two tables with one row per key differ: the ``change`` and both rows.

    The change is ``added``, ``removed`` or ``changed``; for the last, ``changed_columns`` names the
    columns. Null equals only null, a column that one table lacks is null there, and a column whose
    type has changed is compared as text.
    """
    types = {"old": dict(earlier.dtypes), "new": dict(later.dtypes)}
    old, new = col("old"), col("new")

    def value(side: str, name: str) -> Column:
        held = col(side)[name] if name in types[side] else lit(None)
        return (
            held
            if types["old"].get(name) == types["new"].get(name)
            else held.cast("string")
        )

    differs = {
        name: ~value("old", name).eqNullSafe(value("new", name))
        for name in types["old"] | types["new"]
    }

    def packed(rows: DataFrame, label: str) -> DataFrame:
        return rows.select(*keys, struct(*map(named, rows.columns)).alias(label))

    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    both = packed(earlier, "old").join(packed(later, "new"), list(keys), "full")
    compared = both.withColumns(
        {
            "change": change,
            "changed_columns": when(change == "changed", raised_flags(differs)),
        }
    )
    return compared.filter(
        (col("change") != "changed") | col("changed_columns").isNotNull()
    )
