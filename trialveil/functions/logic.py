"""Helpers for boolean expressions and conditional aggregation."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def total(amount: Column, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if none match."""
    filtered_amount = amount if where is None else when(where, amount)
    return coalesce(F.sum(filtered_amount), lit(0))
