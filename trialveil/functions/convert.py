"""Safe type conversion that returns null instead of raising when a value cannot be converted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from trialveil.functions.dates import iso_date, iso_timestamp
from trialveil.functions.numbers import plain_decimal, whole_number
from trialveil.functions.text import named

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
CALENDAR_TYPES = (DateType, *TIMESTAMP_TYPES)


def convert(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Convert ``value`` from ``from_type`` to ``to_type``.

    Strings must be plain numbers or ISO dates or timestamps. Casting to an integer truncates the
    fractional part, and casting to a date drops the time. Casts between numbers and dates or
    timestamps return null.
    """
    if from_type == to_type:
        return value
    if isinstance(to_type, StringType):
        return value.try_cast(to_type)
    if isinstance(from_type, StringType):
        return _parse_text(value, to_type)
    if isinstance(from_type, CALENDAR_TYPES) != isinstance(to_type, CALENDAR_TYPES):
        return lit(None).cast(to_type)
    return value.try_cast(to_type)


def to_calendar_date(df: DataFrame, column: str) -> Column:
    """Convert a date, timestamp or ISO string column of ``df`` to a date."""
    value = named(column)
    return convert(value, df.select(value).schema[0].dataType, DateType())


def is_truncated(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Return whether :func:`convert` succeeds but truncates a fractional part or time of day."""
    drops_fraction = isinstance(from_type, FractionalType) and isinstance(
        to_type, IntegralType
    )
    drops_time = isinstance(from_type, TIMESTAMP_TYPES) and isinstance(
        to_type, DateType
    )
    if not (drops_fraction or drops_time):
        return lit(False)
    return coalesce(
        convert(value, from_type, to_type).try_cast(from_type) != value, lit(False)
    )


def _parse_text(text: Column, to_type: DataType) -> Column:
    if isinstance(to_type, DateType):
        return iso_date(text)
    if isinstance(to_type, TIMESTAMP_TYPES):
        return iso_timestamp(text).cast(to_type)
    if isinstance(to_type, IntegralType):
        return whole_number(text, to_type)
    if isinstance(to_type, FractionalType):
        return plain_decimal(text, to_type)
    return text.try_cast(to_type)
