"""Column functions for parsing numeric strings.

Spark's casts also accept exponents, ``NaN`` and type suffixes such as ``45d``. In manually entered
data these are typos, so each parser validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import DataType

PLAIN_DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
WHOLE_NUMBER = r"\A *[+-]?[0-9]+ *\z"


def plain_decimal(text: Column, dtype: DataType | str = "double") -> Column:
    """Parse digits with an optional sign and fractional part, returning null for other input."""
    return when(text.rlike(PLAIN_DECIMAL), text.try_cast(dtype))


def whole_number(text: Column, dtype: DataType | str = "int") -> Column:
    """Parse an optionally signed integer, returning null on invalid input or overflow."""
    return when(text.rlike(WHOLE_NUMBER), text.try_cast(dtype))


def integer_part(text: Column) -> Column:
    """Return the integer part of a decimal string, or null if invalid or outside int32 range.

    Truncates the string instead of parsing a float, so a long fractional part cannot round up.
    """
    return when(
        text.rlike(PLAIN_DECIMAL), substring_index(text, ".", 1).try_cast("int")
    )
