"""Column functions for working with strings."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    sort_array,
    translate,
    trim,
    when,
)

_LATIN_LETTERS = "".join(map(chr, range(0xE0, 0x180)))
_BASE_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
)


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def has_column(df: DataFrame, name: str) -> bool:
    """Check whether a column exists, ignoring its case. ``name`` must be lowercase."""
    return name in map(str.lower, df.columns)


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def ascii_upper(text: Column, drop: str = "") -> Column:
    """Uppercase ASCII letters only, and remove the characters in ``drop``."""
    return translate(text, string.ascii_lowercase + drop, string.ascii_uppercase)


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase a string and strip accents, whether precomposed or combining."""
    lower = F.lower(text)
    unaccented = regexp_replace(
        translate(lower, _LATIN_LETTERS, _BASE_LETTERS), r"\p{M}", ""
    )
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower).otherwise(unaccented)


def normalize_id(subject_id: Column) -> Column:
    """Uppercase an ID's ASCII letters and remove spaces and hyphens. Empty results become null."""
    return nullif(ascii_upper(subject_id, drop=" -"), lit(""))


def join_sorted(items: Column) -> Column:
    """Sort a string array by code point and join its elements with commas."""
    return array_join(sort_array(items), ",")


def active_flag_names(flags: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of all true flags, or null if there are none."""
    names = concat_ws(",", *(when(flags[name], name) for name in sorted(flags)))
    return nullif(names, lit(""))
