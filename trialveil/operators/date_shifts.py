"""Date shifting by a secret per-subject offset that is consistent across tables.

Intervals between a subject's dates are preserved, and a known date reveals only that subject's
offset. The offset is derived from a hash of the id, so tables stay consistent without a join.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, date_sub, make_dt_interval, when
from pyspark.sql.types import DataType, DateType, StringType

from trialveil.errors import SchemaError
from trialveil.functions.convert import CALENDAR_TYPES
from trialveil.functions.dates import (
    ANY_DATE,
    has_four_digit_year,
    format_date_like,
    parse_date,
    extract_time_suffix,
    sentinel_to_null,
    strip_time,
)
from trialveil.functions.masks import subject_shift_days
from trialveil.functions.text import has_column, named

# Suffixes of date column names in the SDTM standard for trial data.
DATE_COLUMN_SUFFIXES = ("dtc", "dt")


def shift_dates_per_subject(
    df: DataFrame,
    salt: str,
    max_shift: int,
    date_texts: Collection[str] = (),
    exclude_cols: Collection[str] = (),
) -> DataFrame:
    """Shift every date back by 1 to ``max_shift`` days, except in ``exclude_cols``.

    A single unshifted date would reveal the offset, so columns are shifted without needing a rule.
    Dates and timestamps keep their type and time of day. Strings keep their format and time if the
    column is in ``date_texts`` or has a date suffix. Unparseable, partial and sentinel dates become
    null, as do dates without a subject id and any other strings that contain a date.
    """
    dtypes = {
        field.name: field.dataType
        for field in df.schema
        if field.name not in exclude_cols
    }
    temporal_cols = [
        name for name in dtypes if isinstance(dtypes[name], CALENDAR_TYPES)
    ]
    string_cols = [name for name in dtypes if isinstance(dtypes[name], StringType)]
    date_text_cols = [
        name
        for name in dtypes
        if name not in temporal_cols
        and (
            name in date_texts
            or (name in string_cols and name.lower().endswith(DATE_COLUMN_SUFFIXES))
        )
    ]
    redacted = {
        name: when(~named(name).rlike(ANY_DATE), named(name))
        for name in string_cols
        if name not in date_text_cols
    }
    if not temporal_cols and not date_text_cols:
        return df.withColumns(redacted)
    if not has_column(df, "usubjid"):
        raise SchemaError(
            f"cannot shift {', '.join(temporal_cols + date_text_cols)} in a table without usubjid"
        )

    shift = col("_shift")
    temp_cols = {name: f"_date_{index}" for index, name in enumerate(date_text_cols)}
    date_strings = {
        temp_col: strip_time(named(name).cast("string"))
        for name, temp_col in temp_cols.items()
    }
    shifted_dates = {
        f"{temp_col}_moved": date_sub(
            sentinel_to_null(parse_date(col(temp_col))), shift
        )
        for temp_col in date_strings
    }
    replacements = {
        name: _shift_date_value(named(name), dtypes[name], shift)
        for name in temporal_cols
    }
    for name, temp_col in temp_cols.items():
        date = col(f"{temp_col}_moved")
        time = extract_time_suffix(named(name).cast("string"))
        formatted = concat(format_date_like(date, col(temp_col)), time)
        replacements[name] = when(has_four_digit_year(date), formatted)
    with_shift = df.withColumn(
        "_shift", subject_shift_days(col("usubjid"), salt, max_shift)
    )
    prepared = with_shift.withColumns(date_strings).withColumns(shifted_dates)
    return prepared.withColumns(replacements | redacted).drop(
        "_shift", *date_strings, *shifted_dates
    )


def _shift_date_value(value: Column, dtype: DataType, shift: Column) -> Column:
    if isinstance(dtype, DateType):
        return date_sub(sentinel_to_null(value), shift)
    is_valid = sentinel_to_null(value.cast("date")).isNotNull()
    return when(is_valid, value - make_dt_interval(shift))
