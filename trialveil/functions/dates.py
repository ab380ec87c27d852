"""Column functions for parsing and formatting date strings.

Trial data contains two kinds. *ISO strings* are ``yyyy``, ``yyyy-m`` or ``yyyy-m-d``, optionally
padded or followed by a time. *Site-formatted strings* are complete dates as entered by a site:
``d/m/yy``, ``yyyy-m-d`` or ``d-Mon-yyyy``. Invalid dates parse to null.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    find_in_set,
    instr,
    lit,
    lower,
    lpad,
    monthname,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    try_to_date,
    when,
)

from trialveil.functions.logic import any_of

_ISO_TEXT = r"(?s)\A *(?!0000)[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[T ]%s)?)?)? *\z"
ISO_DATE = _ISO_TEXT % r".*"
ISO_TIMESTAMP = _ISO_TEXT % r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"

# The three supported site formats: d/m/yy, yyyy-m-d and d-Mon-yyyy.
SLASHED_LAYOUT = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
YEAR_FIRST_LAYOUT = r"\A[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}\z"
MONTH_NAME_LAYOUT = r"\A[0-9]{1,2}-[A-Za-z]{3}-[1-9][0-9]{3}\z"

MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

_MONTH = (
    "(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)(?!\p{L})"
)
_DAY = "[0-9]{1,2}(?:st|nd|rd|th)?"
_NUMERIC_FORMS = [
    "[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}",
    "[0-9]{1,2}(?:-[0-9]{1,2}-|/[0-9]{1,2}/|[.][0-9]{1,2}[.])(?:[0-9]{4}|[0-9]{2})",
    "(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])[0-3][0-9]",
    "(?:19|20)[0-9]{2}[-/](?:0?[1-9]|1[0-2])",
    "(?:0?[1-9]|1[0-2])[-/](?:19|20)[0-9]{2}",
    f"{_DAY}(?: of |[-/. ]{{0,2}}){_MONTH}(?:[-/., ]{{0,2}}(?:[0-9]{{4}}|[0-9]{{2}}))?",
]
_MONTH_FIRST = (
    rf"(?<!\p{{L}}){_MONTH}[-/., ]{{1,2}}(?:[0-9]{{4}}|{_DAY}(?:,? [0-9]{{4}})?)"
)

# Matches full or partial dates in free text, valid or not, with a numeric or English month.
ANY_DATE = f"(?i:(?:(?=[0-9])(?<![0-9])(?:{'|'.join(_NUMERIC_FORMS)})|{_MONTH_FIRST})(?![0-9]))"

# Two-digit years map to the range 1969-2068.
TWO_DIGIT_YEAR_PIVOT = "69"

# Placeholder values that sites enter for unknown dates.
SENTINEL_DATES = ["1900-01-01", "9999-12-31"]

# Inclusive bounds for dates with a four-digit year.
FIRST_DATE = datetime.date(1000, 1, 1)
LAST_DATE = datetime.date(9999, 12, 31)


def iso_date(text: Column) -> Column:
    """Parse an ISO date. A missing month or day defaults to 1; text after the day is ignored."""
    return when(text.rlike(ISO_DATE), try_to_date(text))


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO string as ``timestamp_ntz``. Times are ``hh:mm`` or ``hh:mm:ss[.fraction]``."""
    return when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse a site-formatted date string without trimming it.

    Normalizing to year-first order and parsing once is faster than trying a parser per format.
    """
    year_first = (
        when(text.rlike(YEAR_FIRST_LAYOUT), text)
        .when(text.rlike(SLASHED_LAYOUT), _slashed_to_iso(text))
        .when(text.rlike(MONTH_NAME_LAYOUT), _month_name_to_iso(text))
    )
    return try_to_date(year_first)


def strip_time(text: Column) -> Column:
    """Remove any time component following ``T`` or a space, and trim the result."""
    date_part = regexp_replace(text, r"(?s)[T ][0-9]{1,2}:.*", "")
    return trim(when(text.contains(":"), date_part).otherwise(text))


def extract_time_suffix(text: Column) -> Column:
    """Extract the time component with its leading ``T`` or space, or an empty string if absent."""
    return regexp_extract(
        text, r"[T ][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?", 0
    )


def sentinel_to_null(date: Column) -> Column:
    """Replace sentinel values for unknown dates with null."""
    return when(~any_of(date == sentinel for sentinel in SENTINEL_DATES), date)


def has_four_digit_year(date: Column) -> Column:
    """Check for the four-digit year that site formats require. Null dates return null."""
    return date.between(FIRST_DATE.isoformat(), LAST_DATE.isoformat())


def can_shift(date: Column, days: int) -> Column:
    """Check that a four-digit year stays four digits after shifting. Null dates return null."""
    shift = datetime.timedelta(days)
    if days >= 0:
        return date <= (LAST_DATE - shift).isoformat()
    return date >= (FIRST_DATE - shift).isoformat()


def format_date_like(date: Column, example: Column) -> Column:
    """Format ``date``, zero-padded, in the same site format as ``example``.

    Avoids ``date_format``, which uses the session time zone; some zones have skipped a whole day.
    """
    day = _pad_two_digits(F.day(date))
    year = F.year(date)
    slashed = concat_ws(
        "/", day, _pad_two_digits(F.month(date)), _pad_two_digits(year % 100)
    )
    return (
        when(example.contains("/"), slashed)
        .when(instr(example, "-") == len("yyyy-"), date.cast("string"))
        .otherwise(concat_ws("-", day, monthname(date), year.cast("string")))
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def _slashed_to_iso(text: Column) -> Column:
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    short_year = substring_index(text, "/", -1)
    century = when(short_year >= TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
    return concat_ws("-", concat(century, short_year), month, day)


def _month_name_to_iso(text: Column) -> Column:
    day = substring_index(text, "-", 1)
    month_name = substring_index(substring_index(text, "-", 2), "-", -1)
    month = find_in_set(lower(month_name), lit(MONTH_NAMES))
    return concat_ws("-", substring_index(text, "-", -1), month.cast("string"), day)
