"""The five built-in masking functions and their input validation checks.

All masks preserve nulls. A value that a mask cannot handle is flagged as *bad*: lenient mode
accepts the mask's output for it, while strict mode rejects it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    date_add,
    lit,
    pmod,
    sha2,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from trialveil.functions.convert import CALENDAR_TYPES
from trialveil.functions.dates import (
    can_shift,
    has_four_digit_year,
    format_date_like,
    parse_date,
)
from trialveil.functions.numbers import integer_part
from trialveil.functions.text import empty_to_null, is_non_empty

# Defaults for the date shift, numeric band width and sex code labels.
SHIFT_DAYS = 5
BAND_WIDTH = 10
SEX_LABELS = MappingProxyType({"M": "Male", "F": "Female"})

TEXT = StringType()

DIGEST_ITERATIONS = 100_000


def encrypt(value: Column, salt: str = "") -> Column:
    """Return the salted SHA-256 hex digest of the value as a string. Empty strings become null.

    Hashing is deterministic, so hashed IDs still work as join keys across tables.
    """
    text = value.cast("string")
    return when(text != "", sha2(concat(lit(salt), text) if salt else text, 256))


def skew(value: Column, dtype: DataType = TEXT, days: int = SHIFT_DAYS) -> Column:
    """Shift a date by ``days``.

    Date and timestamp columns return a date. Site-formatted strings keep their format, empty
    strings become null, and all other strings pass through unchanged.
    """
    return _format_shifted_date(value, dtype, _parse_and_shift_date(value, dtype, days))


def generalize(
    value: Column,
    dtype: DataType = TEXT,
    width: int = BAND_WIDTH,
    top: int | None = None,
) -> Column:
    """Bin a number into a band such as ``70-79``, top-coding from ``top`` upwards (e.g. ``90+``).

    Fractions are truncated first. Non-numeric values and those outside int32 range become null.
    """
    if width < 1:
        raise ValueError(f"band width must be positive, not {width}")
    if top is not None and top % width:
        raise ValueError(f"top age {top} must be a multiple of the band width {width}")
    number = _parse_band_input(value, dtype).cast("bigint")
    low = number - pmod(number, lit(width))
    band = concat(low.cast("string"), lit("-"), (low + (width - 1)).cast("string"))
    return band if top is None else when(low >= top, f"{top}+").otherwise(band)


def recode(value: Column, labels: Mapping[str, str] = SEX_LABELS) -> Column:
    """Map codes to labels by exact match. Unmapped values become null."""
    code = value.cast("string")
    return coalesce(*(when(code == key, label) for key, label in labels.items()))


def redact(value: Column) -> Column:
    """Replace non-null values with an empty string, preserving only missingness."""
    return when(value.isNotNull(), "")


def skewable_date(text: Column, days: int = SHIFT_DAYS) -> Column:
    """Return the parsed, unshifted date if :func:`skew` can shift it, otherwise null."""
    date = parse_date(text)
    return when(has_four_digit_year(date_add(date, days)), date)


def subject_shift_days(subject_id: Column, salt: str, max_days: int) -> Column:
    """Derive a secret, deterministic shift of 1 to ``max_days`` days from the salt and subject ID.

    The hash uses a domain-separation prefix, so the released pseudonym does not reveal the shift.
    """
    if max_days < 1:
        raise ValueError(f"the largest shift must be positive, not {max_days}")
    digest = encrypt(subject_id, salt=f"date-shift:{salt}:")
    return (crc32(digest) % max_days + 1).cast("int")


def is_bad_date(
    value: Column, dtype: DataType = TEXT, days: int = SHIFT_DAYS
) -> Column:
    """Flag non-empty strings that :func:`skew` would leave unmasked."""
    if isinstance(dtype, CALENDAR_TYPES):
        return lit(False)
    text = value.cast("string")
    return is_non_empty(text) & ~can_shift(parse_date(text), days).eqNullSafe(True)


def is_bad_number(value: Column, dtype: DataType = TEXT) -> Column:
    """Flag non-null values, including empty strings, that :func:`generalize` cannot bin."""
    return value.isNotNull() & _parse_band_input(value, dtype).isNull()


def is_invalid_code(value: Column, labels: Mapping[str, str] = SEX_LABELS) -> Column:
    """Flag values, including nulls, that :func:`recode` cannot map to a label."""
    return recode(value, labels).isNull()


def _parse_and_shift_date(value: Column, dtype: DataType, days: int) -> Column:
    is_temporal = isinstance(dtype, CALENDAR_TYPES)
    return date_add(
        value.cast("date") if is_temporal else parse_date(value.cast("string")), days
    )


def _format_shifted_date(value: Column, dtype: DataType, moved: Column) -> Column:
    if isinstance(dtype, CALENDAR_TYPES):
        return moved
    text = value.cast("string")
    formatted = format_date_like(moved, text)
    return when(has_four_digit_year(moved), formatted).otherwise(empty_to_null(text))


def _parse_band_input(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, NumericType):
        return value.try_cast("int")
    return integer_part(value.cast("string"))


@dataclass(frozen=True)
class Mask:
    """A transformation that rules reference by name. Its callables take a column and its data type.

    A mask that reuses an expensive expression can also be defined in two steps: ``parse`` computes
    the intermediate value once per row, and ``finish`` receives it as a third argument.
    """

    apply: Callable[[Column, DataType], Column]
    is_bad: Callable[[Column, DataType], Column] | None = None
    parse: Callable[[Column, DataType], Column] | None = None
    finish: Callable[[Column, DataType, Column], Column] | None = None


Masks = Mapping[str, Mask]


def standard_masks(
    salt: str = "",
    days: int = SHIFT_DAYS,
    width: int = BAND_WIDTH,
    top: int | None = None,
    labels: Mapping[str, str] = SEX_LABELS,
) -> dict[str, Mask]:
    """Return the built-in masks, keyed by the names used in rules. Add entries for custom masks."""
    return {
        "encrypt": Mask(lambda value, _: encrypt(value, salt)),
        "skew": Mask(
            partial(skew, days=days),
            partial(is_bad_date, days=days),
            parse=partial(_parse_and_shift_date, days=days),
            finish=_format_shifted_date,
        ),
        "generalize": Mask(partial(generalize, width=width, top=top), is_bad_number),
        "recode": Mask(
            lambda value, _: recode(value, labels),
            lambda value, _: is_invalid_code(value, labels),
        ),
        "redact": Mask(lambda value, _: redact(value)),
    }


def settings_digest(masks: Masks, context: str) -> str:
    """Fingerprint the mask expressions for string input, using a slow hash to protect the salt."""
    expressions = [
        f"{name} {masks[name].apply(col('value'), TEXT)}" for name in sorted(masks)
    ]
    payload = "\n".join(expressions).encode()
    return hashlib.pbkdf2_hmac(
        "sha256", payload, context.encode(), DIGEST_ITERATIONS
    ).hex()


DEFAULT_MASKS: Masks = MappingProxyType(standard_masks())
