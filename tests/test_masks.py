"""Value-level tests for the five masking functions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import sha256, create_df
from trialveil.functions import masks
from trialveil.session import settings

BAD, GOOD = True, False


def evaluate_mask(spark, mask, dtype, values):
    """Return each value's masked result and whether strict mode would reject the value."""
    df = create_df(spark, f"value {dtype}", *values)
    mask_args = (col("value"), df.schema["value"].dataType)
    is_bad = mask.is_bad(*mask_args) if mask.is_bad else lit(False)
    return [tuple(row) for row in df.select(mask.apply(*mask_args), is_bad).collect()]


UNPARSEABLE_DATES = [
    *(
        "30/02/20",
        "01/02/2003",
        "12-Sept-2020",
        " 2020-01-01",
        "2020-01-01\n",
        "2020-001-01",
    ),
    *(
        "2020-01",
        "2020-01-01T10:00",
        "0999-12-30",
        "9999-12-27",
        "1-Foo-2020",
        "٢٠٢٠-01-01",
        "abc",
    ),
]

CASES = {
    ("encrypt", "string"): {
        None: (None, GOOD),
        "": (None, GOOD),
        **{
            text: (sha256(text), GOOD)
            for text in ("abc", "A", "a ", " ", "é", "\U0001f600")
        },
    },
    ("encrypt", "bigint"): {-12: (sha256("-12"), GOOD)},
    ("skew", "string"): {
        None: (None, GOOD),
        "": (None, GOOD),
        "01/02/69": ("06/02/69", GOOD),
        "31/12/68": ("05/01/69", GOOD),
        "28/02/00": ("04/03/00", GOOD),
        "1/2/03": ("06/02/03", GOOD),
        "2020-02-26": ("2020-03-02", GOOD),
        "2021-2-9": ("2021-02-14", GOOD),
        "1582-10-02": ("1582-10-07", GOOD),
        "9999-12-26": ("9999-12-31", GOOD),
        "28-Feb-2021": ("05-Mar-2021", GOOD),
        "1-JAN-1000": ("06-Jan-1000", GOOD),
        **{text: (text, BAD) for text in UNPARSEABLE_DATES},
    },
    ("skew", "date"): {
        None: (None, GOOD),
        date(2019, 12, 30): (date(2020, 1, 4), GOOD),
    },
    ("skew", "timestamp_ntz"): {
        datetime(2020, 2, 26, 23, 59): (date(2020, 3, 2), GOOD)
    },
    ("generalize", "string"): {
        None: (None, GOOD),
        "0": ("0-9", GOOD),
        " 10 ": ("10-19", GOOD),
        "049.7": ("40-49", GOOD),
        "9.99999999999999999999": ("0-9", GOOD),
        "-0.5": ("0-9", GOOD),
        "-5": ("-10--1", GOOD),
        "2147483647": ("2147483640-2147483649", GOOD),
        **dict.fromkeys(
            ["", ">89", "45,5", "45d", "1e2", ".5", "2147483648"], (None, BAD)
        ),
    },
    ("generalize", "int"): {
        -(2**31): ("-2147483650--2147483641", GOOD),
        75: ("70-79", GOOD),
    },
    ("generalize", "decimal(5,1)"): {Decimal("79.9"): ("70-79", GOOD)},
    ("generalize", "double"): dict.fromkeys(
        [float("nan"), float("inf"), 1e10], (None, BAD)
    ),
    ("recode", "string"): {
        "M": ("Male", GOOD),
        "F": ("Female", GOOD),
        **dict.fromkeys([None, "", "m", "F ", "U", "Male"], (None, BAD)),
    },
    ("recode", "int"): {1: (None, BAD)},
    ("redact", "string"): {None: (None, GOOD), "": ("", GOOD), "a": ("", GOOD)},
    ("redact", "date"): {None: (None, GOOD), date(2020, 1, 1): ("", GOOD)},
}

SESSION_CONFIGS = {
    "ansi": {"spark.sql.ansi.enabled": "true"},
    "not ansi, far from UTC": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Apia",
    },
}


@pytest.mark.parametrize("session", SESSION_CONFIGS)
@pytest.mark.parametrize(("name", "dtype"), CASES)
def test_mask_output_and_strict_validation(spark, session, name, dtype):
    expected = CASES[name, dtype]
    with settings(spark, SESSION_CONFIGS[session]):
        actual = evaluate_mask(spark, masks.DEFAULT_MASKS[name], dtype, expected)
    assert dict(zip(expected, actual)) == expected


@pytest.mark.parametrize("session", SESSION_CONFIGS)
@pytest.mark.parametrize("layout", ["%d/%m/%y", "%Y-%m-%d", "%d-%b-%Y"])
def test_skew_shifts_every_date_in_a_century(spark, session, layout):
    dates = [date(1969, 1, 1) + timedelta(offset) for offset in range(36525)]
    date_strings = [day.strftime(layout) for day in dates]
    with settings(spark, SESSION_CONFIGS[session]):
        actual = evaluate_mask(
            spark, masks.DEFAULT_MASKS["skew"], "string", date_strings
        )
    assert actual == [((day + timedelta(5)).strftime(layout), GOOD) for day in dates]


def test_masks_apply_custom_settings(spark):
    custom_masks = masks.standard_masks(
        salt="pepper", days=-3, width=5, top=90, labels={"1": "one"}
    )

    def apply_mask(name, *values):
        return evaluate_mask(spark, custom_masks[name], "string", values)

    assert apply_mask("encrypt", "a", "") == [(sha256("peppera"), GOOD), (None, GOOD)]
    assert apply_mask("skew", "1000-01-04", "1000-01-03") == [
        ("1000-01-01", GOOD),
        ("1000-01-03", BAD),
    ]
    assert apply_mask("generalize", "89", "90") == [("85-89", GOOD), ("90+", GOOD)]
    assert apply_mask("recode", "1", "M") == [("one", GOOD), (None, BAD)]


@pytest.mark.parametrize("bands", [{"width": 0}, {"width": 10, "top": 85}])
def test_generalize_rejects_invalid_bands(spark, bands):
    with pytest.raises(ValueError):
        masks.generalize(lit("1"), **bands)
