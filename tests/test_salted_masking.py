"""Tests for salted hashing and per-subject date shifts. Salts and inline IDs are synthetic."""

import itertools
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date, datetime, time, timedelta

import pytest

from tests.support import run_sql, sha256, create_df
from trialveil.errors import ConfigurationError, SchemaError
from trialveil.functions import sql
from trialveil.operators.date_shifts import shift_dates_per_subject
from trialveil.plans.deidentify import deidentify_salted
from trialveil.plans.releases import deidentify_labs_salted

# Two-digit years can be parsed into the wrong century.
CENTURY = timedelta(36_525)

# Key columns for each table that has both mask rules and a key.
KEYS = {
    "demographics": ["dm_id"],
    "ae_source1": ["ae_id"],
    "ae_source2": ["ae_id"],
    "lab_results": ["result_id", "revision"],
}


def parse_timestamp(value):
    """Convert a date, timestamp or supported date string to a datetime; else return ``None``."""
    if isinstance(value, date):
        return value if isinstance(value, datetime) else datetime.combine(value, time())
    for fmt in ("%Y-%m-%d", "%d/%m/%y", "%d-%b-%Y"):
        with suppress(ValueError):
            return datetime.strptime(
                re.sub(r"[T ]\d\d?:.*", "", value or "").strip(" "), fmt
            )
    return None


def verify_date_shifts(masked_df, folder, table_name, key_cols, date_col, raw_date_sql):
    """Check each masked row against its raw ID and date, yielding (subject ID, days shifted)."""
    raw_rows = run_sql(
        folder, f"SELECT *, {raw_date_sql} AS day FROM {table_name}"
    ).to_pylist()
    raw_by_key = {
        tuple(row[col] for col in key_cols): (row["usubjid"], row["day"])
        for row in raw_rows
    }
    masked_rows = masked_df.select(*key_cols, "usubjid", date_col).collect()
    assert len(masked_rows) == len(raw_rows)
    for *row_key, pseudonym, shifted_date in masked_rows:
        subject_id, original_date = raw_by_key[tuple(row_key)]
        assert pseudonym == (sha256("pepper" + subject_id) if subject_id else None)
        assert (shifted_date is not None) == bool(subject_id and original_date)
        if shifted_date:
            yield subject_id, (original_date - shifted_date).days


def test_lab_date_shifts_are_consistent_per_subject_and_cover_full_range(spark, sample):
    masked_df = deidentify_labs_salted(spark, sample, salt="pepper")
    raw_date_sql = sql.skewable_date("lbdtc")
    shifts = set(
        verify_date_shifts(
            masked_df, sample, "lab_results", KEYS["lab_results"], "lbdtc", raw_date_sql
        )
    )
    assert len(shifts) == len(dict(shifts))
    assert {days for _, days in shifts} == set(range(1, 366))


def test_all_dates_and_timestamps_share_one_shift_per_subject(
    spark, any_tables, target
):
    deidentify_salted(spark, any_tables, target, salt="pepper")
    shifts_by_subject = defaultdict(set)
    n_shifted = Counter()
    for table_name, key_cols in KEYS.items():
        raw, released = (
            run_sql(any_tables, f"FROM {table_name}"),
            target.read(table_name).toArrow(),
        )
        assert released.num_rows == raw.num_rows
        date_cols = [
            field.name for field in raw.schema if re.search("dtc?$|_at$", field.name)
        ]
        raw_by_key = {
            tuple(row[col] for col in key_cols): row for row in raw.to_pylist()
        }
        for row, date_col in itertools.product(released.to_pylist(), date_cols):
            raw_row = raw_by_key[tuple(row[col] for col in key_cols)]
            n_shifted[table_name, date_col] += row[date_col] is not None
            if row[date_col] is not None:
                shift = parse_timestamp(raw_row[date_col]) - parse_timestamp(
                    row[date_col]
                )
                shifts_by_subject[raw_row["usubjid"]].add(shift % CENTURY)
    assert all(count > 20 for count in n_shifted.values())
    assert all(len(shifts) == 1 for shifts in shifts_by_subject.values())
    assert set().union(*shifts_by_subject.values()) <= {
        timedelta(days) for days in range(1, 366)
    }


def test_birth_dates_with_two_digit_years_keep_format_and_stay_in_past(
    spark, sample, target
):
    deidentify_salted(spark, sample, target, salt="pepper")
    birth_dates = [
        text
        for (text,) in target.read("dm_source3").select("brthdtc").dropna().collect()
    ]
    assert any("/" in text for text in birth_dates)
    assert (
        max(parse_timestamp(text).year for text in birth_dates if "/" not in text)
        <= 2025
    )


def test_different_salts_produce_different_shifts(spark, small_sample):
    first_df, second_df = (
        deidentify_labs_salted(spark, small_sample, salt).drop("usubjid").dropna()
        for salt in ("one", "other")
    )
    assert first_df.intersectAll(second_df).count() < 0.15 * first_df.count()


def test_dates_that_would_leak_the_shift_become_null(spark):
    values = [
        " 2021-03-02T10:00",
        "2/3/21",
        "2021-03",
        "1900-01-01",
        "9999-12-31",
        "soon",
    ]
    schema = "USUBJID string, text string, time timestamp_ntz, note string"
    df = create_df(
        spark, schema, *(("s", text, datetime(2021, 3, 2, 10), text) for text in values)
    )
    shifted_rows = shift_dates_per_subject(
        df, "pepper", max_shift=1, date_texts=["text"]
    ).collect()
    assert [row.text for row in shifted_rows] == ["2021-03-01T10:00", "01/03/21"] + [
        None
    ] * 4
    assert [row.note for row in shifted_rows] == [None] * 5 + ["soon"]
    assert {row.time for row in shifted_rows} == {datetime(2021, 3, 1, 10)}


def test_salt_and_subject_id_column_are_required(spark, small_sample):
    with pytest.raises(ConfigurationError):
        deidentify_salted(spark, small_sample, salt="")
    with pytest.raises(SchemaError):
        shift_dates_per_subject(create_df(spark, "day date"), "pepper", max_shift=1)
