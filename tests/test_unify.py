"""Tests for type conversion, schema resolution and source unification."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows, create_df, override_tables
from trialveil.errors import ConfigurationError, SchemaError
from trialveil.operators.schemas import catalog_schema, merge_schemas
from trialveil.operators.standardize import standardize
from trialveil.operators.unify import (
    conform_to_schema,
    reconcile,
    unify,
    unify_validated,
)
from trialveil.plans import unification
from trialveil.session import settings
from trialveil.sources.catalog import COLUMNS_SCHEMA

CONVERSIONS = {
    ("string", "date"): {
        " 2021 ": date(2021, 1, 1),
        "2021-3": date(2021, 3, 1),
        "2021-3-9Tanything": date(2021, 3, 9),
        **dict.fromkeys(
            ["2021-02-30", "21-03-09", "9/3/21", "2021T10:00", "+2021", ""]
        ),
    },
    ("string", "timestamp_ntz"): {
        "2021-03": datetime(2021, 3, 1),
        "2021-03-09T10:30": datetime(2021, 3, 9, 10, 30),
        "2021-03-09 10:30:07.25": datetime(2021, 3, 9, 10, 30, 7, 250000),
        **dict.fromkeys(["2021-03-09T10", "2021-03-09T24:00", "2021-03-09T10:30Z"]),
    },
    ("string", "int"): {
        " -007 ": -7,
        **dict.fromkeys(["1.0", "S01", "2147483648", ""]),
    },
    ("string", "float"): {"+4.5": 4.5, **dict.fromkeys(["NaN", "1e2", "45f", "4,5"])},
    ("decimal(5,1)", "int"): {Decimal("1.9"): 1, Decimal("-1.9"): -1},
    ("bigint", "int"): {2**31 - 1: 2**31 - 1, 2**31: None},
    ("int", "date"): {20210309: None},
    ("boolean", "string"): {True: "true", None: None},
    ("timestamp_ntz", "date"): {datetime(1969, 12, 31, 23, 59): date(1969, 12, 31)},
    ("timestamp_ntz", "string"): {
        datetime(2021, 3, 9, 1, 2, 3, 400000): "2021-03-09 01:02:03.4"
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("source", "wanted"), CONVERSIONS)
def test_value_converts_or_becomes_null(spark, ansi, source, wanted):
    expected = CONVERSIONS[source, wanted]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = conform_to_schema(
            create_df(spark, f"v {source}", *expected),
            StructType.fromDDL(f"v {wanted}"),
        )
        assert dict(zip(expected, (row.v for row in df.collect()))) == expected


@pytest.mark.parametrize(
    ("types", "unified"),
    [
        (["timestamp", "date"], "timestamp_ntz"),
        (["date", "text"], "date"),
        (["varchar", "integer"], "string"),
        (["integer", "numeric"], "int"),
        (["numeric", "double precision"], "double"),
        (["character varying", "integer"], "int"),
        (["bigint", "boolean"], "string"),
    ],
)
def test_catalog_types_resolve_by_precedence(spark, types, unified):
    rows = [("s", "a", "Value", 1, types[0]), ("s", "b", "value", 1, types[1])]
    catalog_df = create_df(
        spark, COLUMNS_SCHEMA, *rows, ("s", "other", "value", 1, "timestamp")
    )
    assert catalog_schema(catalog_df, ["a", "b"]) == StructType.fromDDL(
        f"value {unified}"
    )


def test_source_missing_from_catalog_raises(spark):
    with pytest.raises(ConfigurationError, match="no columns for b"):
        catalog_schema(
            create_df(spark, COLUMNS_SCHEMA, ("s", "a", "x", 1, "text")), ["a", "b"]
        )


def test_merge_schemas_widens_types(spark):
    left = StructType.fromDDL("a smallint, b int, c date, d date, e boolean")
    right = StructType.fromDDL(
        "A bigint, extra float, b decimal(8,2), c timestamp_ntz, d int"
    )
    expected_ddl = (
        "a bigint, extra float, b double, c timestamp_ntz, d string, e boolean"
    )
    assert merge_schemas([left, right]) == StructType.fromDDL(expected_ddl)


def test_union_ignores_column_case_null_fills_and_keeps_duplicates(spark):
    sources = {
        "one": create_df(
            spark, "ID int, `a.b` string, dropped int", (1, "x", 0), (1, "x", 0)
        ),
        "two": create_df(spark, "id string", "2", "two"),
    }
    unified_df = unify(sources, StructType.fromDDL("id int, `a.b` string"))
    assert_rows(
        unified_df,
        ("one", 1, "x"),
        ("one", 1, "x"),
        ("two", 2, None),
        ("two", None, None),
    )


def test_validation_quarantines_invalid_rows_with_raw_values(spark):
    df = create_df(
        spark, "id string, n string", ("a", "1"), ("b", " "), (" ", "x"), ("c", "1.5")
    )
    schema = StructType.fromDDL("id string not null, n int")
    valid_df, rejected_df = unify_validated({"s": df}, schema)
    assert_rows(valid_df, ("s", "a", 1), ("s", "b", None))
    assert_rows(rejected_df, ("s", " ", "x", "id,n"), ("s", "c", "1.5", "n"))


def test_reconciliation_distinguishes_nulled_from_truncated_values(spark):
    df = create_df(
        spark,
        "n double, t timestamp_ntz",
        (1.0, datetime(2021, 1, 1)),
        (1.5, datetime(2021, 1, 1, 8)),
        (1e12, None),
    )
    assert_rows(
        reconcile({"s": df}, StructType.fromDDL("n int, t date, absent string")),
        ("s", "n", True, 3, 3, 1, 1),
        ("s", "t", True, 3, 2, 0, 1),
        ("s", "absent", False, 3, 0, 0, 0),
    )


def test_unify_demographics_requires_all_nine_columns(spark, small_sample, target):
    source = override_tables(
        spark, small_sample, dm_source2=create_df(spark, "usubjid string", "a")
    )
    with pytest.raises(SchemaError, match="dm_source2.*siteid"):
        unification.unify_demographics(spark, source, target)
    assert target.names() == []


def test_rerun_overwrites_unified_table(spark, small_sample, target):
    unification.unify_adverse_events(spark, small_sample, target)
    unification.unify_adverse_events(spark, small_sample, target, tables=["ae_source2"])
    source_df = spark.read.parquet(f"{small_sample}/ae_source2.parquet")
    stored_df = target.read(unification.UNIFIED_EVENTS)
    assert (stored_df.columns, stored_df.count()) == (
        source_df.columns,
        source_df.count(),
    )


def test_standardize_normalizes_spellings_and_units(spark):
    df = create_df(
        spark,
        "sex string, age float, ageu string, dthfl string, arm string, armcd string",
        ("Female", 18.0, "Months", "yes", "LOW DOSE", "low"),
        ("m ", 40.0, None, "", "Low dose ", "LOW"),
        ("U", 999.0, "YEARS", "N", "Low dose", ""),
        (None, 3.0, "furlongs", None, " ", None),
    )
    assert_rows(
        standardize(df),
        ("F", 1.5, "YEARS", "Y", "Low dose", "LOW"),
        ("M", 40.0, "YEARS", None, "Low dose", "LOW"),
        (None, None, None, "N", "Low dose", None),
        (None, None, None, None, None, None),
    )
