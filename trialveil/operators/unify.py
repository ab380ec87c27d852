"""Conform sources to a common schema and report how conversion affects their values.

Each source is converted before the union, so Spark's implicit type coercion never applies.
Unification is one projection per source and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import StringType, StructField, StructType

from trialveil.errors import SchemaError
from trialveil.functions.convert import convert, is_truncated
from trialveil.functions.logic import any_of
from trialveil.functions.text import is_blank, named, active_flag_names
from trialveil.operators.frames import explode_records, union_with_label

SOURCE_TABLE = "source_table"

Sources = Mapping[str, DataFrame]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert ``df`` to ``schema``. Missing columns and failed conversions become null.

    Columns are matched by name, case-insensitively. Extra columns are dropped.
    """
    source_fields = _fields_by_name(df)
    return df.select(
        *(
            _conform_column(source_fields.get(field.name.lower()), field).alias(
                field.name
            )
            for field in schema
        )
    )


def unify(sources: Sources, schema: StructType) -> DataFrame:
    """Conform the sources to ``schema`` and union them, with a leading ``source_table`` column."""
    return union_with_label(
        {name: conform_to_schema(df, schema) for name, df in sources.items()},
        SOURCE_TABLE,
    )


def require_columns(sources: Sources, schema: StructType) -> None:
    """Raise ``SchemaError`` if any source is missing a column of ``schema``."""
    for name, df in sources.items():
        source_fields = _fields_by_name(df)
        missing = [
            column for column in schema.names if column.lower() not in source_fields
        ]
        if missing:
            raise SchemaError(f"source {name!r} lacks the columns {', '.join(missing)}")


def unify_validated(
    sources: Sources, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split the sources into accepted and rejected rows, both with ``source_table`` first.

    A value is invalid if it is required but blank, or non-blank but fails conversion. Accepted
    rows conform to ``schema``. Rejected rows keep their raw values as strings, followed by
    ``bad_columns``.
    """
    require_columns(sources, schema)
    accepted, rejected = {}, {}
    for name, df in sources.items():
        source_fields = _fields_by_name(df)
        field_pairs = [(source_fields[field.name.lower()], field) for field in schema]
        invalid_flags = {
            target.name: _is_invalid(source, target) for source, target in field_pairs
        }
        is_rejected = any_of(invalid_flags.values())
        accepted[name] = df.filter(~is_rejected)
        rejected[name] = df.filter(is_rejected).select(
            *(
                named(source.name).cast("string").alias(target.name)
                for source, target in field_pairs
            ),
            active_flag_names(invalid_flags).alias("bad_columns"),
        )
    return unify(accepted, schema), union_with_label(rejected, SOURCE_TABLE)


def reconcile(sources: Sources, schema: StructType) -> DataFrame:
    """Count non-null values per source and column, and how many conversion nulls or truncates.

    All counts for a source are computed in a single scan.
    """
    reports = {}
    for name, df in sources.items():
        source_fields = _fields_by_name(df)
        counts = (
            _conversion_counts(source_fields.get(field.name.lower()), field)
            for field in schema
        )
        reports[name] = df.agg(explode_records(counts))
    return union_with_label(reports, SOURCE_TABLE)


def _fields_by_name(df: DataFrame) -> dict[str, StructField]:
    return {field.name.lower(): field for field in df.schema}


def _conform_column(source: StructField | None, target: StructField) -> Column:
    if source is None:
        return lit(None).cast(target.dataType)
    return convert(named(source.name), source.dataType, target.dataType)


def _is_invalid(source: StructField, target: StructField) -> Column:
    value = named(source.name)
    is_missing = (
        is_blank(value) if isinstance(source.dataType, StringType) else value.isNull()
    )
    converts_to_null = _conform_column(source, target).isNull()
    return (
        ~is_missing & converts_to_null
        if target.nullable
        else is_missing | converts_to_null
    )


def _conversion_counts(
    source: StructField | None, target: StructField
) -> dict[str, Column]:
    n_non_null = n_nulled = n_truncated = lit(0).cast("bigint")
    if source is not None:
        n_non_null = count(named(source.name))
        if source.dataType != target.dataType:
            n_nulled = n_non_null - count(_conform_column(source, target))
            n_truncated = count_if(
                is_truncated(named(source.name), source.dataType, target.dataType)
            )
    return {
        "column_name": lit(target.name),
        "in_source": lit(source is not None),
        "n_rows": count("*"),
        "n_filled": n_non_null,
        "n_lost": n_nulled,
        "n_cut": n_truncated,
    }
