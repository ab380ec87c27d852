"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, lit, max_by, stack, struct, when

from trialveil.functions.text import named
from trialveil.session import create_small_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def union_table_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], schema: str
) -> DataFrame:
    """Union per-table reports that share the DDL ``schema``, prepending a ``table_name`` column.

    ``reports`` may be empty, since the rules and catalog determine the tables at run time.
    """
    if not reports:
        return create_small_df(spark, [], f"table_name string, {schema}")
    return union_with_label(reports, "table_name")


def with_placeholder_rows(
    report: DataFrame, columns: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Add a row of nulls per table and column, so that grouping keeps columns without values."""
    pairs = [(table, column) for table in columns for column in columns[table]]
    placeholders = create_small_df(
        report.sparkSession, pairs, "table_name string, column_name string"
    )
    return report.unionByName(placeholders, allowMissingColumns=True)


def index_of(names: Sequence[str], column: Column) -> Column:
    """Return the zero-based index of the value of ``column`` in a short list of names."""
    return coalesce(*(when(column == name, index) for index, name in enumerate(names)))


def count_present(names: Sequence[str], column: Column) -> Column:
    """Count how many of a short list of names occur in a group, without a distinct-count shuffle."""
    return sum((bool_or(column == name).cast("bigint") for name in names), lit(0))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return each key's row with the greatest ``order_by`` (nulls lowest), plus any ``aggregates``.

    Uses an aggregation rather than a window, so even a heavily skewed key shuffles one row per task.
    """
    value_cols = [
        named(name) for name in df.columns if name.lower() not in map(str.lower, keys)
    ]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    grouped = df.groupBy(*map(named, keys)).agg(latest, *aggregates)
    aggregate_cols = grouped.columns[len(keys) + 1 :]
    return grouped.select("*", "_latest.*").select(
        *map(named, df.columns + aggregate_cols)
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator expression that emits one row per record. Records must share their keys."""
    records = list(records)
    names = list(records[0])
    values = (record[name] for record in records for name in names)
    return stack(lit(len(records)), *values).alias(*names)


def unpivot_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the named columns into rows of ``column_name`` and ``value``, cast to string."""
    string_df = df.select(*(named(name).cast("string") for name in names)).toDF(*names)
    return string_df.unpivot([], None, "column_name", "value")
