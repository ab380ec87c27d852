"""Schema merging and type resolution for sources with different columns and types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    lower,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from trialveil.errors import ConfigurationError
from trialveil.functions.convert import CALENDAR_TYPES
from trialveil.functions.text import join_sorted
from trialveil.session import collect_metadata

# Unified types in order of precedence, each with the database type names that map to it.
# A column that matches none of these names defaults to string.
TYPE_PRECEDENCE = {
    "timestamp": ["timestamp"],
    "date": ["date"],
    "string": ["varchar", "text"],
    "int": ["integer"],
    "double": ["double precision", "numeric"],
}

SPARK_TYPES = {
    "timestamp": TimestampNTZType(),
    "date": DateType(),
    "string": StringType(),
    "int": IntegerType(),
    "double": DoubleType(),
}

INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


def resolve_types(catalog_columns: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return each column's source types and unified type across ``tables``, in any schema."""
    columns = (
        catalog_columns.filter(col("table_name").isin(list(tables)))
        .groupBy("column_name")
        .agg(
            collect_set("data_type").alias("types"),
            collect_set("table_name").alias("tables"),
        )
    )
    return columns.select(
        "column_name",
        join_sorted(col("types")).alias("data_types"),
        size("tables").cast("bigint").alias("n_tables"),
        _unified_type(col("types")).alias("unified_type"),
    )


def catalog_schema(catalog_columns: DataFrame, tables: Sequence[str]) -> StructType:
    """Build a nullable schema with every column that the catalog lists for ``tables``.

    Names are lowercased so that columns match case-insensitively across sources.
    """
    column_location = struct("table_name", "table_schema", "ordinal_position")
    columns = collect_metadata(
        catalog_columns.filter(col("table_name").isin(list(tables)))
        .groupBy(lower("column_name").alias("name"))
        .agg(
            _unified_type(collect_set("data_type")).alias("unified_type"),
            collect_list(column_location).alias("places"),
        )
    )
    missing = set(tables).difference(
        table for column in columns for table, *_ in column.places
    )
    if missing:
        raise ConfigurationError(
            f"the catalog lists no columns for {', '.join(sorted(missing))}"
        )

    table_columns = defaultdict(list)
    for column in columns:
        for table, schema, position in column.places:
            table_columns[tables.index(table), schema].append((position, column.name))
    merge_order = sorted(
        table_columns, key=lambda key: (key[0], -len(table_columns[key]), key[1])
    )
    names = merge_column_orders(
        [name for _, name in sorted(table_columns[key])] for key in merge_order
    )
    types = {column.name: SPARK_TYPES[column.unified_type] for column in columns}
    return StructType([StructField(name, types[name]) for name in names])


def merge_schemas(schemas: Sequence[StructType]) -> StructType:
    """Merge ``schemas`` into one nullable schema, widening column types where they differ."""
    types = defaultdict(set)
    for schema in schemas:
        for field in schema:
            types[field.name.lower()].add(field.dataType)
    names = merge_column_orders(
        [name.lower() for name in schema.names] for schema in schemas
    )
    return StructType([StructField(name, widest_type(types[name])) for name in names])


def widest_type(types: Collection[DataType]) -> DataType:
    """Return a common type for ``types``, widening only if they differ.

    Integers widen to the widest integer type present, other numeric types to double, and dates
    and timestamps to timestamp. Any other combination falls back to string.
    """
    if len(set(types)) == 1:
        return next(iter(types))
    if all(isinstance(dtype, IntegralType) for dtype in types):
        return max(types, key=INTEGERS_BY_WIDTH.index)
    if all(isinstance(dtype, NumericType) for dtype in types):
        return DoubleType()
    if all(isinstance(dtype, CALENDAR_TYPES) for dtype in types):
        return TimestampType() if TimestampType() in types else TimestampNTZType()
    return StringType()


def merge_column_orders(column_orders: Iterable[Sequence[str]]) -> list[str]:
    """Merge column lists, preserving the order of the first.

    A new column from a later list is appended to the group of the column that precedes it in that
    list. New columns with no predecessor go before the first list's columns.
    """
    base_order, *other_orders = column_orders
    additions = {name: [] for name in [None, *base_order]}
    anchor_by_column = {name: name for name in base_order}
    for column_order in other_orders:
        anchor = None
        for name in column_order:
            if name not in anchor_by_column:
                anchor_by_column[name] = anchor
                additions[anchor].append(name)
            anchor = anchor_by_column[name]
    return additions[None] + [
        name for base in base_order for name in (base, *additions[base])
    ]


def _unified_type(type_names: Column) -> Column:
    candidates = [
        when(arrays_overlap(type_names, lit(names)), unified)
        for unified, names in TYPE_PRECEDENCE.items()
    ]
    return coalesce(*candidates, lit("string"))
