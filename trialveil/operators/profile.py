"""Profile columns in a single scan using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from trialveil.functions.logic import total
from trialveil.functions.text import named
from trialveil.operators.frames import (
    explode_records,
    union_table_reports,
    with_placeholder_rows,
)

# HyperLogLog sketches of 2^14 registers take 8 KiB and have a standard error of 0.8%.
SKETCH_BITS = 14

# Merge sketches in two stages so that no single task receives a sketch from every scan task.
MERGE_GROUPS = 512


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column of every table."""
    partial_df = union_table_reports(
        spark,
        {name: _partial_profiles(df) for name, df in tables.items()},
        "column_name string, n_rows bigint, n_values bigint, sketch binary",
    )
    complete_df = with_placeholder_rows(
        partial_df, {name: df.columns for name, df in tables.items()}
    )
    n_rows = total(col("n_rows"))
    n_values = total(col("n_values"))
    approx_distinct = hll_sketch_estimate(hll_union_agg("sketch"))
    return complete_df.groupBy("table_name", "column_name").agg(
        n_rows.alias("n_rows"),
        (n_rows - n_values).alias("n_null"),
        least(approx_distinct, n_values).alias("approx_distinct"),
    )


def _partial_profiles(df: DataFrame) -> DataFrame:
    """Compute counts and a HyperLogLog sketch per column and merge group."""
    columns = {name: named(name) for name in df.columns}
    # Hash the values first, because sketches ignore empty strings and support only a few types.
    hashes = (when(isnotnull(column), xxhash64(column)) for column in columns.values())
    hashed_df = df.select(spark_partition_id() % MERGE_GROUPS, *hashes).toDF(
        "_group", *columns
    )
    n_rows = count("*")
    sketch_bits = lit(SKETCH_BITS)
    records = (
        {
            "column_name": lit(name),
            "n_rows": n_rows,
            "n_values": count(column),
            "sketch": hll_sketch_agg(column, sketch_bits),
        }
        for name, column in columns.items()
    )
    return hashed_df.groupBy("_group").agg(explode_records(records)).drop("_group")
