"""Suggest masks for columns without rules, based on the columns that already have them.

Each column is described by *features*: its name, its name suffixes and its most common kind of
value. Each feature votes for the masks used by other columns with that feature. In a table that
has rules, a column without one is treated as an example that needs no mask.

The data is scanned once and aggregated to a few counts per column, so later steps scale with the
size of the catalog. No data values appear in the output.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    lower,
    max_by,
    nullif,
    octet_length,
    posexplode_outer,
    right,
    rtrim,
    struct,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from trialveil.functions.logic import any_of
from trialveil.functions.masks import DEFAULT_MASKS, SEX_LABELS, Masks
from trialveil.functions.text import named
from trialveil.operators.frames import explode_records, union_all
from trialveil.operators.rules import COLUMN_KEY
from trialveil.session import checkpoint, create_small_df

NO_MASK = "no mask"
COLUMN_KEY_SCHEMA = "table_name string, column_name string"

# Voting weight of each feature type.
FEATURE_WEIGHTS = {"named": 3.0, "holds": 2.0, "name ends in": 1.0}
NAME_SUFFIX_LENGTHS = (2, 3, 4)

MIN_DATE_LENGTH = len("1/1/21")
MIN_IDENTIFIER_LENGTH = 8
PERSON_NAME_PATTERN = r"\A\p{Lu}[\p{L}\p{M}'-]++ \p{Lu}[\p{L}\p{M}'-]++ *\z"

# Value categories. Cells are grouped by their index in this list, which is cheap to hash.
VALUE_KINDS = [
    "small numbers",
    "medium numbers",
    "large numbers",
    "dates",
    "sex codes",
    "identifiers",
    "personal names",
    "free text",
    "labels",
]


def infer_column_kinds(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Infer the most common ``kind`` of value in each column.

    String and numeric columns are classified by their values, and omitted if they have none. All
    other columns are classified by data type.
    """
    kinds = {
        (table, field.name): _classify_type(field.dataType)
        for table, df in tables.items()
        for field in df.schema
    }
    classified = [(*column, kind) for column, kind in kinds.items() if kind]
    type_kinds_df = create_small_df(
        spark, classified, f"{COLUMN_KEY_SCHEMA}, kind string"
    )
    unclassified = [column for column, kind in kinds.items() if not kind]
    if not unclassified:
        return type_kinds_df
    return type_kinds_df.unionByName(_most_common_kinds(spark, tables, unclassified))


def suggest_masks(
    columns_df: DataFrame,
    kinds_df: DataFrame,
    rules_df: DataFrame,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Return a ``suggested_mask`` for each unmasked column, or null if it appears to need none.

    ``confidence`` is the suggestion's share of the total support, or 0 if there is no support.
    ``evidence`` is the feature that contributed most to the suggestion.
    """
    labelled_df = _label_columns(columns_df, rules_df, masks).join(
        kinds_df, COLUMN_KEY, "left"
    )
    features_df = checkpoint(_extract_features(labelled_df))
    examples_df = features_df.dropna(subset="label")
    mask_counts_df = examples_df.groupBy("trait", col("label").alias("mask")).agg(
        count("*").alias("n_with_mask")
    )
    feature_counts_df = examples_df.groupBy("trait").agg(count("*").alias("n_examples"))

    # Use leave-one-out counts so that a column does not vote for its own label.
    unmasked_df = features_df.filter(col("label").isNull() | (col("label") == NO_MASK))
    n_votes = col("n_with_mask") - col("label").eqNullSafe(col("mask")).cast("int")
    n_other_examples = col("n_examples") - col("label").isNotNull().cast("int")
    support = col("support")
    suggestions_df = (
        unmasked_df.join(mask_counts_df.join(feature_counts_df, "trait"), "trait")
        .withColumn(
            "support", col("weight") * F.pow(n_votes / (n_other_examples + 1), 2)
        )
        .filter(support > 0)
        .groupBy(*COLUMN_KEY, "mask")
        .agg(
            F.round(F.sum(support), 9).alias("support"),
            max_by("trait", struct(support, "trait")).alias("evidence"),
        )
        .groupBy(COLUMN_KEY)
        .agg(
            F.max(struct(support, "mask", "evidence")).alias("best"),
            F.sum(support).alias("all"),
        )
    )
    return (
        unmasked_df.select(COLUMN_KEY)
        .distinct()
        .join(suggestions_df, COLUMN_KEY, "left")
        .select(
            *COLUMN_KEY,
            nullif("best.mask", lit(NO_MASK)).alias("suggested_mask"),
            zeroifnull(F.round(col("best.support") / col("all"), 3)).alias(
                "confidence"
            ),
            "best.evidence",
        )
    )


def _classify_type(dtype: DataType) -> str | None:
    if isinstance(dtype, (StringType, NumericType)):
        return None
    return "dates" if isinstance(dtype, DateType) else f"{dtype.typeName()} values"


def _most_common_kinds(
    spark: SparkSession, tables: Mapping[str, DataFrame], columns: list[tuple[str, str]]
) -> DataFrame:
    """Return the most common kind of value for each (table, column) pair in ``columns``.

    The pairs must be grouped by table. Exploded cells identify their column by index only.
    """
    indexed_columns = [(index, *column) for index, column in enumerate(columns)]
    cell_dfs = []
    for table, group in groupby(indexed_columns, key=itemgetter(1)):
        indices, _, names = zip(*group)
        string_values = array(*(named(name).cast("string") for name in names))
        exploded_df = tables[table].select(posexplode_outer(string_values))
        cell_dfs.append(
            exploded_df.select(col("pos") + indices[0], "col").toDF("number", "text")
        )
    most_common_kind = max_by("kind", struct("count", "kind"))
    return (
        union_all(cell_dfs)
        .filter(col("text") != "")
        .groupBy("number", _classify_text(col("text")).alias("kind"))
        .count()
        .groupBy("number")
        .agg(get(lit(VALUE_KINDS), most_common_kind).alias("kind"))
        .join(
            create_small_df(spark, indexed_columns, f"number int, {COLUMN_KEY_SCHEMA}"),
            "number",
        )
        .drop("number")
    )


def _classify_text(text: Column) -> Column:
    """Classify a string, returning its index in ``VALUE_KINDS``.

    The heuristics run cheapest first. They only need to distinguish columns, not validate values.
    """
    kind_index = VALUE_KINDS.index
    n_bytes = octet_length(text)
    is_date = (n_bytes >= MIN_DATE_LENGTH) & (text.contains("-") | text.contains("/"))
    n_digits = octet_length(substring_index(text, ".", 1))
    numeric_kind = (
        when(is_date, kind_index("dates"))
        .when(n_digits <= 1, kind_index("small numbers"))
        .when(n_digits == 2, kind_index("medium numbers"))
        .otherwise(kind_index("large numbers"))
    )
    ends_in_digit = any_of(text.endswith(digit) for digit in string.digits)
    word_kind = (
        when(text.isin(list(SEX_LABELS)), kind_index("sex codes"))
        .when(
            (n_bytes >= MIN_IDENTIFIER_LENGTH) & ends_in_digit,
            kind_index("identifiers"),
        )
        .otherwise(kind_index("labels"))
    )
    phrase_kind = (
        when(substring_index(text, " ", 2) != rtrim(text), kind_index("free text"))
        .when(text.rlike(PERSON_NAME_PATTERN), kind_index("personal names"))
        .otherwise(kind_index("labels"))
    )
    # Digits, signs and spaces all sort before letters.
    return (
        when(text < "A", numeric_kind)
        .when(text.contains(" "), phrase_kind)
        .otherwise(word_kind)
    )


def _label_columns(
    columns_df: DataFrame, rules_df: DataFrame, masks: Masks
) -> DataFrame:
    """Return a row per column and ``label``: a mask, ``NO_MASK``, or null if the table has no rules."""
    masked_columns_df = rules_df.filter(
        col("transformations").isin(list(masks))
    ).distinct()
    tables_with_rules_df = rules_df.select(
        "table_name", lit(NO_MASK).alias("otherwise")
    ).distinct()
    return (
        columns_df.select(COLUMN_KEY)
        .join(masked_columns_df, COLUMN_KEY, "left")
        .join(tables_with_rules_df, "table_name", "left")
        .select(*COLUMN_KEY, coalesce("transformations", "otherwise").alias("label"))
    )


def _extract_features(columns_df: DataFrame) -> DataFrame:
    name = lower("column_name")
    features = [("named", name), ("holds", col("kind"))]
    features += [
        ("name ends in", right(name, lit(length))) for length in NAME_SUFFIX_LENGTHS
    ]
    records = (
        {
            "trait": concat(lit(f"{feature_type} "), value),
            "weight": lit(FEATURE_WEIGHTS[feature_type]),
        }
        for feature_type, value in features
    )
    return columns_df.select(*COLUMN_KEY, "label", explode_records(records)).dropna(
        subset="trait"
    )
