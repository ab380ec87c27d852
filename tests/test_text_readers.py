"""Fuzz tests comparing the date and number parsers with their SQL equivalents on random typos."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.odd_trial import DATE_TEXT, NUMBER_TEXT
from tests.support import assert_matches_sql
from trialveil.functions import dates, masks, numbers, sql

TYPO_CHARACTERS = "0123456789" * 3 + "-/.:+, TZeJan\t\n ٣"

SQL_BY_PARSER = {
    dates.iso_date: sql.iso_date,
    dates.iso_timestamp: sql.iso_timestamp,
    numbers.plain_decimal: sql.plain_decimal,
    numbers.whole_number: sql.whole_number,
    masks.skew: sql.skew,
    masks.skewable_date: sql.skewable_date,
    masks.generalize: sql.generalize,
    masks.is_bad_date: lambda text: sql.is_bad(text, "'skew'"),
    masks.is_bad_number: lambda text: sql.is_bad(text, "'generalize'"),
}


def add_typos(text, rng):
    """Return the text with up to two characters inserted, deleted or replaced."""
    for _ in range(rng.randint(1, 2)):
        position = rng.randint(0, len(text))
        replacement = rng.choice(TYPO_CHARACTERS) if rng.random() < 0.8 else ""
        text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
    return text


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(0)
    texts = {add_typos(text, rng) for text in (DATE_TEXT + NUMBER_TEXT) * 1000}
    path = tmp_path_factory.mktemp("mistyped")
    pq.write_table(pa.table({"text": sorted(texts)}), path / "texts.parquet")
    return str(path)


@pytest.mark.parametrize("reader", SQL_BY_PARSER, ids=lambda reader: reader.__name__)
def test_parser_matches_sql_equivalent(spark, folder, reader):
    texts_df = spark.read.parquet(f"{folder}/texts.parquet")
    expected_sql = f"SELECT text, {SQL_BY_PARSER[reader]('text')} AS value FROM texts"
    assert_matches_sql(
        texts_df.withColumn("value", reader(col("text"))), folder, expected_sql
    )
