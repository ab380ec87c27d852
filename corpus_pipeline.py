"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other input tables. All stages except the last preserve the input schema. Null or empty texts, null
ids and duplicate rows are handled as documented by each stage's operator. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from trialveil.functions.text import named
from trialveil.llm import bpe, decontamination, jaccard_join, line_dedup, quality
from trialveil.llm.jobs import train_quality_model
from trialveil.session import expiring_scratch, new_run_dir
from trialveil.sources import open_source


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the subset listed in ``labels``."""
    model = train_quality_model(docs, open_source(spark, sf_dir).read("labels"))
    return quality.keep_good_documents(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line.

    If the ``n_chars`` column exists, it is recomputed for modified documents.
    """
    metadata = struct(*map(named, docs.columns)).withField("text", lit("")).alias("row")
    deduped_df = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", metadata)
    )
    is_changed = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(~is_changed | (col("n_removed") < col("n_lines")))
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in ``benchmark``."""
    return decontamination.drop_contaminated(
        docs, open_source(spark, sf_dir).read("benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether decoding restores its text."""
    text = coalesce("text", lit(""))
    encoded_df = docs.select(
        "doc_id", "text", bpe.build_codec(docs).round_trip(text).alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        "coded.token_ids",
        size("coded.token_ids").cast("long").alias("n_tokens"),
        (col("coded.decoded") == text).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory."""
    docs = open_source(spark, sf_dir).read("documents")
    run_dir = new_run_dir(spark)
    for name, stage in STAGES:
        with expiring_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
