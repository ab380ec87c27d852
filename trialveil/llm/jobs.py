"""Jobs that run each operator on a source's stored tables with production settings.

A source is a directory with the Parquet tables ``documents``, ``labels``, ``benchmark``,
``embeddings``, ``pages`` and ``conversations``. Where an operator's output is large, its job
returns sizes and checksums that can be compared across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from trialveil.llm import (
    bpe,
    chat,
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_model,
    line_dedup,
    quality,
    token_shards,
    warc,
)
from trialveil.llm.boosting import Forest
from trialveil.llm.staging import staged
from trialveil.session import new_run_dir
from trialveil.sources import Location, open_source

END_OF_DOCUMENT_ID = 2


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a row is in ``fold``, by the CRC-32 of its ``doc_id`` string. False if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicate_embeddings(spark: SparkSession, source: Location) -> DataFrame:
    """Return each vector's same-label links at cosine similarity 0.98 and its connected component."""
    return embedding_dedup.link_similar_vectors(
        open_source(spark, source).read("embeddings")
    )


def archive_pages(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC archives, then read them back and return a summary per page."""
    output_dir = target or new_run_dir(spark)
    warc.write_archives(open_source(spark, source).read("pages"), output_dir)
    records = warc.read_archives(spark, output_dir)
    sizes = records.withColumn("payload_bytes", length("payload").cast("long")).drop(
        "payload"
    )
    inherited_cols = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(staged(sizes), inherited_cols).select(
        "page_id", *inherited_cols, "record_type", "refers_to", "n_segments", "defect"
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> Forest:
    """Train a quality classifier, holding out the labels of one of five folds."""
    return quality.fit_quality_model(documents, labels.filter(~in_fold(5, 0)))


def score_quality(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    store = open_source(spark, source)
    documents = store.read("documents")
    score = quality.quality_score(
        col("text"), train_quality_model(documents, store.read("labels"))
    )
    scored = documents.select(
        "doc_id", in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_SCORE).cast("int")
    )


def format_chats(spark: SparkSession, source: Location) -> DataFrame:
    """Render conversations as training text, dropping any contained in a longer conversation."""
    return chat.render_conversations(open_source(spark, source).read("conversations"))


def find_contamination(spark: SparkSession, source: Location) -> DataFrame:
    """Summarize the words and benchmark items involved in each document's 10-gram overlaps."""
    store = open_source(spark, source)
    overlaps = decontamination.find_overlaps(
        store.read("documents"), store.read("benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def store_token_ids(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Write compressed token shards, then read them back and return a summary per document."""
    output_dir = target or new_run_dir(spark)
    documents = open_source(spark, source).read("documents")
    token_shards.write_token_shards(documents, output_dir, end_id=END_OF_DOCUMENT_ID)
    return token_shards.read_token_shards(spark, output_dir, packed=True).select(
        "doc_id", "start", _n_tokens(), crc32("token_ids").alias("ids_crc32")
    )


def deduplicate_lines(spark: SparkSession, source: Location) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    documents = open_source(spark, source).read("documents")
    return line_dedup.remove_repeated_lines(documents.select("doc_id", "text"))


def score_perplexity(spark: SparkSession, source: Location) -> DataFrame:
    """Score every document with a language model trained with one of seven folds held out."""
    documents = open_source(spark, source).read("documents")
    return language_model.score_documents(documents, is_training=~in_fold(7, 2))


def join_similar_documents(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's match count and cluster, using 5-word shingles and Jaccard >= 0.8."""
    return jaccard_join.cluster_documents(open_source(spark, source).read("documents"))


def encode_and_decode(spark: SparkSession, source: Location) -> DataFrame:
    """Round-trip each document through BPE and return digests of its token IDs and decoded text."""
    documents = open_source(spark, source).read("documents")
    round_trip = bpe.build_codec(documents).round_trip(col("text"), packed=True)
    results = documents.select("doc_id", round_trip.alias("coded")).select(
        "doc_id", "coded.*"
    )
    return results.select(
        "doc_id",
        _n_tokens(),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _n_tokens() -> Column:
    return (length("token_ids") / 4).cast("long").alias("n_tokens")
