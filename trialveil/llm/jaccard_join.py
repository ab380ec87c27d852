"""Chosen Path self-join of documents on the Jaccard similarity of their word shingles.

A document's tokens are its MinHash values. Each bucket is split on the tokens at a few sampled
positions, so that a similar pair collides in one child bucket on average. Small buckets are
compared exactly, and large ones are split recursively. Independent runs, all in the same Spark
stages, raise the recall to its target. See Christiani, Pagh and Sivertsen, "Scalable and robust set
similarity join" (2018).

Splitting shuffles only paths and node IDs. Texts are joined in once, for the final comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trialveil.errors import ConfigurationError
from trialveil.functions.text import named
from trialveil.llm.shingles import (
    minhash_signatures,
    count_intersections,
    shingle_hashes,
)
from trialveil.llm.similarity_graph import (
    assign_clusters,
    link_tiles,
    deduplicate_by_digest,
    split_tile,
    assign_tiles,
)
from trialveil.llm.staging import DIGEST_COLUMNS, digest, staged
from trialveil.llm.texts import (
    CACHED_SLICE_BYTES,
    RaggedArray,
    text_slices,
    ragged_from_lists,
)
from trialveil.operators.frames import union_all
from trialveil.operators.joins import lookup_join, prefilter_by_keys

N_TOKENS = 128

# Bucket sizes are checked after INITIAL_DEPTH splits, then after every DEPTH_STEP splits.
INITIAL_DEPTH = 4
DEPTH_STEP = 2

# Text budget per row of a block, in bytes. Longer documents count as more than one row.
BLOCK_BYTES_PER_ROW = 4096

# Two texts are assumed highly similar if they collide in this many buckets, mostly with each other.
MIN_COLLISIONS = 8

ROW_KEY = [*DIGEST_COLUMNS, "id_hash"]


@dataclass(frozen=True)
class JoinSettings:
    """Settings for matching texts whose ``width``-word shingles have similarity >= ``threshold``.

    A pair is found with probability ``recall`` at the threshold, and higher above it. Buckets with
    at most ``small_bucket`` texts are not split further. Each task compares two blocks of about
    ``block_rows`` texts at a time, or fewer if the texts are long.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    small_bucket: int = 64
    block_rows: int = 1024
    seed: int = 0

    def max_depth(self, n_texts: int) -> int:
        """Return the depth at which buckets fit in a block, even if texts share half their tokens."""
        extra_depth = math.log2(max(n_texts / self.block_rows, 1)) - INITIAL_DEPTH
        return INITIAL_DEPTH + DEPTH_STEP * max(math.ceil(extra_depth / DEPTH_STEP), 0)

    def n_runs(self, depth: int) -> int:
        """Return the fewest runs that meet the target recall if every path reaches ``depth``."""
        n_equal = np.arange(N_TOKENS + 1)
        binomials = np.array([math.comb(N_TOKENS, n) for n in n_equal], float)
        likelihood = (
            binomials
            * self.threshold**n_equal
            * (1 - self.threshold) ** (N_TOKENS - n_equal)
        )
        n_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_miss = np.zeros(N_TOKENS + 1)
        for _ in range(depth):
            p_child_miss = 1 - n_equal / N_TOKENS * (1 - p_miss)
            p_miss = p_child_miss**n_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        for n_runs in range(1, 1000):
            if likelihood @ p_miss**n_runs <= 1 - self.recall:
                return n_runs
        raise ValueError(f"a recall of {self.recall} is out of reach")


def cluster_documents(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster (``doc_id``, ``text``) rows, returning ``class_id``, ``n_links`` and ``kept`` per row.

    ``n_links`` is the number of other rows similar to the row. ``class_id`` is the smallest ID in
    its connected component, and ``kept`` flags the row with that ID. Every match is verified on the
    shingles of the full texts. Words are split on whitespace, with A-Z lowercased.

    A text shorter than the shingle width is a single shingle, so null, empty and blank texts form
    one cluster. Duplicate rows match each other and get the same result. A row with a null ID can
    match but never supplies the cluster ID. Ties between different texts with the same ID go to the
    smaller hash. Other columns are ignored, and empty input gives an empty result.
    """
    rows = documents.select("doc_id", *digest(col("text")))
    is_kept = col("is_first") & col("doc_id").eqNullSafe(col("class_id"))
    clustered = lookup_join(
        rows, _compute_clusters(documents, settings), DIGEST_COLUMNS
    )
    return clustered.select("doc_id", "class_id", "n_links", is_kept.alias("kept"))


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`cluster_documents`."""
    representatives = _compute_clusters(documents, settings).filter("is_first")
    keys = staged(
        representatives.select(*DIGEST_COLUMNS, xxhash64("first_id").alias("id_hash"))
    )
    rows = documents.select(
        *_row_key(), struct(*map(named, documents.columns)).alias("row")
    )
    return rows.dropDuplicates(ROW_KEY).join(keys, ROW_KEY, "left_semi").select("row.*")


def _compute_clusters(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    if not (
        settings.width > 0 and 0 < settings.threshold <= 1 and 0 < settings.recall < 1
    ):
        raise ConfigurationError(
            "shingles need a width, and a threshold and recall within 0 and 1"
        )

    @arrow_udf("array<int>")
    def minhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = (texts[rows] for rows in text_slices(texts, CACHED_SLICE_BYTES))
            shingles = (shingle_hashes(chunk, settings.width) for chunk in chunks)
            tokens = np.concatenate(
                [
                    minhash_signatures(chunk, N_TOKENS, settings.seed)
                    for chunk in shingles
                ]
            )
            yield RaggedArray.of_matrix(tokens.view(np.int32)).to_lists()

    weight = greatest(octet_length("text") / BLOCK_BYTES_PER_ROW, lit(1)).alias(
        "weight"
    )
    signatures = documents.select(
        col("doc_id").alias("id"),
        *digest(col("text")),
        weight,
        minhash_udf("text").alias("tokens"),
    )
    nodes = deduplicate_by_digest(signatures, "weight", "tokens")
    members = _merge_buckets(_assign_leaf_buckets(nodes, settings), nodes)

    texts = prefilter_by_keys(documents.select(*_row_key(), "text"), members, ROW_KEY)
    bucketed = members.select("*", posexplode("buckets").alias("n_earlier", "bucket"))
    bucketed = bucketed.withColumn("earlier", F.slice("buckets", 1, "n_earlier")).drop(
        "buckets"
    )
    tiles = assign_tiles(bucketed, col("weight"), settings.block_rows)
    tiles_with_text = tiles.join(texts.dropDuplicates(ROW_KEY), ROW_KEY)
    tile_rows = tiles_with_text.select(
        "tile", "side", "node", "copies", "earlier", "text"
    )
    return assign_clusters(
        nodes, link_tiles(tile_rows, partial(_find_similar_pairs, settings))
    )


def _row_key() -> list[Column]:
    """Build a join key from the text and ID. Including the ID avoids skew from duplicate texts."""
    return [*digest(col("text")), xxhash64("doc_id").alias("id_hash")]


def _assign_leaf_buckets(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per ``node`` and leaf bucket, identified by its smallest node ID (``home``).

    A bucket is a leaf if it is small, is at the maximum depth, or barely shrank when split. In the
    last case its texts are similar, and further splits would only replicate them across buckets.
    """
    max_depth = settings.max_depth(nodes.count())
    runs = explode(sequence(lit(1), lit(settings.n_runs(max_depth))))
    tokens = nodes.select("node", "tokens")
    paths = tokens.withColumn("run", runs).withColumns(
        {
            "path": xxhash64(lit(settings.seed), "run"),
            "size_before": lit(None).cast("long"),
        }
    )

    leaves, depth = [], 0
    while True:
        n_splits = DEPTH_STEP if depth else INITIAL_DEPTH
        for _ in range(n_splits):
            paths = _extend_paths(paths, settings.threshold)
        depth += n_splits
        size = col("size")
        is_dense = (
            size >= col("size_before") * settings.threshold**n_splits
        ).eqNullSafe(True)
        is_leaf = (size <= settings.small_bucket) | is_dense | lit(depth >= max_depth)
        sizes = paths.groupBy("path").agg(
            count("*").alias("size"), F.min("node").alias("home")
        )
        colliding = paths.select("path", "node", "size_before").join(
            sizes.filter(size > 1), "path"
        )
        bucket_cols = [
            when(is_leaf, col("home")).alias("home"),
            when(~is_leaf, col("path")),
        ]
        level = staged(
            colliding.select("node", "size", *bucket_cols).toDF(
                "node", "size", "home", "path"
            )
        )

        leaves.append(level.filter(col("home").isNotNull()).select("node", "home"))
        oversized = level.filter(col("path").isNotNull())
        if depth >= max_depth or oversized.isEmpty():
            return union_all(leaves)
        open_paths = collect_list(struct("path", size.alias("size_before"))).alias(
            "open"
        )
        paths = oversized.groupBy("node").agg(open_paths).join(tokens, "node")
        paths = paths.select("node", "tokens", inline("open"))


def _extend_paths(paths: DataFrame, threshold: float) -> DataFrame:
    """Branch each path on its tokens at sampled positions, giving 1 / threshold children on average."""
    n_children, p_extra_child = divmod(1 / threshold, 1)
    has_extra = pmod("path", lit(1 << 20)) < p_extra_child * (1 << 20)
    children = list(range(int(n_children) + 1))
    child = explode(when(has_extra, lit(children)).otherwise(lit(children[:-1])))
    branch = xxhash64("path", "child")
    token = col("tokens")[pmod(branch, lit(N_TOKENS)).cast("int")]
    return paths.withColumn("child", child).withColumn("path", xxhash64(branch, token))


def _merge_buckets(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Merge leaf buckets and return the sorted ``buckets`` in which each node is compared.

    Similar texts collide in many leaf buckets. To shuffle each text only about once, buckets are
    merged if they have the same ``home`` node, or if their ``home`` nodes mostly collide with the
    same smaller node.
    """
    collisions = staged(leaves.groupBy("node", "home").count())
    total_count = F.sum("count")
    max_count = F.max("count")
    top_buckets = collisions.groupBy("node").agg(
        max_by("home", "count").alias("favourite"),
        ((2 * max_count > total_count) & (max_count >= MIN_COLLISIONS)).alias(
            "is_close"
        ),
    )
    bucket_mapping = top_buckets.filter("is_close").select(
        col("node").alias("home"), "favourite"
    )
    buckets = sort_array(collect_set(coalesce("favourite", "home"))).alias("buckets")
    members = (
        lookup_join(collisions, bucket_mapping, ["home"]).groupBy("node").agg(buckets)
    )
    node_metadata = nodes.withColumn("id_hash", xxhash64("first_id")).drop(
        "tokens", "first_id"
    )
    return staged(members.join(node_metadata, "node"))


def _find_similar_pairs(
    settings: JoinSettings, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similar pairs in a tile, excluding those already counted in an earlier bucket."""
    left, right = split_tile(tile)
    overlap, sizes = count_intersections(
        shingle_hashes(tile["text"], settings.width), left, right
    )
    similarity = overlap / (sizes[left, None] + sizes[right] - overlap)
    is_match = (similarity >= settings.threshold) & (left[:, None] < right)
    earlier_buckets = ragged_from_lists(tile["earlier"])
    if len(earlier_buckets.values) and is_match.any():
        is_match &= count_intersections(earlier_buckets, left, right)[0] == 0
    rows, columns = np.nonzero(is_match)
    return left[rows], right[columns]
