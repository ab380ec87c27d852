"""Cluster near duplicates from candidate buckets without materializing all matching pairs.

Exact duplicates are first collapsed into one *node*. Nodes in a bucket are compared in *tiles* of
bounded size. Each tile emits only node degrees and a spanning forest of its links, so even for a
million near duplicates the row count scales with tile membership, not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from trialveil.llm.staging import DIGEST_COLUMNS, iter_groups, staged
from trialveil.operators.joins import hot_keys, lookup_join
from trialveil.session import get_shuffle_partitions

LINK_RESULTS_PER_BATCH = 1 << 14

# Takes the rows of a tile and returns the row indices of both endpoints of each link.
Linker = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def deduplicate_by_digest(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per digest with a ``node`` id, ``copies``, ``first_id`` and given columns."""
    nodes = df.groupBy(DIGEST_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("id").alias("first_id"),
        *(first(name).alias(name) for name in passthrough_columns),
    )
    return staged(nodes.withColumn("node", monotonically_increasing_id()))


def assign_tiles(members: DataFrame, weight: Column, max_weight: int) -> DataFrame:
    """Replicate each (``bucket``, ``node``) row for every ``tile`` in which it is compared.

    Buckets whose total weight exceeds ``max_weight`` are hash-partitioned into blocks, and a tile
    is a pair of blocks. ``side`` is 0 for a block paired with itself, and otherwise -1 or 1.
    """
    block_counts = members.groupBy("bucket").agg(
        ceil(F.sum(weight) / max_weight).alias("n_blocks")
    )
    joined = lookup_join(
        members, staged(block_counts.filter(col("n_blocks") > 1)), ["bucket"]
    )
    n_blocks = coalesce("n_blocks", lit(1))
    other_block = col("other_block")
    block = pmod(xxhash64("node"), n_blocks)
    tile = xxhash64("bucket", least(block, other_block), greatest(block, other_block))
    return (
        joined.withColumn("other_block", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns({"tile": tile, "side": signum(block - other_block).cast("byte")})
        .drop("n_blocks", "other_block")
    )


def split_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. Only pairs with left < right are valid."""
    side = tile["side"].to_numpy()
    return np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)


def link_tiles(tiles: DataFrame, linker: Linker) -> DataFrame:
    """Run ``linker`` on each tile and return one row per tile and linked ``node``.

    ``n_links`` is the node's degree in the tile, weighted by its neighbors' ``copies``, and
    ``peer`` is the smallest node id in its connected component within the tile.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for tile in iter_groups(batches, "tile"):
            if len(tile) > 1 and len((links := linker(tile))[0]):
                buffer.append(_summarize_links(tile, *links))
                n_buffered += len(buffer[-1])
            if n_buffered >= LINK_RESULTS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    # An explicit partition count stops AQE from coalescing partitions that are small in bytes.
    partitioned = tiles.repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
    sorted_tiles = partitioned.sortWithinPartitions("tile", "side")
    return staged(
        sorted_tiles.mapInArrow(link_partition, "node long, n_links long, peer long")
    )


def assign_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``first_id``, per-copy ``n_links``, ``class_id`` and ``is_first`` for each digest.

    ``class_id`` is the cluster's smallest id, and ``is_first`` marks exactly one node per cluster.
    """
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = (
        nodes.select("node", "copies", "first_id", *DIGEST_COLUMNS)
        .join(degrees, "node", "left")
        .join(find_component_roots(links), "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .withColumn(
            "rank", struct(col("first_id").isNull(), "first_id", *DIGEST_COLUMNS)
        )
    )
    min_ranks = (
        members.filter(col("n_links") > 0)
        .groupBy("root")
        .agg(F.min("rank").alias("first"))
    )
    hot_roots = hot_keys(links.select(col("peer").alias("root")), ["root"])
    min_rank = coalesce("first", "rank")
    return lookup_join(members, min_ranks, ["root"], hot=hot_roots).select(
        *DIGEST_COLUMNS,
        "first_id",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        min_rank["first_id"].alias("class_id"),
        min_rank.eqNullSafe(col("rank")).alias("is_first"),
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Requires ``peer <= node`` in every row. Each iteration points a node at its grandparent and
    moves its other edges to the parents of both endpoints. See Liu and Tarjan, "Simple concurrent
    labeling algorithms for connected components".
    """
    node = col("node")
    peer = col("peer")
    parent = col("parent")
    edges = links.filter(peer < node).select("node", "peer")
    while True:
        parents = edges.groupBy("node").agg(F.min("peer").alias("parent"))
        joined = lookup_join(edges, parents.toDF("peer", "beyond"), ["peer"]).join(
            parents, "node"
        )
        source = when(peer == parent, node).otherwise(parent)
        target = coalesce("beyond", peer)
        endpoints = greatest(source, target).alias("node"), least(source, target).alias(
            "peer"
        )
        moved = bool_or((source != node) | (target != peer)).alias("moved")
        updated_edges = staged(
            joined.groupBy(*endpoints).agg(moved).filter(node != peer)
        )
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges.toDF("node", "root")


def _summarize_links(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    sources = np.concatenate([left, right])
    targets = np.concatenate([right, left])
    n_links = np.bincount(sources, copies[targets], len(nodes)).astype(np.int64)

    component = np.arange(len(nodes))
    while len(sources):
        np.minimum.at(component, sources, targets)
        while (component != (grandparents := component[component])).any():
            component = grandparents
        is_unmerged = component[sources] != component[targets]
        sources = component[sources[is_unmerged]]
        targets = component[targets[is_unmerged]]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, component, nodes)

    linked = np.flatnonzero(n_links)
    columns = {"node": nodes, "n_links": n_links, "peer": min_nodes[component]}
    return pa.record_batch({name: values[linked] for name, values in columns.items()})
