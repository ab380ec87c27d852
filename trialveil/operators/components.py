"""Connected components by graph contraction.

Each node is merged into the node with the smallest hash among itself and its neighbours. This
removes a constant fraction of the nodes regardless of path length or id order, so the number of
iterations is logarithmic in the size of the largest component and each iteration is cheaper than
the last. See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from trialveil.operators.frames import explode_records
from trialveil.operators.joins import hot_keys, lookup_join
from trialveil.session import checkpoint_to_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for a two-column ``edge_list``, ignoring self-loops.

    Each component is labelled with the id of one of its nodes. Adjacency lists are never
    collected, and the edges of high-degree nodes are salted across all partitions.
    """
    node, peer = col("node"), col("peer")
    bidirectional = explode_records(
        [{"node": node, "peer": peer}, {"node": peer, "peer": node}]
    )
    edges = checkpoint_to_parquet(edge_list.toDF("node", "peer").filter(node != peer))

    levels = []
    while not edges.isEmpty():
        neighbours = edges.select(bidirectional)
        hot_hashes = hot_keys(neighbours, ["node"])
        leaders = checkpoint_to_parquet(_select_leaders(neighbours, seed=len(levels)))
        levels.append((leaders, hot_hashes))
        edges = checkpoint_to_parquet(_contract_edges(edges, leaders, hot_hashes))

    components = edges.toDF("node", "component")
    for leaders, hot_hashes in reversed(levels):
        components = _propagate_components(leaders, components, hot_hashes)
    return checkpoint_to_parquet(components)


def _select_leaders(neighbours: DataFrame, seed: int) -> DataFrame:
    node_hash, peer_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("node", "peer")
    )
    candidate = when(peer_hash < node_hash, col("peer")).otherwise(col("node"))
    leader = min_by(candidate, least(node_hash, peer_hash))
    return neighbours.groupBy("node").agg(leader.alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_hashes: list[int]
) -> DataFrame:
    """Return edges between distinct leaders. Each pass relabels one endpoint and swaps the two."""
    for _ in range(2):
        joined = lookup_join(edges, leaders, ["node"], hot=hot_hashes)
        edges = joined.select("peer", "leader").toDF("node", "peer")
    endpoints = [
        least("node", "peer").alias("node"),
        greatest("node", "peer").alias("peer"),
    ]
    return edges.select(endpoints).filter(col("node") != col("peer")).distinct()


def _propagate_components(
    leaders: DataFrame, components: DataFrame, hot_hashes: list[int]
) -> DataFrame:
    """Assign each node its leader's component, or the leader's id if the leader is isolated."""
    leader_components = components.withColumnRenamed("node", "leader")
    return lookup_join(leaders, leader_components, ["leader"], hot=hot_hashes).select(
        "node", coalesce("component", "leader").alias("component")
    )
