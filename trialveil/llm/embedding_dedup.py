"""Find near-duplicate embeddings by counting collisions in one-dimensional random projections.

Two vectors collide in a projection if one lies in a window centred on the other. Similar vectors
collide in nearly all projections, so only pairs with enough collisions are verified. See Huang et
al., "Query-aware locality-sensitive hashing for approximate nearest neighbor search" (2015).

A window contains a fixed fraction of all vectors, so scanning one global sort order would take
quadratic time. Each *sweep* therefore partitions the space into cells (LSH buckets) by the signs of
additional projections, and sorts each cell independently. All projections are stored with each
vector, so the first sweep that finds a pair counts its collisions locally and candidate pairs are
never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exists,
    forall,
    lit,
    posexplode,
    size,
    xxhash64,
)

from trialveil.errors import ConfigurationError
from trialveil.llm.arrays import distinct, concat_ranges
from trialveil.llm.similarity_graph import (
    assign_clusters,
    link_tiles,
    deduplicate_by_digest,
    split_tile,
    assign_tiles,
)
from trialveil.llm.staging import DIGEST_COLUMNS, digest
from trialveil.llm.texts import RaggedArray, slice_by_weight, ragged_from_lists
from trialveil.operators.joins import lookup_join

MIN_PROJECTIONS = 32

# Window half-width, as a multiple of the maximum distance between linked vectors.
WINDOW_RADII = 2.0

# Projections are quantized to this many steps per half-window, and must then fit in 16 bits.
WINDOW_STEPS = 16
MIN_RADIUS = 0.01

COMPONENTS_PER_SLICE = 1 << 20


@dataclass(frozen=True)
class SearchParams:
    """LSH parameters that achieve the target recall for pairs with similarity ``threshold``."""

    threshold: float
    step: float
    n_projections: int
    min_collisions: int
    n_sweeps: int
    cell_bits: int
    seed: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, n_cells: float, seed: int = 0
    ) -> SearchParams:
        """Derive parameters, splitting the miss rate evenly between sweeps and collision counting."""
        max_miss_rate = (1 - recall) / 2
        p_collision = math.erf(WINDOW_RADII / math.sqrt(2))
        cell_bits = math.ceil(math.log2(max(n_cells, 1)))
        p_candidate = p_collision * (1 - math.acos(threshold) / math.pi) ** cell_bits
        n_sweeps = math.ceil(math.log(max_miss_rate) / math.log1p(-p_candidate))

        n = max(MIN_PROJECTIONS, n_sweeps)
        binomial_pmf = (
            math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
            for k in range(n + 1)
        )
        min_collisions = sum(cdf <= max_miss_rate for cdf in accumulate(binomial_pmf))
        step = (
            max(math.sqrt(2 - 2 * threshold), MIN_RADIUS) * WINDOW_RADII / WINDOW_STEPS
        )
        return cls(threshold, step, n, min_collisions, n_sweeps, cell_bits, seed)

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's quantized projections and its cell in each sweep."""
        shape = (vectors.shape[1], self.n_projections + self.n_sweeps * self.cell_bits)
        projections = vectors @ np.random.default_rng(self.seed).standard_normal(shape)
        signs = (
            projections[:, self.n_projections :].reshape(
                len(vectors), self.n_sweeps, -1
            )
            > 0
        )
        quantized = np.floor(projections[:, : self.n_projections] / self.step)
        return quantized, signs @ (1 << np.arange(self.cell_bits))


def link_similar_vectors(
    embeddings_df: DataFrame,
    *,
    threshold: float = 0.98,
    recall: float = 0.9999,
    cell_rows: int = 256,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Every link is verified in double precision. A pair at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Cells hold about ``cell_rows``
    vectors, and a task compares two blocks of about ``block_rows`` at a time, regardless of cell
    skew. Returns per row ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is the
    row's own id).

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other, and a row with a null id can be linked but never supplies a component id.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ConfigurationError(
            "the cosine threshold and the recall must lie between 0 and 1"
        )
    label, vector = col("label"), col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = embeddings_df.filter(
        label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    key_cols = [col("vec_id").alias("id"), *digest(label, vector)]
    space = xxhash64(label, size(vector)).alias("space")
    nodes_df = deduplicate_by_digest(
        valid_df.select(*key_cols, space, vector), "space", "embedding"
    )

    (max_space_size,) = nodes_df.groupBy("space").count().agg(F.max("count")).first()
    search = SearchParams.calibrated(
        threshold, recall, (max_space_size or 0) / cell_rows, seed
    )
    tiles_df = assign_tiles(_assign_cells(nodes_df, search), lit(1), block_rows)
    clusters_df = assign_clusters(
        nodes_df, link_tiles(tiles_df, partial(_find_sweep_links, search))
    )

    component_id = coalesce("class_id", "id")
    return lookup_join(
        embeddings_df.select(key_cols), clusters_df, DIGEST_COLUMNS
    ).select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _assign_cells(nodes_df: DataFrame, search: SearchParams) -> DataFrame:
    """Add ``projections`` and ``cells`` to each node and explode to one row per ``sweep``."""

    @arrow_udf("projections array<short>, cells array<long>")
    def sketch(embeddings: pa.Array) -> pa.Array:
        vectors = ragged_from_lists(embeddings)
        projections = np.zeros((len(vectors), search.n_projections), np.int16)
        cells = np.zeros((len(vectors), search.n_sweeps), np.int64)
        for dimension in distinct(vectors.lengths):
            rows = np.flatnonzero(vectors.lengths == dimension)
            projections[rows], cells[rows] = search.project(
                _normalize_vectors(vectors.take(rows).to_matrix())
            )
        columns = {"projections": projections, "cells": cells}
        list_arrays = {
            name: RaggedArray.of_matrix(matrix).to_lists()
            for name, matrix in columns.items()
        }
        return pa.record_batch(list_arrays).to_struct_array()

    sketches_df = nodes_df.select(
        "node", "copies", "space", "embedding", sketch("embedding").alias("s")
    )
    exploded_df = sketches_df.select(
        "*", "s.*", posexplode("s.cells").alias("sweep", "cell")
    )
    bucket = xxhash64("space", "sweep", "cell")
    return exploded_df.withColumn("bucket", bucket).drop("s", "space", "cell")


def _find_sweep_links(
    search: SearchParams, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return verified links among pairs that share a window in this sweep but in no earlier one."""
    sweep = tile["sweep"][0].as_py()
    projections, cells = (
        ragged_from_lists(tile[name]).to_matrix() for name in ("projections", "cells")
    )
    vectors = _rescale_vectors(ragged_from_lists(tile["embedding"]).to_matrix())
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    earlier_cells = np.ascontiguousarray(cells[:, :sweep])

    links = [np.zeros((2, 0), np.int64)]
    max_pairs = COMPONENTS_PER_SLICE // max(vectors.shape[1], search.n_projections)
    for a, b in _window_pairs(projections[:, sweep], *split_tile(tile), max_pairs):
        collides = np.abs(projections[a] - projections[b]) <= WINDOW_STEPS
        candidate_idx = np.flatnonzero(
            np.count_nonzero(collides, axis=1) >= search.min_collisions
        )
        a, b = a[candidate_idx], b[candidate_idx]
        is_new = ~(
            collides[candidate_idx, :sweep] & (earlier_cells[a] == earlier_cells[b])
        ).any(axis=1)
        a, b = a[is_new], b[is_new]
        cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / np.sqrt(
            squared_norms[a] * squared_norms[b]
        )
        links.append(np.stack([a, b])[:, cosines >= search.threshold])
    return tuple(np.concatenate(links, axis=1))


def _window_pairs(
    values: np.ndarray, queries: np.ndarray, candidates: np.ndarray, max_pairs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each query with the candidates in its window, or only later ones within a single block."""
    is_same_block = np.array_equal(queries, candidates)
    candidates = candidates[np.argsort(values[candidates], kind="stable")]
    if is_same_block:
        queries = candidates
        starts = np.arange(1, len(candidates) + 1)
    else:
        starts = np.searchsorted(values[candidates], values[queries] - WINDOW_STEPS)
    sizes = (
        np.searchsorted(values[candidates], values[queries] + WINDOW_STEPS, "right")
        - starts
    )
    for chunk in slice_by_weight(sizes, max_pairs):
        yield np.repeat(queries[chunk], sizes[chunk]), candidates[
            concat_ranges(starts[chunk], sizes[chunk])
        ]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """In double precision and scaled by a power of two, which is exact and keeps squares finite."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
