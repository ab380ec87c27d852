"""Word shingling, MinHash signatures and exact pairwise intersection counts of shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trialveil.llm.arrays import distinct, factorize, lengths_to_offsets
from trialveil.llm.texts import (
    RaggedArray,
    ngram_hashes,
    pad_sequences,
    slice_by_weight,
    word_hashes,
)

# Tokens shared by more than this fraction of all pairs are cheaper to count with a matrix product.
DENSE_FRACTION_THRESHOLD = 1 / 256
DENSE_CELLS_PER_SLICE = 1 << 22
PAIRS_PER_SLICE = 1 << 20


def shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each window of ``width`` consecutive words. Shorter texts are padded to one shingle."""
    words = word_hashes(texts)
    padding = np.maximum(width - words.lengths, 0)
    return ngram_hashes(
        pad_sequences(words, 0, padding, filler=0) if padding.any() else words, width
    )


def minhash_signatures(sets: RaggedArray, n_hashes: int, seed: int) -> np.ndarray:
    """Return each set's minimum under each of ``n_hashes`` permutations. Sets must be non-empty."""
    elements = sets.values.astype(np.uint32) | np.uint32(1)
    factors = (
        np.random.default_rng(seed).integers(1 << 32, size=n_hashes, dtype=np.uint32)
        | 1
    )
    return np.column_stack(
        [np.minimum.reduceat(elements * f, sets.offsets[:-1]) for f in factors]
    )


def count_intersections(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct tokens in each left-right intersection, and in each set."""
    tokens, codes = factorize(sets.values)
    token_ids, set_ids = np.divmod(distinct(codes * len(sets) + sets.owners), len(sets))
    is_shared = np.bincount(token_ids, minlength=len(tokens)) > 1

    def build_inverted_index(side: np.ndarray) -> RaggedArray:
        """Map each shared token to the positions within ``side`` of the sets that contain it."""
        position = np.full(len(sets), -1)
        position[side] = np.arange(len(side))
        entries = np.flatnonzero((position[set_ids] >= 0) & is_shared[token_ids])
        n_postings = np.bincount(token_ids[entries], minlength=len(tokens))
        return RaggedArray(position[set_ids[entries]], lengths_to_offsets(n_postings))

    left_index = build_inverted_index(left)
    right_index = build_inverted_index(right)
    n_pairs = left_index.lengths * right_index.lengths
    counts = np.zeros((len(left), len(right)), np.int64)
    is_dense = n_pairs > counts.size * DENSE_FRACTION_THRESHOLD

    dense = np.flatnonzero(is_dense)
    for chunk in slice_by_weight(np.full(len(dense), len(sets)), DENSE_CELLS_PER_SLICE):
        left_matrix = _build_incidence_matrix(left_index.take(dense[chunk]), len(left))
        counts += (
            left_matrix.T
            @ _build_incidence_matrix(right_index.take(dense[chunk]), len(right))
        ).astype(np.int64)

    sparse = np.flatnonzero((n_pairs > 0) & ~is_dense)
    for chunk in slice_by_weight(n_pairs[sparse], PAIRS_PER_SLICE):
        rows = left_index.take(sparse[chunk])
        columns = right_index.take(sparse[chunk][rows.owners])
        flat_indices = (
            np.repeat(rows.values * len(right), columns.lengths) + columns.values
        )
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return counts, np.bincount(set_ids, minlength=len(sets))


def _build_incidence_matrix(postings: RaggedArray, n_sets: int) -> np.ndarray:
    matrix = np.zeros((len(postings), n_sets), np.float32)
    matrix[postings.owners, postings.values] = 1
    return matrix
