import math

import numpy as np
import pytest

from tests.llm.support import brute_force_components
from tests.support import assert_rows, collect_row_counts, create_df
from trialveil.llm.embedding_dedup import (
    WINDOW_STEPS,
    SearchParams,
    link_similar_vectors,
)
from trialveil.llm.similarity_graph import find_component_roots

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize_vectors(orthogonal)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_links_match_brute_force_for_pairs_chain_and_multi_block_cluster(spark):
    rng = np.random.default_rng(1)
    anchors = normalize_vectors(rng.standard_normal((120, 24)))
    chain = [anchors[0]]
    for _ in range(25):
        chain.append(rotate_vectors(chain[-1], 0.985, rng))
    dense_cluster = rotate_vectors(np.tile(anchors[1], (90, 1)), 0.99, rng)
    positives = rotate_vectors(anchors[2:40], 0.9801, rng)
    negatives = rotate_vectors(anchors[40:80], 0.9799, rng)
    vectors = np.concatenate(
        [anchors, chain, dense_cluster, 7 * positives, negatives, anchors[100:]]
    )
    labels = [1] * (len(vectors) - 10) + [2] * 10
    ids = rng.permutation(len(vectors)).tolist()

    embeddings_df = create_df(
        spark, EMBEDDINGS_SCHEMA, *zip(ids, vectors.tolist(), labels)
    )
    linked_df = link_similar_vectors(embeddings_df, cell_rows=16, block_rows=20)
    similarities = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    expected = brute_force_components(
        ids, lambda a, b: labels[a] == labels[b] and similarities[a, b] >= 0.98
    )
    assert_rows(linked_df, *((*row, row[0] == row[2]) for row in expected))


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(2 * invalid_vectors)]
    rows += [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (3, [1.0, 2.0, 0.0], 1)]
    expected_singletons = [(id_, 0, id_, True) for id_, _, _ in rows]
    rows += [
        (5, [1.0, 2.0], 1),
        (5, [1.0, 2.0], 1),
        (None, [1e200, 2e200], 1),
        (6, [2.0, 4.0], 1),
    ]
    colliding_cols_df = create_df(spark, EMBEDDINGS_SCHEMA, *rows).selectExpr(
        "*", "1 AS node", "2 AS id", "3 AS kept"
    )
    expected_cluster = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (6, 3, 5, False),
    ]
    assert_rows(
        link_similar_vectors(colliding_cols_df), *expected_singletons, *expected_cluster
    )


def test_empty_input(spark):
    assert_rows(link_similar_vectors(create_df(spark, EMBEDDINGS_SCHEMA)))


@pytest.mark.parametrize("n_cells", [1, 4096])
def test_calibration_meets_target_recall_and_prunes_dissimilar_pairs(n_cells):
    params = SearchParams.calibrated(0.98, recall=0.95, n_cells=n_cells)
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.standard_normal((5000, 64)))

    def compute_candidate_rate(cosine):
        (a, cells_a), (b, cells_b) = map(
            params.project, (vectors, rotate_vectors(vectors, cosine, rng))
        )
        collisions = np.abs(a - b) <= WINDOW_STEPS
        collides_in_cell = (
            collisions[:, : params.n_sweeps] & (cells_a == cells_b)
        ).any(axis=1)
        return np.mean(
            collides_in_cell & (collisions.sum(axis=1) >= params.min_collisions)
        )

    assert compute_candidate_rate(0.98) >= 0.95
    assert compute_candidate_rate(0.5) < 0.001


def test_connected_components_of_long_shuffled_chain(spark):
    nodes = np.random.default_rng(3).permutation(200).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (901, 900),
        (7, 7),
    ]
    roots_df = find_component_roots(create_df(spark, "node long, peer long", *edges))
    assert dict(collect_row_counts(roots_df).keys()) == dict.fromkeys(
        range(1, 200), 0
    ) | {901: 900}
