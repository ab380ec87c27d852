import random

import numpy as np
from pyspark.sql.functions import avg

from tests.llm.support import (
    replace_random_words,
    brute_force_components,
    documents,
    sample_words,
    make_vocabulary,
)
from tests.support import assert_rows
from trialveil.llm.arrays import lengths_to_offsets
from trialveil.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_documents,
)
from trialveil.llm.shingles import count_intersections
from trialveil.llm.texts import RaggedArray


def brute_force_clusters(rows):
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in word_lists
    ]

    def is_near_duplicate(a, b):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        return 5 * n_shared >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        )

    clusters = brute_force_components(
        [id_ for id_, _ in rows], is_near_duplicate
    ).elements()
    return [
        (id_, cluster_id, n_links, id_ == cluster_id)
        for id_, n_links, cluster_id in clusters
    ]


def test_clusters_match_brute_force_with_deep_splits_and_many_tiles(spark):
    rng = random.Random(0)
    words = make_vocabulary(2000)
    texts = [sample_words(rng, words, rng.randint(1, 150)) for _ in range(80)]
    texts += [replace_random_words(rng, text, 1) for text in texts] + texts[:10]
    template = sample_words(rng, words, 120)
    shared_prefix = sample_words(rng, words, 60)
    texts += [
        replace_random_words(rng, template, rng.randint(0, 2)) for _ in range(120)
    ]
    texts += [
        shared_prefix + sample_words(rng, words, rng.randint(5, 30)) for _ in range(100)
    ]
    texts.append(sample_words(rng, words, 70))
    for _ in range(20):
        texts.append(replace_random_words(rng, texts[-1], 1))
    rows = list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))

    settings = JoinSettings(recall=0.999999, small_bucket=4, block_rows=8)
    assert settings.max_depth(len(rows)) > 4
    assert_rows(
        cluster_documents(documents(spark, rows), settings), *brute_force_clusters(rows)
    )


def test_meets_target_recall_at_similarity_threshold(spark):
    texts = [
        [f"p{pair}w{i}" for i in range(size)]
        for pair in range(500)
        for size in (44, 54)
    ]
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    (recall,) = (
        cluster_documents(corpus_df, JoinSettings(recall=0.9))
        .agg(avg("n_links"))
        .first()
    )
    assert 0.87 <= recall < 1


def test_edge_case_rows(spark):
    words = [f"w{i}" for i in range(200_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (None, "A  b"),
        (5, "a b c"),
    ]
    rows += [
        (6, " ".join(words)),
        (7, " ".join(words[9:])),
        (8, " ".join(words[:100_000])),
    ]
    rows += [(None, "alone")]
    corpus_df = documents(spark, rows, "row", "digest_high", "id_hash")
    assert_rows(cluster_documents(corpus_df), *brute_force_clusters(rows))
    expected = [
        (*rows[index], "row", "digest_high", "id_hash") for index in (0, 3, 6, 7, 9, 10)
    ]
    assert_rows(drop_near_duplicates(corpus_df), *expected)


def test_empty_input(spark):
    assert_rows(cluster_documents(documents(spark, [])))


def test_counts_intersections_of_common_and_rare_tokens():
    rng = random.Random(0)
    docs = [
        rng.choices(range(9), k=5) + rng.choices(range(900), k=i % 9)
        for i in range(200)
    ]
    token_sets = RaggedArray(
        np.concatenate(docs), lengths_to_offsets(list(map(len, docs)))
    )
    left, right = np.arange(80), np.arange(80, 200)
    counts, sizes = count_intersections(token_sets, left, right)
    assert sizes.tolist() == [len(set(tokens)) for tokens in docs]
    assert counts.tolist() == [
        [len({*docs[a]} & {*docs[b]}) for b in right] for a in left
    ]
