import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, make_vocabulary
from tests.support import assert_rows
from trialveil.llm.arrays import mix64
from trialveil.llm.language_model import SamplingParams, score_documents
from trialveil.llm.restaurants import (
    NgramPartition,
    PitmanYorPrior,
    draw_tables,
    log_stirling_numbers,
    sample_root_tables,
)

FAST_SAMPLING_OPTIONS = {"burn_in": 0, "n_samples": 2, "n_waves": 2}


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def enumerate_seatings(n_customers):
    """Yield the table sizes of every seating arrangement in a Chinese restaurant process."""
    if not n_customers:
        yield []
        return
    for sizes in enumerate_seatings(n_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:i], size + 1, *sizes[i + 1 :]] for i, size in enumerate(sizes)
        )


def sample_table_counts(n_customers, rate, discount, n_samples):
    counts_and_rates = np.full(n_samples, n_customers), np.full(n_samples, rate)
    return draw_tables(*counts_and_rates, discount, np.random.default_rng(0))


def test_sampled_table_counts_match_exact_distribution():
    discount, rate, n_samples = 0.6, 1.3, 100_000
    weights = np.zeros(8)
    for sizes in enumerate_seatings(7):
        seating_weight = math.prod(
            count - discount for size in sizes for count in range(1, size)
        )
        weights[len(sizes)] += seating_weight * rate ** len(sizes)
    samples = sample_table_counts(7, rate, discount, n_samples)
    assert np.bincount(samples) / n_samples == pytest.approx(
        weights / weights.sum(), abs=0.005
    )


@pytest.mark.parametrize("discount", [0.3, 0.75, 0.9])
@pytest.mark.parametrize("rate", [0.001, 1, 10, 100, 1000, 1e6])
def test_large_count_approximation_matches_exact_mean_and_std(discount, rate):
    table_counts = np.arange(201)
    log_weights = log_stirling_numbers(200, discount)[200] + table_counts * math.log(
        rate
    )
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    expected_mean = probabilities @ table_counts
    samples = sample_table_counts(200, rate, discount, 20_000)
    assert samples.mean() == pytest.approx(expected_mean, rel=0.02, abs=0.2)
    expected_std = math.sqrt(probabilities @ (table_counts - expected_mean) ** 2)
    assert samples.std() == pytest.approx(expected_std, rel=0.1, abs=0.2)


@pytest.fixture(scope="module")
def chain_texts():
    """Generate texts from a second-order Markov chain, with one frequent bigram in every text."""
    rng, words = random.Random(0), make_vocabulary(12)
    texts = []
    for _ in range(300):
        word_ids = [0, 1]
        while len(word_ids) < 40:
            likely_next_id = (3 * word_ids[-1] + word_ids[-2] % 3) % 12
            word_ids.append(likely_next_id if rng.random() < 0.8 else rng.randrange(12))
        texts.append("ho " * 10 + " ".join(words[i] for i in word_ids))
    return texts


def test_higher_ngram_order_improves_held_out_score(spark, chain_texts):
    corpus_df = documents(spark, enumerate(chain_texts))

    def sum_held_out_scores(order):
        params = SamplingParams(order, cell_tokens=1000, **FAST_SAMPLING_OPTIONS)
        scored_df = score_documents(corpus_df, col("doc_id") >= 50, params).filter(
            "held_out"
        )
        return scored_df.agg(F.sum("base_score"), F.sum("score")).first()

    (unigram, bigram), (_, trigram) = sum_held_out_scores(2), sum_held_out_scores(3)
    assert bigram > 0.7 * unigram and trigram > 0.9 * bigram


def test_scores_match_interpolated_discounting_with_deterministic_table_counts(spark):
    """Each training word occurs once, so every table count is one and scoring is deterministic."""
    rows = [(0, "a b c"), (1, "a b"), (2, "c new a"), (3, "")]
    scored_df = score_documents(
        documents(spark, rows),
        col("doc_id") == 0,
        SamplingParams(**FAST_SAMPLING_OPTIONS),
    )
    successors = {"^": "a", "a": "b", "b": "c", "c": "$"}

    def compute_prob(previous, word):
        unigram_prob = (0.25 * (word != "new") + (1 + 0.75 * 4) / 5) / 5
        if previous not in successors:
            return unigram_prob
        return (0.25 * (successors[previous] == word) + 1.75 * unigram_prob) / 2

    expected = {}
    for doc_id, text in rows:
        words = ["^", *text.split(), "$"]
        expected[doc_id] = sum(
            math.log10(compute_prob(*pair)) for pair in zip(words, words[1:])
        )
    assert dict(scored_df.select("doc_id", "score").collect()) == pytest.approx(
        expected
    )


def test_edge_case_counts_and_base_scores_match_brute_force(spark, chain_texts):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *chain_texts[:30], "Long text " * 60_000 + "end"])
    ]
    rows += [
        rows[4],
        rows[4],
        (None, "no id"),
        (900, rows[4][1]),
        (903, "unseen HO words"),
    ]
    corpus_df = documents(spark, rows, "score", "is_training", "kind")
    params = SamplingParams(cell_tokens=20_000, **FAST_SAMPLING_OPTIONS)
    scored_rows = score_documents(corpus_df, col("doc_id") % 3 != 0, params).collect()

    train_texts = [text for id_, text in rows if id_ is not None and id_ % 3]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    assert Counter(row.doc_id for row in scored_rows) == Counter(id_ for id_, _ in rows)
    for row in scored_rows:
        tokens = tokenize(dict(rows)[row.doc_id])
        smoothed_total = counts.total() + len(counts) + 1
        assert row.held_out == (row.doc_id is None or row.doc_id % 3 == 0)
        assert (row.n_tokens, row.train_tokens) == (len(tokens), counts.total())
        assert row.n_known == sum(token in counts for token in tokens)
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score < 0 and row.perplexity == pytest.approx(
            10 ** (-row.score / len(tokens))
        )


def test_empty_training_set(spark):
    params = SamplingParams(burn_in=0, n_samples=1, n_waves=1)
    assert_rows(score_documents(documents(spark, []), lit(True), params))
    scored_df = score_documents(documents(spark, [(1, "a b")]), lit(False), params)
    assert_rows(scored_df, (1, True, 3, 0, 0, 0.0, 0.0, 1.0))


def test_probabilities_sum_to_one_per_context_after_gibbs_sweeps():
    rng = np.random.default_rng(0)
    prior = PitmanYorPrior(0.5, 2.0)
    word_hashes = mix64(np.arange(1, 6, dtype=np.uint64))
    observed_ngrams = word_hashes[rng.integers(4, size=(300, 3))]
    all_ngrams = np.array(list(itertools.product(word_hashes, repeat=3)))
    counts = np.repeat([1, 0], [len(observed_ngrams), len(all_ngrams)])
    partition = NgramPartition.of_grams(
        np.concatenate([observed_ngrams, all_ngrams]), counts
    )

    table_counts = partition.first_seating(prior)
    totals, root = sample_root_tables(partition.report(table_counts), None, prior, rng)
    for _ in range(5):
        partition.sweep(table_counts, totals, root, prior, rng)
        stats = partition.report(table_counts)
        assert all(
            (stats[name] == totals[name]).all() for name in ("customers", "tables")
        )
        totals, root = sample_root_tables(stats, 0.7, prior, rng)
    prob_sums = np.bincount(
        partition.restaurants[-1],
        partition.chances(table_counts, totals, root, prior, 2),
    )
    assert prob_sums[prob_sums > 0] == pytest.approx(np.ones(25))
