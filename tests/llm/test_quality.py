import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows, create_df, override_tables
from trialveil.llm import jobs
from trialveil.llm.boosting import BoostingParams, Forest, fit_forest
from trialveil.llm.quality import fit_quality_model, keep_good_documents, quality_score
from trialveil.llm.text_statistics import STATISTICS, text_statistics
from trialveil.sources import FolderStore

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values():
    row = text_statistics(pa.array(["before", "Go go 42.\nGo go 42.\n#tag", "after"]))[
        1
    ]
    expected = {
        "n_bytes": 24,
        "upper_case_share": 2 / 24,
        "digit_share": 4 / 24,
        "symbol_share": 1 / 24,
        "n_words": 7,
        "longest_word_bytes": 4,
        "stutter_share": 2 / 7,
        "distinct_1gram_share": 3 / 7,
        "top_1gram_share": 4 / 7,
        "distinct_2gram_share": 4 / 6,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: row[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_forest_learns_xor_and_matches_reference_tree_traversal():
    points = np.random.default_rng(0).random((4000, 3)).astype(np.float32)
    labels = ((points[:, 0] > 0.3) ^ (points[:, 1] > 0.6)).astype(float)
    forest = Forest.from_json(fit_forest(points[:3000], labels[:3000]).to_json())
    probabilities = forest.probabilities(points[3000:])
    assert np.mean((probabilities > 0.5) == labels[3000:]) > 0.98

    def predict_tree(point, feature, threshold, leaf, node=0):
        while node < len(feature):
            node = 2 * node + (2 if point[feature[node]] > threshold[node] else 1)
        return leaf[node - len(feature)]

    trees = list(zip(forest.feature, forest.threshold, forest.leaf))
    for point, probability in zip(points[3000:3020], probabilities):
        log_odds = forest.bias + sum(predict_tree(point, *tree) for tree in trees)
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_predicts_held_out_labels_without_leakage(spark, sample):
    labels = FolderStore(spark, sample).read("labels")
    scored = jobs.score_quality(spark, sample)
    held_out = scored.filter("held_out").join(labels, "doc_id")
    is_correct = (col("predicted") == col("quality")).cast("int")
    accuracy = dict(held_out.groupBy("quality").agg(avg(is_correct)).collect())
    assert accuracy[0] >= 0.85 and accuracy[1] >= 0.97

    flipped = when(jobs.in_fold(5, 0), 1 - col("quality")).otherwise(col("quality"))
    flipped_source = override_tables(
        spark, sample, labels=labels.withColumn("quality", flipped)
    )
    assert_rows(
        jobs.score_quality(spark, flipped_source), *map(tuple, scored.collect())
    )


def test_quality_model_handles_edge_cases_and_scores_long_text_in_full(spark):
    # Synthetic high- and low-quality texts.
    good = "The cat sat on a mat."
    bad = "BUY!! BUY!! BUY!! BUY!!"
    rows = [(i, [bad, good][i % 2]) for i in range(40)] + [(None, good), (1, good)]
    long_row = (100, good + f" {bad}" * 100_000)
    labels = [(i, i % 2) for i in range(40)] + [
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    corpus = documents(spark, [*rows, long_row], "score", "target", "values")
    model = fit_quality_model(corpus, create_df(spark, LABELS_SCHEMA, *labels))
    expected = [(*row, "score", "target", "values") for row in rows if row[1] == good]
    assert_rows(keep_good_documents(corpus, model), *expected)

    edge_cases = documents(spark, enumerate(EDGE_CASE_TEXTS))
    scores = dict(
        edge_cases.select("text", quality_score(col("text"), model)).collect()
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_max_rows_limits_training_sample(spark):
    corpus = documents(spark, [(i, "text") for i in range(30)])
    labels = create_df(spark, LABELS_SCHEMA, *((i, 1) for i in range(100)))
    model = fit_quality_model(
        corpus, labels, max_rows=10, boosting=BoostingParams(n_trees=1)
    )
    assert model.bias == pytest.approx(np.log(10.5 / 0.5))


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), create_df(spark, LABELS_SCHEMA))
    assert_rows(
        documents(spark, [(1, "a")]).select(quality_score(col("text"), model)), (0.5,)
    )
    assert_rows(keep_good_documents(documents(spark, []), model))
