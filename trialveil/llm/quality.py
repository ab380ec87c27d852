"""Document quality classifier using gradient-boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents. Scoring is one pass over the corpus
without a shuffle, and the model serialised with each task has a fixed size of several kilobytes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, xxhash64

from trialveil.llm.boosting import BoostingParams, Forest, fit_forest
from trialveil.llm.staging import staged
from trialveil.llm.text_statistics import STATISTICS, text_statistics
from trialveil.llm.texts import RaggedArray, ragged_from_lists
from trialveil.operators.joins import prefilter_by_keys

MAX_TRAINING_ROWS = 200_000
MIN_SCORE = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a model to predict the binary column ``label`` of ``labels`` from ``text``, joined on ``doc_id``.

    At most ``max_rows`` labelled documents are used. They are sampled by a hash of their id, so the
    model does not depend on how the tables are partitioned. All features are derived from the text.

    Null ids and labels other than 0 and 1 are ignored. Multiple labels for a document are averaged,
    and duplicate documents count once per occurrence. If there are no valid labels, the model
    scores every document 0.5.
    """
    valid_labels = labels.filter(col(label).isin(0, 1) & col("doc_id").isNotNull())
    targets = valid_labels.groupBy("doc_id").agg(avg(label).alias("target"))
    doc_ids = documents.select("doc_id")
    matched_targets = targets.join(doc_ids.distinct(), "doc_id", "left_semi")
    sampled_targets = matched_targets.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sample = staged(
        sampled_targets.select(col("doc_id").cast(doc_ids.schema[0].dataType), "target")
    )

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return RaggedArray.of_matrix(text_statistics(texts)).to_lists()

    labelled = prefilter_by_keys(documents.select("doc_id", "text"), sample, ["doc_id"])
    examples = labelled.select("doc_id", extract_features("text").alias("values")).join(
        sample, "doc_id"
    )
    training_rows = (
        examples.orderBy(xxhash64("doc_id"), "values").limit(max_rows).toArrow()
    )
    features = ragged_from_lists(
        training_rows["values"].combine_chunks()
    ).values.reshape(-1, len(STATISTICS))
    return fit_forest(features, training_rows["target"].to_numpy(), boosting)


def quality_score(text: Column, model: Forest) -> Column:
    """Return the probability that a whole text has label 1. Nulls are scored as empty strings."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    return score(text)


def keep_good_documents(
    documents: DataFrame, model: Forest, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, preserving all columns.

    Rows are scored independently, so duplicates are all kept or all dropped, and empty input
    produces empty output.
    """
    return documents.filter(quality_score(col("text"), model) >= min_score)
