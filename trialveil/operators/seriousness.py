"""Estimate the probability that an adverse event is serious using logistic regression.

The model is fitted on counts per feature combination, so the reports are scanned once and the
solver iterates over an aggregate that barely grows with the input. Feature hashing fixes the
model size and handles values not seen during training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, trim, upper

from trialveil.functions.masks import generalize
from trialveil.session import create_small_df

HASHED_FEATURES = 2**14
REGULARISATION = 1e-4
TOLERANCE = 1e-4


def is_labelled() -> Column:
    """Return whether the seriousness flag ``aeser`` is exactly ``Y`` or ``N``."""
    return col("aeser").isin("Y", "N").eqNullSafe(True)


def fit_seriousness_model(reports: DataFrame) -> PipelineModel:
    """Fit the model on labelled reports, adding a pseudocount of 0.5 per class as a prior.

    The prior keeps the fit defined when there are no reports or all have the same label.
    """
    features = _feature_columns(reports)
    counts = (
        reports.filter(is_labelled())
        .withColumns({**features, "label": (col("aeser") == "Y").cast("double")})
        .groupBy(*features, "label")
        .agg(count("*").cast("double").alias("weight"))
    )
    prior = create_small_df(
        reports.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=REGULARISATION,
        standardization=False,
        tol=TOLERANCE,
    )
    training = counts.unionByName(prior, allowMissingColumns=True).hint("rebalance")
    return Pipeline(stages=[hasher, regression]).fit(training)


def with_seriousness(reports: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted probability ``p_serious``, which is never null."""
    scored = model.transform(reports.withColumns(_feature_columns(reports)))
    return scored.select(
        *reports.columns, vector_to_array("probability")[1].alias("p_serious")
    )


def _feature_columns(reports: DataFrame) -> dict[str, Column]:
    """Return the model's features, all categorical. Nulls do not contribute to the score."""
    return {
        "_term": col("aedecod"),
        "_severity": upper(trim("aesev")),
        "_grade": col("aetoxgr").cast("string"),
        "_age_band": generalize(col("age"), reports.schema["age"].dataType, width=20),
        "_sex": col("sex"),
    }
