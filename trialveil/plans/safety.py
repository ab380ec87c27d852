"""Safety metrics computed from adverse events and laboratory results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from trialveil.operators import safety as operators
from trialveil.operators import seriousness, term_coding
from trialveil.operators.frames import union_all
from trialveil.operators.labs import means_by_arm_and_age
from trialveil.sources import Location, open_source
from trialveil.sources.tables import (
    DEMOGRAPHICS,
    EVENT_SOURCES,
    LAB_RESULTS,
    MAIN_EVENTS,
    PAPER_EVENTS,
)


def latest_event_reports(
    spark: SparkSession, source: Location, tables: Sequence[str] = EVENT_SOURCES
) -> DataFrame:
    """Deduplicate initial and follow-up reports across sources, keeping the latest per event."""
    return operators.get_latest_reports(open_source(spark, source).read_all(tables))


def event_incidence_by_arm(
    spark: SparkSession, source: Location, tables: Sequence[str] = EVENT_SOURCES
) -> DataFrame:
    """Compute the proportion of subjects per arm with each event on or after their study start."""
    sources = open_source(spark, source).read_all([DEMOGRAPHICS, *tables])
    demographics_df = sources.pop(DEMOGRAPHICS)
    return operators.incidence_by_arm(demographics_df, sources)


def event_rate_by_arm(
    spark: SparkSession, source: Location, tables: Sequence[str] = EVENT_SOURCES
) -> DataFrame:
    """Compute the adverse event rate per 100 subject-years for each study and arm."""
    sources = open_source(spark, source).read_all([DEMOGRAPHICS, *tables])
    demographics_df = sources.pop(DEMOGRAPHICS)
    return operators.rate_by_arm(demographics_df, sources)


def masked_lab_means(spark: SparkSession, source: Location) -> DataFrame:
    """Average each lab test's current results by treatment arm and age band."""
    tables = open_source(spark, source).read_all([LAB_RESULTS, DEMOGRAPHICS])
    return means_by_arm_and_age(tables[LAB_RESULTS], tables[DEMOGRAPHICS])


def code_event_terms(
    spark: SparkSession,
    source: Location,
    table: str = PAPER_EVENTS,
    tables: Sequence[str] = EVENT_SOURCES,
) -> DataFrame:
    """Predict a coded term for each report in ``table``, training on the other ``tables``."""
    sources = open_source(spark, source).read_all(dict.fromkeys([*tables, table]))
    reports_by_table = {
        name: term_coding.get_reports_with_verbatim(df) for name, df in sources.items()
    }
    scoring_df = reports_by_table.pop(table)
    ngram_votes = term_coding.fit_ngram_votes(union_all(reports_by_table.values()))
    predictions_df = term_coding.with_predicted_term(scoring_df, ngram_votes)
    return predictions_df.select("ae_id", "aedecod", "predicted_term")


def predict_serious_events(
    spark: SparkSession,
    source: Location,
    table: str = MAIN_EVENTS,
    train_before: int = 2023,
) -> DataFrame:
    """Predict the probability that a report is serious, to rank unlabelled reports for review.

    Trains on labelled reports updated before the year ``train_before`` and scores all others.
    """
    is_training = seriousness.is_labelled() & (year("updated_at") < train_before)
    reports_df = (
        open_source(spark, source)
        .read(table)
        .withColumn("is_training", is_training.eqNullSafe(True))
        .select(
            "ae_id", "is_training", "aeser", "aedecod", "aesev", "aetoxgr", "age", "sex"
        )
        .distinct()
    )
    model = seriousness.fit_seriousness_model(reports_df.filter(col("is_training")))
    predictions_df = seriousness.with_seriousness(
        reports_df.filter(~col("is_training")), model
    )
    return predictions_df.select("ae_id", "aeser", "p_serious")
