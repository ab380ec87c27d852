"""Streaming jobs that mask, unify and aggregate incoming records.

Each job reads ``<landing>/<table>``, maintains one table in ``target`` and returns the started
query. No job sets a watermark: reports and results can arrive months late and must not be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year
from pyspark.sql.streaming import StreamingQuery

from trialveil.functions.masks import DEFAULT_MASKS, Masks
from trialveil.operators.cohort import Cohort, summarize_by_race
from trialveil.operators.labs import daily_quality
from trialveil.operators.masking import apply_masks
from trialveil.operators.merge import KeyedTable, read_current_rows
from trialveil.operators.subjects import filter_non_empty_ids
from trialveil.operators.unify import unify
from trialveil.plans.inputs import load_table_rules
from trialveil.plans.unification import resolve_event_schema
from trialveil.sources import Location, open_folder, open_source
from trialveil.sources.tables import (
    DEMOGRAPHICS,
    EVENT_SOURCES,
    LAB_RESULTS,
    MAIN_EVENTS,
)
from trialveil.streaming.endpoints import (
    append_to_table,
    merge_into_table,
    overwrite_table,
    read_landing_stream,
    state_partitions,
)

MASKED_LABS = "masked_lab_results"
ARRIVED_EVENTS = "arrived_adverse_events"
METRICS_BY_RACE = "figures_by_race"
LATEST_EVENTS = KeyedTable(
    "latest_adverse_events", keys=["pseudonym", "aeseq"], order=["updated_at", "ae_id"]
)
DAILY_QUALITY = KeyedTable(
    "daily_lab_quality", keys=["received_day", "lbnam"], order=["n_rows"]
)

STATE_PARTITIONS = 2

EVENT_RULES = {"usubjid": ["encrypt"], "aestdtc": ["skew"], "aeendtc": ["skew"]}


def stream_deidentify_labs(
    spark: SparkSession,
    source: Location,
    landing: str,
    target: Location,
    interval: str | None = None,
    masks: Masks = DEFAULT_MASKS,
    require_rules: bool = True,
) -> StreamingQuery:
    """Mask lab results using the rules in ``source`` and append them to ``masked_lab_results``.

    Rules are loaded once at startup, and by default the job fails if there are none. The query is
    stateless and requires no shuffle.
    """
    source_store = open_source(spark, source)
    target_store = open_folder(spark, target, apart_from=[source_store])
    rules = load_table_rules(source_store, LAB_RESULTS, require_rules)
    masked_df = apply_masks(
        read_landing_stream(spark, landing, LAB_RESULTS), rules, masks
    )
    return append_to_table(masked_df, target_store, MASKED_LABS, interval)


def stream_unify_adverse_events(
    spark: SparkSession,
    source: Location,
    landing: str,
    target: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the three event streams to ``arrived_adverse_events``, tagging rows by source.

    The schema is resolved from the catalog in ``source`` when the stream starts.
    """
    streams = {
        name: read_landing_stream(spark, landing, name) for name in EVENT_SOURCES
    }
    unified_df = unify(streams, resolve_event_schema(open_source(spark, source)))
    return append_to_table(
        unified_df, open_folder(spark, target), ARRIVED_EVENTS, interval
    )


def stream_upsert_events(
    spark: SparkSession,
    landing: str,
    target: Location,
    interval: str | None = None,
    masks: Masks = DEFAULT_MASKS,
) -> StreamingQuery:
    """Upsert the latest masked report for each event into ``latest_adverse_events``.

    Reports are masked before they are written. The target table is the job's only state: it retains
    ``updated_at`` to detect stale reports that arrive late. Each micro-batch appends its latest
    reports without reading the table, and ``read_current_adverse_events`` deduplicates on read.
    """
    reports_df = filter_non_empty_ids(
        read_landing_stream(spark, landing, MAIN_EVENTS)
    ).dropna(subset="aeseq")
    detail_cols = [
        "ae_id",
        "aedecod",
        "aesev",
        "aeser",
        "aestdtc",
        "aeendtc",
        "updated_at",
    ]
    masked_df = apply_masks(
        reports_df.select("usubjid", "aeseq", *detail_cols), EVENT_RULES, masks
    )
    events_df = masked_df.withColumnRenamed("usubjid", "pseudonym")
    return merge_into_table(
        events_df, open_folder(spark, target), LATEST_EVENTS, interval
    )


def read_current_adverse_events(spark: SparkSession, source: Location) -> DataFrame:
    """Return the latest row per event from the ``stream_upsert_events`` output in ``source``."""
    return read_current_rows(open_folder(spark, source), LATEST_EVENTS).drop(
        "updated_at"
    )


def stream_quality_daily(
    spark: SparkSession,
    landing: str,
    target: Location,
    interval: str | None = None,
    partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain counts in ``daily_lab_quality`` of lab values that strict masking would reject.

    The state holds one row per day and laboratory, and each micro-batch writes only updated rows.
    Counts increase monotonically, so the row with the highest count is the latest.
    """
    counts_df = daily_quality(read_landing_stream(spark, landing, LAB_RESULTS))
    store = open_folder(spark, target)
    with state_partitions(spark, partitions):
        return merge_into_table(
            counts_df, store, DAILY_QUALITY, interval, year("received_day")
        )


def stream_cohort_summary(
    spark: SparkSession,
    landing: str,
    target: Location,
    interval: str | None = None,
    cohort: Cohort = Cohort(),
    partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain mean age by race, plus the cohort's size and total age, in ``figures_by_race``."""
    metrics_df = summarize_by_race(
        read_landing_stream(spark, landing, DEMOGRAPHICS), cohort
    )
    with state_partitions(spark, partitions):
        return overwrite_table(
            metrics_df, open_folder(spark, target), METRICS_BY_RACE, interval
        )
