"""Tests for streaming jobs restarted between input batches. All IDs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.support import assert_rows, create_df
from trialveil.errors import TargetIsSourceError
from trialveil.operators import merge
from trialveil.streaming import jobs


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def deliver(spark, landing):
    """Return a function that appends rows to the landing zone. Omitted columns read as null."""

    def write_batch(table_name, schema, *rows):
        create_df(spark, schema, *rows).write.mode("append").parquet(
            f"{landing}/{table_name}"
        )

    return write_batch


def test_lab_rows_are_masked_exactly_once_on_batch_replay(
    spark, small_sample, landing, deliver, target, tmp_path
):
    def run_stream():
        jobs.stream_deidentify_labs(
            spark, small_sample, landing, target
        ).awaitTermination()

    deliver(
        "lab_results", "result_id bigint, lbdtc string", (1, "1/1/21"), (1, "1/1/21")
    )
    run_stream()
    # Simulate a crash after writing the rows but before committing the checkpoint.
    for commit_file in (
        tmp_path / "target/_progress" / jobs.MASKED_LABS / "commits"
    ).iterdir():
        commit_file.unlink()
    deliver("lab_results", "result_id bigint, lbdtc string", (2, "2020-01-01"))
    run_stream()
    run_stream()
    masked_df = target.read(jobs.MASKED_LABS).select("result_id", "lbdtc")
    assert_rows(masked_df, (1, "06/01/21"), (1, "06/01/21"), (2, "2020-01-06"))


def test_masking_stream_rejects_source_as_target(spark, landing, target):
    with pytest.raises(TargetIsSourceError):
        jobs.stream_deidentify_labs(spark, target, landing, target)


def test_running_stream_unifies_new_rows_from_any_source(
    spark, small_sample, landing, deliver, target
):
    deliver("ae_source1", "ae_id bigint, aestdtc date", (1, date(2021, 3, 9)))
    deliver("ae_source2", "ae_id bigint")
    deliver("ae_source3", "ae_id bigint")
    query = jobs.stream_unify_adverse_events(
        spark, small_sample, landing, target, "1 second"
    )
    try:
        query.processAllAvailable()
        deliver("ae_source3", "ae_id bigint, aestdtc string", (1, "2021"), (2, "soon"))
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        target.read(jobs.ARRIVED_EVENTS).select("source_table", "ae_id", "aestdtc"),
        ("ae_source1", "1", datetime(2021, 3, 9)),
        ("ae_source3", "1", datetime(2021, 1, 1)),
        ("ae_source3", "2", None),
    )


def test_upsert_keeps_latest_report_when_older_report_arrives_late(
    spark, landing, deliver, target, monkeypatch
):
    monkeypatch.setattr(merge, "PARTS_PER_FOLD", 2)
    old = datetime(2020, 1, 1)
    new = datetime(2024, 1, 1)
    batches = [
        [(1, "s", 1, new), (2, "s", 2, None), (3, "", 1, new), (4, "s", None, new)],
        [(5, "s", 1, old), (6, "s", 2, old), (7, "s", 3, old)],
    ]
    schema = "ae_id bigint, usubjid string, aeseq int, updated_at timestamp_ntz"
    for batch in batches:
        deliver("ae_source1", schema, *batch)
        jobs.stream_upsert_events(spark, landing, target).awaitTermination()
    events_df = target.read(jobs.LATEST_EVENTS.name)
    assert "usubjid" not in events_df.columns and len(events_df.inputFiles()) == 1
    actual_df = events_df.select(length("pseudonym"), "aeseq", "ae_id")
    assert_rows(actual_df, (64, 1, 1), (64, 2, 6), (64, 3, 7))


def test_daily_counts_are_idempotent_after_post_write_crash(
    spark, landing, deliver, target, monkeypatch
):
    schema = "received_at timestamp_ntz, sex string"
    deliver(
        "lab_results", schema, (datetime(2024, 1, 1), "M"), (datetime(2020, 1, 1), "M")
    )
    jobs.stream_quality_daily(spark, landing, target).awaitTermination()
    deliver("lab_results", schema, (datetime(2020, 1, 1, 23, 59), "?"))

    def replace_and_crash(*args, original_replace=target.replace_parts):
        original_replace(*args)
        raise OSError("staged crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(target, "replace_parts", replace_and_crash)
        jobs.stream_quality_daily(spark, landing, target).awaitTermination()
    jobs.stream_quality_daily(spark, landing, target).awaitTermination()
    counts_df = target.read(jobs.DAILY_QUALITY.name).select(
        "received_day", "n_rows", "bad_recode"
    )
    assert_rows(counts_df, (date(2020, 1, 1), 2, 1), (date(2024, 1, 1), 1, 0))


def test_cohort_metrics_accumulate_across_restarts(spark, landing, deliver, target):
    for batch in ([(75, "Asian"), (90, None)], [(70, "Asian"), (None, "Asian")]):
        deliver("demographics", "age int, race string", *batch)
        jobs.stream_cohort_summary(spark, landing, target).awaitTermination()
    assert_rows(
        target.read(jobs.METRICS_BY_RACE),
        ("Asian", 3, 72.5, 1, 75),
        (None, 1, 90.0, 0, None),
    )
