"""Test the optimizations for large, skewed tables using small datasets."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import LARGE_TABLE_CONF, assert_rows, collect_row_counts, create_df
from trialveil import session
from trialveil.errors import ConfigurationError
from trialveil.operators import age_bands, components, joins
from trialveil.operators.components import connected_components
from trialveil.operators.joins import hot_keys, lookup_join
from trialveil.plans import (
    audits,
    cohort,
    columns,
    releases,
    safety,
    subjects,
    unification,
)
from trialveil.session import settings


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return rows where a third are duplicates with key 7 and another third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id)
    return spark.range(90_000, numPartitions=16).select(key.alias("key"))


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how, null_safe):
    lookup_df = create_df(
        spark, "key bigint, label string", (None, "none"), (7, "hot"), (4, "cold")
    )
    join_condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed.key == lookup_df.key
    )
    unsalted_df = skewed.join(lookup_df, join_condition, how).drop(lookup_df.key)
    salted_df = lookup_join(skewed, lookup_df, ["key"], how, null_safe=null_safe)
    assert collect_row_counts(salted_df) == collect_row_counts(unsalted_df)


@pytest.mark.parametrize(
    "job",
    [
        audits.free_text_id_leaks,
        releases.adaptive_age_bands,
        releases.labs_relative_days,
        releases.sample_masked_subjects,
        releases.scrub_narratives,
        releases.suppress_small_groups,
        safety.code_event_terms,
        safety.event_rate_by_arm,
        subjects.link_rollover_subjects,
        subjects.match_unidentified_subjects,
        subjects.register_contradictions,
        unification.standardize_demographics,
    ],
)
def test_salting_every_other_key_preserves_job_output(
    spark, odd_tables, monkeypatch, job
):
    expected = collect_row_counts(job(spark, odd_tables))
    calls = []

    def select_every_other_key(df, keys):
        calls.append(keys)
        hashes_df = df.select(xxhash64(*keys).alias("hash")).distinct().orderBy("hash")
        return [key_hash for (key_hash,) in hashes_df.collect()][::2]

    monkeypatch.setattr(joins, "is_small", lambda _: False)
    for module in (joins, components):
        monkeypatch.setattr(module, "hot_keys", select_every_other_key)
    assert collect_row_counts(job(spark, odd_tables)) == expected
    assert calls


def test_hot_keys_are_distributed_across_partitions(spark, as_if_large, skewed):
    assert len(hot_keys(skewed, ["key"])) == 2
    joined_df = lookup_join(skewed, spark.range(1000).toDF("key"), ["key"])
    counts_df = (
        joined_df.groupBy(spark_partition_id(), "key").count().filter(col("key") == 7)
    )
    assert counts_df.agg(F.max("count")).first()[0] < 30_000 / 2


def test_connected_components_match_brute_force(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [
        (500, 500)
    ]
    members = {}
    for src, dst in edges:
        merged = members.get(src, frozenset([src])) | members.get(dst, frozenset([dst]))
        members.update(dict.fromkeys(merged, merged))

    components_df = connected_components(create_df(spark, "a int, b int", *edges))
    groups = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    expected = [sorted(group) for group in set(members.values()) if len(group) > 1]
    assert sorted(nodes for _, nodes in groups) == sorted(expected)


def test_long_path_and_star_graph_each_form_one_component(spark, as_if_large):
    src = col("id")
    dst = when(src < 20_000, src + 1).otherwise(-1)
    edges_df = spark.range(40_000).filter(src != 20_000).select(src, dst)
    sizes_df = (
        connected_components(edges_df).groupBy("component").count().select("count")
    )
    assert_rows(sizes_df, (20_001,), (20_000,))


def test_age_bands_are_independent_of_checkpoint_interval(
    spark, small_sample, monkeypatch
):
    register_df = spark.read.parquet(f"{small_sample}/demographics.parquet")
    expected = collect_row_counts(age_bands.with_adaptive_bands(register_df, ["sex"]))
    monkeypatch.setattr(age_bands, "HALVINGS_PER_CHECKPOINT", 2)
    assert (
        collect_row_counts(age_bands.with_adaptive_bands(register_df, ["sex"]))
        == expected
    )


@pytest.mark.parametrize(
    "job",
    [
        columns.mask_skew,
        releases.deidentify_demographics,
        releases.deidentify_labs_salted,
        unification.unify_adverse_events_widened,
    ],
)
def test_masking_and_unification_avoid_shuffles_and_python_udfs(
    spark, small_sample, capsys, job
):
    plan = get_query_plan(job(spark, small_sample), capsys)
    assert "codegen id" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_each_date_format_is_checked_once(spark, small_sample, capsys):
    assert (
        get_query_plan(columns.mask_skew(spark, small_sample), capsys).count("RLIKE")
        == 3
    )


def test_filters_and_projections_are_pushed_down(spark, small_sample, capsys):
    plan = get_query_plan(
        cohort.filter_cohort(spark, small_sample).select("age"), capsys
    )
    assert "GreaterThan(age,70), EqualTo(race,Asian)" in plan
    assert "ReadSchema: struct<age:int,race:string>" in plan


def test_cluster_requires_shared_checkpoint_dir():
    def mock_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert session.new_run_dir(configured_spark).startswith("hdfs:///shared/trialveil-")
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        session.new_run_dir(mock_cluster_session({}))
