"""Tests for the CLI and JSON store configuration."""

import json
import uuid

import pytest

from tests.support import sha256, create_df
from trialveil import cli
from trialveil.config import build_store
from trialveil.errors import ConfigurationError
from trialveil.filesystem import FileSystem
from trialveil.plans.unification import unify_demographics
from trialveil.session import get_shared_dir
from trialveil.sources import FolderStore


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "_session", lambda name: spark)


@pytest.mark.parametrize("job", cli.find_jobs())
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"trialveil {job}" in capsys.readouterr().out


def test_options_are_passed_to_job(small_sample, target):
    options = [
        "--race",
        "White",
        "--older-than",
        "80",
        "--save-result",
        target.location,
    ]
    assert cli.main(["filter_cohort", "--source", small_sample, *options]) == 0
    cohort = target.read("filter_cohort").collect()
    assert cohort and all(row.race == "White" and row.age > 80 for row in cohort)


def test_strict_run_fails_on_invalid_data(small_sample, target, caplog):
    options = ["--source", small_sample, "--target", target.location]
    assert cli.main(["deidentify_strict", *options]) == 1
    assert "strict masking failed" in caplog.text


@pytest.mark.parametrize(
    ("job", "option"),
    [("study_release", "--target"), ("deidentify_labs_salted", "--salt-variable")],
)
def test_target_and_salt_options_are_required(small_sample, capsys, job, option):
    with pytest.raises(SystemExit, match="2"):
        cli.main([job, "--source", small_sample])
    assert f"required: {option}" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "export_masked_files --target {target}",
        "upsert_masked_labs --target {target}",
        "stream_deidentify_labs --landing {target}-landing --target {target}",
        "deidentify_labs_quarantine --quarantine {target}-apart --target {target}",
        "deidentify_demographics --save-result {target}",
    ],
)
def test_table_without_rules_is_not_written(
    spark, trial_of, target, monkeypatch, caplog, command
):
    stores = {"raw": trial_of(mask_rules=["table_name"])}
    monkeypatch.setattr(
        cli, "load_store", lambda _, path: stores.get(path) or FolderStore(spark, path)
    )
    assert (
        cli.main([*command.format(target=target.location).split(), "--source", "raw"])
        == 1
    )
    assert "has no rules" in caplog.text and target.names() == []


def test_command_cleans_up_temporary_tables(spark, small_sample, target):
    shared_dir = FileSystem(spark, get_shared_dir(spark))
    before = shared_dir.children()
    options = ["--source", small_sample, "--save-result", target.location]
    assert cli.main(["match_unidentified_subjects", *options]) == 0
    assert shared_dir.children() == before and target.names() == [
        "match_unidentified_subjects"
    ]


def test_output_table_name_can_be_overridden(spark, small_sample, target):
    table_config = {"unified_demographics": {"table": "dm_all"}}
    store = build_store(spark, {"folder": target.location, "tables": table_config})
    unify_demographics(spark, small_sample, store)
    assert (store.names(), target.names()) == (["unified_demographics"], ["dm_all"])


@pytest.mark.parametrize(
    "description", [{}, {"jdbc": {"url": "${NOT_SET}"}, "schema": "s"}]
)
def test_rejects_incomplete_store_config(spark, description):
    with pytest.raises(ConfigurationError):
        build_store(spark, description)
