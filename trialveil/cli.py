"""Run a job from the command line.

Each job is a subcommand, with its parameters exposed as options. The exit status is 1 if the
job fails, including when a strict job fails a data quality check.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from trialveil.config import get_required_env, load_store
from trialveil.errors import TrialveilError
from trialveil.functions.masks import BAND_WIDTH, SHIFT_DAYS, standard_masks
from trialveil.operators.cohort import Cohort
from trialveil.plans import (
    audits,
    cohort,
    columns,
    deidentify,
    incremental,
    lifecycle,
    releases,
    safety,
    subjects,
    transfer,
    unification,
)
from trialveil.session import expiring_scratch
from trialveil.streaming import jobs as streaming

log = logging.getLogger(__name__)

JOB_MODULES = [
    unification,
    deidentify,
    releases,
    lifecycle,
    columns,
    audits,
    subjects,
    cohort,
    safety,
    incremental,
    transfer,
    streaming,
]

STORE_PARAMETERS = {
    "source",
    "target",
    "quarantine",
    "vault",
    "database",
    "earlier",
    "later",
}

# Checks that cannot be disabled from the command line.
SAFETY_FLAGS = {"raise_on_defect", "require_rules"}

# Applied unless set in the cluster config. The Spark UI would expose the salt in query plans.
# The JVM skips JIT compilation above this method size, which masking a wide table can reach.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def find_jobs() -> dict[str, Callable]:
    """Return jobs by name: the public functions in the job modules that take ``spark`` first."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("trialveil").setLevel(options.log_level)
    spark = _session(f"trialveil {options.job.__name__}")
    try:
        with expiring_scratch(spark):
            _run_job(spark, options)
    except TrialveilError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result = options.job(spark, **_build_job_arguments(spark, options))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif options.save_result:
        load_store(spark, options.save_result).write(options.job.__name__, result)
    elif options.show:
        result.show(options.show, truncate=False)


def _session(name: str) -> SparkSession:
    # SparkConf cannot read spark-submit settings until the JVM has started.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    defaults = {
        key: value for key, value in DEFAULT_SETTINGS.items() if not conf.contains(key)
    }
    return SparkSession.builder.appName(name).config(map=defaults).getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trialveil", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print, or 0"
        )
        subparser.add_argument(
            "--save-result", metavar="STORE", help="store the result instead"
        )
        subparser.add_argument(
            "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    flag = "--" + name.replace("_", "-")
    if name in ("masks", "salt"):
        help_text = "environment variable that holds the salt"
        parser.add_argument(
            "--salt-variable", required=name == "salt", metavar="NAME", help=help_text
        )
    if name == "masks":
        parser.add_argument("--shift-days", type=int, default=SHIFT_DAYS)
        parser.add_argument("--band-width", type=int, default=BAND_WIDTH)
        parser.add_argument("--top-age", type=int)
    elif name == "cohort":
        parser.add_argument("--race", default=default.race)
        parser.add_argument("--older-than", type=int, default=default.older_than)
    elif name in STORE_PARAMETERS:
        help_text = "a folder, or a .json file that describes a store"
        parser.add_argument(
            flag, required=name != "database", metavar="STORE", help=help_text
        )
    elif default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help=f"default: {' '.join(default)}"
        )
    elif name not in ("salt", *SAFETY_FLAGS):
        arg_type = str if default is None else type(default)
        parser.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )


def _build_job_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Any]:
    salt_env_var = getattr(options, "salt_variable", None)
    salt = get_required_env(salt_env_var) if salt_env_var else ""
    arguments = {}
    for parameter in _get_job_parameters(options.job):
        name = parameter.name
        value = getattr(options, parameter.name, None)
        if name == "masks":
            value = standard_masks(
                salt, options.shift_days, options.band_width, options.top_age
            )
        elif name == "salt":
            value = salt
        elif name == "cohort":
            value = Cohort(options.race, options.older_than)
        elif name in SAFETY_FLAGS:
            value = True
        elif name in STORE_PARAMETERS and value is not None:
            value = load_store(spark, value)
        arguments[name] = value
    return arguments
