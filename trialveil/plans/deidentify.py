"""Jobs that mask every table in a schema according to the rule table.

Each masked table is written under its original name to a target separate from the source. Tables
without rules are never written, because that would expose unmasked data.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trialveil.errors import ConfigurationError, DataQualityError
from trialveil.functions.logic import total
from trialveil.functions.masks import (
    DEFAULT_MASKS,
    Masks,
    settings_digest,
    standard_masks,
)
from trialveil.functions.text import has_column
from trialveil.operators.date_shifts import shift_dates_per_subject
from trialveil.operators.frames import union_table_reports
from trialveil.operators.mask_reports import count_non_null_values, count_masked_values
from trialveil.operators.masking import (
    StrictCheckResult,
    apply_masks,
    run_strict_check,
    resolve_mask_chains,
    missing_columns,
)
from trialveil.operators.rules import TableRules
from trialveil.plans.inputs import load_listed_table_rules
from trialveil.session import collect_metadata, map_concurrently, create_small_df
from trialveil.sources import Location, TableStore, open_source, open_target
from trialveil.sources.tables import SOURCE_SCHEMA

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# This salt is public, so use it only for demos and testing.
EXAMPLE_SALT = "release-a"

OUTCOME_SCHEMA = (
    "table_name string, status string, rows_written bigint, bad_rows bigint"
)

PROGRESS_TABLE = "masking_progress"
PROGRESS_SCHEMA = "table_name string, inputs string, finished_in int"


class TableOutcome(NamedTuple):
    """Status and row counts for one table in a strict run."""

    table_name: str
    status: str
    rows_written: int = 0
    bad_rows: int | None = None


def deidentify_lenient(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Mask and write every table that has rules, tolerating invalid rules and values.

    Returns value counts for each masked column, computed from the written tables.
    """
    run = _RunContext(spark, source, target, schema, masks)
    written_tables = dict(zip(run.rules, map_concurrently(spark, run.write, run.rules)))
    return count_masked_values(spark, written_tables, run.rules, masks)


def deidentify_strict(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
    raise_on_defect: bool = False,
) -> DataFrame:
    """Mask and write tables in name order, failing fast on a missing column or an invalid value.

    Each table is validated before it is written. Returns each table's status: ``written``,
    ``failed``, ``not_reached``, or ``skipped`` if it has no rules. A failure is logged as an error,
    and raised as ``DataQualityError`` if ``raise_on_defect`` is set.
    """
    run = _RunContext(spark, source, target, schema, masks, strict=True)
    outcomes = {name: TableOutcome(name, "not_reached") for name in run.rules}
    checks = {}
    for name in run.rules:
        checks[name] = check = run.check(name)
        if check.defects:
            outcomes[name] = TableOutcome(name, "failed", bad_rows=check.n_bad_rows)
            break
        run.write(name)
        outcomes[name] = TableOutcome(name, "written", check.n_rows)
    return report_defects(checks, run.report(outcomes), raise_on_defect)


def deidentify_all_or_nothing(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
    raise_on_defect: bool = False,
) -> DataFrame:
    """Validate every table first, and write the masked tables only if all of them pass.

    A single run reports every defect, and a defect never leaves the target with a mix of old and new
    tables. Reports like :func:`deidentify_strict`; a valid table that is not written is ``withheld``.
    """
    run = _RunContext(spark, source, target, schema, masks, strict=True)
    checks = dict(zip(run.rules, map_concurrently(spark, run.check, run.rules)))
    failures = {
        name: TableOutcome(name, "failed", bad_rows=check.n_bad_rows)
        for name, check in checks.items()
        if check.defects
    }
    if failures:
        outcomes = {name: TableOutcome(name, "withheld") for name in checks} | failures
    else:
        map_concurrently(spark, run.write, checks)
        outcomes = {
            name: TableOutcome(name, "written", check.n_rows)
            for name, check in checks.items()
        }
    return report_defects(checks, run.report(outcomes), raise_on_defect)


def deidentify_resumable(
    spark: SparkSession,
    source: Location,
    target: Location,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Mask tables sequentially in lenient mode, resuming from any previous run into ``target``.

    Each fully written table is recorded in the target's ``masking_progress`` table, and later runs
    skip it unless its source, its rules or the mask settings change. Tables are always masked
    from the source, so none is masked twice.
    Returns, per table, the number of the run that completed it and summary statistics.
    """
    run = _RunContext(spark, source, target, schema, masks)
    progress = {}
    if run.target.exists(PROGRESS_TABLE):
        records = collect_metadata(run.target.read(PROGRESS_TABLE))
        progress = {
            name: (fingerprint, run_number) for name, fingerprint, run_number in records
        }
    current_run_number = 1 + max(
        (run_number for _, run_number in progress.values()), default=0
    )

    mask_digest = settings_digest(masks, run.target.location)
    for name in run.rules:
        fingerprint_parts = [run.source.fingerprint(name), run.rules[name], mask_digest]
        fingerprint = json.dumps(fingerprint_parts, sort_keys=True)
        if (
            name in progress
            and progress[name][0] == fingerprint
            and run.target.exists(name)
        ):
            log.info("table %s is already finished", name)
            continue
        run.write(name)
        progress[name] = (fingerprint, current_run_number)
        records = [(table, *record) for table, record in progress.items()]
        run.target.write(
            PROGRESS_TABLE, create_small_df(spark, records, PROGRESS_SCHEMA).coalesce(1)
        )

    summaries = {
        name: _summarize_table(run.target.read(name), progress[name][1])
        for name in run.rules
    }
    summary_schema = (
        "finished_in int, n_rows bigint, n_subjects bigint, least_usubjid string"
    )
    return union_table_reports(spark, summaries, summary_schema)


def deidentify_salted(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    schema: str = SOURCE_SCHEMA,
    salt: str = EXAMPLE_SALT,
    max_shift: int = 365,
    band_width: int = 5,
    top_age: int = 90,
) -> DataFrame:
    """Mask and write every table that has rules, using salted hashes and a per-subject date shift.

    Joins and the intervals between a subject's dates are preserved: every date and timestamp is
    shifted, whether or not it has a rule. Other text without a rule is suppressed if it contains a date.
    Sequential ids that increase over time can still leak the true dates, so give them a rule too.
    Duplicate rules are applied once. Returns the written row count and non-null count for each
    masked column.
    """
    validate_salt(salt)
    masks = standard_masks(salt, width=band_width, top=top_age)
    run = _RunContext(spark, source, target, schema, masks)

    def mask_and_write(name: str) -> DataFrame:
        df, rules = run.read(name), run.rules[name]
        chains = resolve_mask_chains(df, rules, masks)
        date_columns = [
            column for column, chain in chains.items() if set(chain) == {"skew"}
        ]
        non_skew_rules = {
            column: sorted(set(chain) - {"skew"}) for column, chain in rules.items()
        }
        shifted_df = shift_dates_per_subject(
            df, salt, max_shift, date_columns, set(chains).difference(date_columns)
        )
        return write_masked(run.target, name, shifted_df, non_skew_rules, masks)

    written_tables = dict(
        zip(run.rules, map_concurrently(spark, mask_and_write, run.rules))
    )
    return count_non_null_values(spark, written_tables, run.rules, masks)


def validate_salt(salt: str) -> None:
    """Reject an empty salt, and warn if the public example salt is used."""
    if not salt:
        raise ConfigurationError("the salt must not be empty")
    if salt == EXAMPLE_SALT:
        log.warning(
            "masking with the public example salt; pass a secret one for a real release"
        )


def write_masked(
    target: TableStore, name: str, df: DataFrame, rules: TableRules, masks: Masks
) -> DataFrame:
    """Mask and write one table, then log a preview. Only the write scans the source."""
    for column in missing_columns(df, rules):
        log.warning("table %s has no column %s; its rule is skipped", name, column)
    written_df = target.write(name, apply_masks(df, rules, masks))
    preview = "\n".join(str(row.asDict()) for row in written_df.take(PREVIEW_ROWS))
    log.info("wrote masked table %s, which begins:\n%s", name, preview)
    return written_df


def report_defects(
    checks: Mapping[str, StrictCheckResult], report_df: DataFrame, raise_on_defect: bool
) -> DataFrame:
    """Log each defect's table, column and cause, then return ``report_df`` or raise an error with it."""
    defects = [
        f"table {name!r}: {cause}" for name in checks for cause in checks[name].defects
    ]
    for defect in defects:
        log.error("strict masking failed at %s", defect)
    if defects and raise_on_defect:
        raise DataQualityError("; ".join(defects), report_df)
    return report_df


class _RunContext:
    """Stores, tables and rules for one run. ``rules`` excludes tables that have no rules."""

    def __init__(
        self,
        spark: SparkSession,
        source: Location,
        target: Location | None,
        schema: str,
        masks: Masks,
        strict: bool = False,
    ):
        self.source = open_source(spark, source)
        self.target = open_target(spark, target, apart_from=[self.source])
        rules_by_table = load_listed_table_rules(self.source, schema, required=strict)
        self.rules = {name: rules for name, rules in rules_by_table.items() if rules}
        self._skipped = [name for name in rules_by_table if name not in self.rules]
        self._masks = masks
        self._opened: dict[str, DataFrame] = {}
        for name in self._skipped:
            log.warning("table %s has no rules and is not written", name)

    def check(self, name: str) -> StrictCheckResult:
        return run_strict_check(self.read(name), self.rules[name], self._masks)

    def write(self, name: str) -> DataFrame:
        return write_masked(
            self.target, name, self.read(name), self.rules[name], self._masks
        )

    def report(self, outcomes: Mapping[str, TableOutcome]) -> DataFrame:
        rows = [
            *outcomes.values(),
            *(TableOutcome(name, "skipped") for name in self._skipped),
        ]
        return create_small_df(self.source.spark, sorted(rows), OUTCOME_SCHEMA)

    def read(self, name: str) -> DataFrame:
        """Open a table once and reuse it, so validation and the write read the same source files."""
        if name not in self._opened:
            self._opened[name] = self.source.read(name)
        return self._opened[name]


def _summarize_table(table: DataFrame, run_number: int) -> DataFrame:
    subject_id = (
        col("usubjid") if has_column(table, "usubjid") else lit(None).cast("string")
    )
    subject_counts_df = table.groupBy(subject_id.alias("subject")).count()
    return subject_counts_df.agg(
        lit(run_number).alias("finished_in"),
        total(col("count")).alias("n_rows"),
        count("subject").alias("n_subjects"),
        F.min("subject").alias("least_usubjid"),
    )
