"""Release lifecycle jobs: publishing, subject erasure and release comparison."""

from __future__ import annotations

import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit
from pyspark.sql.types import StringType

from trialveil.errors import ConfigurationError
from trialveil.functions.masks import DEFAULT_MASKS, Masks
from trialveil.functions.text import has_column, named
from trialveil.operators import erasure
from trialveil.operators.comparison import diff_tables
from trialveil.plans.deidentify import write_masked
from trialveil.plans.incremental import LATEST_LAB_RESULTS
from trialveil.plans.inputs import load_rules, load_listed_table_rules
from trialveil.plans.releases import RELEASE_READERS, RELEASE_RULES
from trialveil.session import (
    map_concurrently,
    discard,
    checkpoint_to_parquet,
    create_small_df,
)
from trialveil.sources import (
    Location,
    TableStore,
    open_folder,
    open_source,
    open_target,
)
from trialveil.sources.tables import LAB_RESULTS, SOURCE_SCHEMA

log = logging.getLogger(__name__)

SUBJECTS_TO_ERASE = "subjects_to_erase"

PUBLISH_REPORT_SCHEMA = (
    "table_name string, column_name string, n_rows long, n_null long, n_empty long"
)
ERASURE_REPORT_SCHEMA = "table_name string, n_before long, n_after long, n_subjects_erased long, n_subjects_after long"


def publish_release(
    spark: SparkSession,
    source: Location,
    target: Location,
    schema: str = SOURCE_SCHEMA,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Publish every table that has rules, masked in lenient mode, to ``<target>/<table name>``.

    Each table replaces its previous version once fully written, and nothing else in the target is
    modified. Returns each column's row, null and empty-string counts as seen by a downstream
    consumer using a plain Parquet reader.
    """
    source_store = open_source(spark, source)
    release_store = open_folder(spark, target, apart_from=[source_store])
    rules = {
        name: table_rules
        for name, table_rules in load_listed_table_rules(source_store, schema).items()
        if table_rules
    }

    def publish_table(name: str) -> list[tuple]:
        write_masked(release_store, name, source_store.read(name), rules[name], masks)
        published_df = spark.read.parquet(release_store.path(name))
        return [(name, *counts) for counts in _profile_columns(published_df)]

    reports = map_concurrently(spark, publish_table, rules)
    return create_small_df(
        spark, [row for report in reports for row in report], PUBLISH_REPORT_SCHEMA
    )


def erase_subjects(
    spark: SparkSession,
    source: Location,
    target: Location,
    subjects: str = SUBJECTS_TO_ERASE,
    masks: Masks = DEFAULT_MASKS,
) -> DataFrame:
    """Delete subjects from every table of a stored release, e.g. after they withdraw consent.

    Only the rules and the ``subjects`` table, with raw ids in ``usubjid``, are read from the source.
    ``masks`` must match those used for the release. Tables with no matching subjects are not rewritten.
    A table version written by an earlier run is moved aside with a warning, and the erasure is
    complete only once that copy is deleted. Returns row and subject counts before and after erasure.
    """
    source_store = open_source(spark, source)
    release_store = open_target(spark, target, apart_from=[source_store])
    subjects_df, rules = source_store.read(subjects), load_rules(source_store)
    rules[LATEST_LAB_RESULTS.name] = rules.get(LAB_RESULTS, {})
    rules |= dict.fromkeys(RELEASE_READERS, RELEASE_RULES)
    table_names = release_store.names()
    id_mask_chains = {
        name: tuple(rules[name].get("usubjid", ()))
        for name in table_names
        if name in rules
    }
    masked_ids_by_chain = {}

    def apply_erasure(name: str) -> tuple:
        df = release_store.read(name)
        n_rows = df.count()
        if not has_column(df, "usubjid"):
            log.warning("table %s has no usubjid, so nothing is erased from it", name)
            return name, n_rows, n_rows, 0, 0
        if name not in rules:
            raise ConfigurationError(
                f"no rules tell how the ids in table {name!r} were masked"
            )
        ids = masked_ids_by_chain[id_mask_chains[name]]
        df, n_erased = _erase_from_table(release_store, name, df, ids)
        counts_after = erasure.count_rows_and_subjects(df, ids.limit(0)).first()
        return name, n_rows, counts_after.n_rows, n_erased, counts_after.n_subjects

    with ExitStack() as cleanup:
        # Tables with the same id mask chain share one DataFrame of masked ids.
        for chain in set(id_mask_chains.values()):
            masked_ids_df = erasure.mask_subject_ids(
                subjects_df, {"usubjid": chain}, masks
            )
            masked_ids_by_chain[chain] = checkpoint_to_parquet(masked_ids_df)
            cleanup.callback(discard, masked_ids_by_chain[chain])
        return create_small_df(
            spark,
            map_concurrently(spark, apply_erasure, table_names),
            ERASURE_REPORT_SCHEMA,
        )


def compare_releases(
    spark: SparkSession, earlier: Location, later: Location, table: str = LAB_RESULTS
) -> DataFrame:
    """Return the lab results that were added, removed or changed between two masked releases.

    ``table`` must have one row per ``result_id`` in both releases. No raw data is needed.
    """
    old_df, new_df = (
        open_source(spark, release).read(table) for release in (earlier, later)
    )
    return diff_tables(old_df, new_df, ["result_id"]).select(
        "result_id",
        "change",
        col("old.revision").alias("old_revision"),
        col("new.revision").alias("new_revision"),
        "changed_columns",
    )


def list_leftovers(spark: SparkSession, target: Location) -> DataFrame:
    """List the superseded copies and incomplete writes left in a target by earlier runs.

    A run deletes only its own output, so remove these manually while no job is writing.
    """
    return create_small_df(
        spark, zip(open_folder(spark, target).leftovers()), "path string"
    )


def _erase_from_table(
    release_store: TableStore, name: str, df: DataFrame, ids: DataFrame
) -> tuple[DataFrame, int]:
    """Delete rows matching ``ids``. Returns the stored table and the number of subjects erased."""
    candidates_df = checkpoint_to_parquet(erasure.classify_candidate_ids(df, ids))
    is_listed = col("is_listed")
    try:
        n_matched, n_false_positives = candidates_df.agg(
            count_if(is_listed), count_if(~is_listed)
        ).first()
        if n_matched:
            matched_df = candidates_df.filter(is_listed)
            false_positives_df = (
                candidates_df.filter(~is_listed)
                if n_false_positives <= erasure.MAX_LOOKALIKES
                else None
            )
            df = release_store.rewrite(
                name,
                lambda old_df: erasure.remove_subjects(
                    old_df, matched_df, false_positives_df
                ),
            )
    finally:
        discard(candidates_df)
    return df, n_matched


def _profile_columns(df: DataFrame) -> list[tuple[str, int, int, int]]:
    """Return each column's name with its row, null and empty-string counts, using a single scan."""
    count_exprs = []
    for field in df.schema:
        column = named(field.name)
        is_empty = (
            column == "" if isinstance(field.dataType, StringType) else lit(False)
        )
        count_exprs.append(
            array(count("*"), count_if(column.isNull()), count_if(is_empty))
        )
    return [
        (name, *counts)
        for name, counts in zip(df.columns, df.agg(*count_exprs).first())
    ]
