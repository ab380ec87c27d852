"""DuckDB SQL reference queries for the subject jobs."""

from trialveil.functions import sql
from trialveil.plans.inputs_sql import SUBJECTS, union_all_tables
from trialveil.plans.unification_sql import DEMOGRAPHICS_WITH_RAW_VALUES
from trialveil.sources.tables import EVENT_SOURCES, LAB_RESULTS

_SURVIVORSHIP_EXPRS = ", ".join(
    f"first({name} ORDER BY source_table, {name}) FILTER ({name}::VARCHAR <> '') AS {name}"
    for name in ("sex", "age", "ageu", "dthdt", "dthfl", "arm", "armcd", "siteid")
)

MASTER_RECORDS = f"""
SELECT usubjid, {_SURVIVORSHIP_EXPRS}, count(DISTINCT source_table) AS n_sources, count(*) AS n_rows
FROM ({DEMOGRAPHICS_WITH_RAW_VALUES}) WHERE usubjid <> '' GROUP BY usubjid"""

SOURCE_CONFLICTS = f"""
SELECT usubjid, column_name, count(DISTINCT value) AS n_values,
    count(DISTINCT source_table) AS n_sources
FROM (
    SELECT usubjid, source_table, sex, (trunc(age::DOUBLE) + 0.0)::VARCHAR AS age,
        dthdt::VARCHAR AS dthdt, armcd, siteid::VARCHAR AS siteid
    FROM ({DEMOGRAPHICS_WITH_RAW_VALUES})
) UNPIVOT (value FOR column_name IN (sex, age, dthdt, armcd, siteid))
WHERE usubjid <> '' AND value <> '' GROUP BY ALL HAVING n_values > 1"""


def _normalize_id(column: str) -> str:
    translate_args = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
    return f"nullif(translate(regexp_replace({column}, '[ -]', '', 'g'), {translate_args}), '')"


_SUBJECT_IDS = union_all_tables(
    [*EVENT_SOURCES, LAB_RESULTS],
    "SELECT '<table>' AS table_name, usubjid FROM <table>",
)

ORPHANS = f"""
WITH ids AS (SELECT usubjid AS id FROM demographics WHERE usubjid <> ''), orphans AS (
    SELECT table_name, usubjid, count(*) AS n_rows
    FROM ({_SUBJECT_IDS}) ANTI JOIN ids ON usubjid = id GROUP BY ALL
)
SELECT orphans.*, min(id) AS likely_usubjid
FROM orphans LEFT JOIN ids ON {_normalize_id("usubjid")} = {_normalize_id("id")} GROUP BY ALL"""

SUBJECT_INCONSISTENCIES = f"""
WITH {SUBJECTS}, said(source_table, usubjid, siteid, sex, day) AS (
    SELECT 'ae_source1', usubjid, siteid, sex, aestdtc FROM ae_source1
    UNION ALL SELECT 'ae_source2', usubjid, NULL, NULL, aestdtc::DATE FROM ae_source2
    UNION ALL SELECT 'ae_source3', usubjid, {sql.whole_number("siteid", "BIGINT")}, NULL,
        {sql.iso_date("aestdtc")} FROM ae_source3
    UNION ALL SELECT 'lab_results', usubjid, siteid, sex, {sql.skewable_date("lbdtc")}
        FROM lab_results
)
SELECT source_table, studyid, count(*) AS n_rows,
    count(*) FILTER (said.siteid <> subjects.siteid) AS n_other_site,
    count(*) FILTER ([said.sex, subjects.sex] IN (['M', 'F'], ['F', 'M'])) AS n_other_sex,
    count(*) FILTER (day < first_day) AS n_before_study,
    count(*) FILTER (day > last_day) AS n_after_study
FROM said JOIN subjects USING (usubjid) GROUP BY ALL"""

LINKED_SUBJECTS = """
WITH RECURSIVE ids AS (
    SELECT id, bool_or(registered) AS registered FROM (
        SELECT usubjid AS id, true AS registered FROM demographics
        UNION ALL SELECT prior_usubjid, false FROM demographics
    ) WHERE id <> '' GROUP BY id
), links AS (
    SELECT unnest([usubjid, prior_usubjid]) AS here, unnest([prior_usubjid, usubjid]) AS there
    FROM demographics WHERE usubjid <> '' AND prior_usubjid <> ''
), reach AS (
    SELECT id, id AS reached FROM ids
    UNION SELECT id, there FROM reach JOIN links ON reached = here
)
SELECT id AS usubjid, registered, sha256(min(reached)) AS person_pseudonym, count(*) AS n_ids
FROM ids JOIN reach USING (id) GROUP BY id, registered"""
