"""DuckDB SQL reference queries for the release jobs."""

from trialveil.functions import sql
from trialveil.plans.deidentify_sql import ALL_OR_NOTHING_OUTCOMES
from trialveil.plans.inputs_sql import (
    RULES,
    SUBJECTS,
    union_all_tables,
    build_masked_select,
)
from trialveil.plans.unification_sql import UNIFIED_DEMOGRAPHICS, UNIFIED_EVENTS
from trialveil.sources.tables import SUBJECT_TABLES

RELEASE_SUMMARY = f"""
WITH people AS (
    SELECT nullif(usubjid, '') AS usubjid, {sql.recode("sex")} AS sex, {sql.band("age")} AS age_band
    FROM ({UNIFIED_DEMOGRAPHICS})
), groups AS (
    SELECT sex, age_band, count(*) AS n_rows, count(DISTINCT usubjid) AS n_subjects
    FROM people GROUP BY ALL
), reports AS (
    SELECT members.sex, age_band, aeser
    FROM (SELECT DISTINCT * FROM people) AS members JOIN ({UNIFIED_EVENTS}) USING (usubjid)
)
SELECT groups.*, count(found) AS n_reports, count(*) FILTER (aeser = 'Y') AS n_serious
FROM groups LEFT JOIN (SELECT *, true AS found FROM reports) AS r
    ON r.sex IS NOT DISTINCT FROM groups.sex AND r.age_band IS NOT DISTINCT FROM groups.age_band
GROUP BY ALL"""

_DEMOGRAPHICS_TEXT_COLUMNS = (
    "usubjid prior_usubjid siteid subjname invnam age sex rficdtc rfstdtc rfendtc"
)

MASKED_DEMOGRAPHICS = f"""
WITH {RULES} {build_masked_select("demographics", _DEMOGRAPHICS_TEXT_COLUMNS.split(), ["brthdt"])}"""

_EVENT_TEXT_COLUMNS = "usubjid siteid sex age aeterm aedtc"

STRICTLY_MASKED_EVENTS = f"""
WITH {RULES} {build_masked_select("ae_source1", _EVENT_TEXT_COLUMNS.split(), ["aestdtc", "aeendtc"])}
WHERE (
    SELECT status FROM ({ALL_OR_NOTHING_OUTCOMES}) WHERE table_name = 'ae_source1'
) IN ('written', 'withheld')"""

_OUTPUT_LAB_COLUMNS = ["usubjid", "sex", "age", "lbdtc"]

LAB_DESTINATIONS = f"""
WITH {RULES}, cells AS (
    SELECT * FROM (
        SELECT DISTINCT (result_id, revision) AS message, CAST(COLUMNS(*) AS VARCHAR)
        FROM lab_results
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (message))))
), reasons AS (
    SELECT message, string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS bad_columns
    FROM cells JOIN rules USING (column_name)
    WHERE table_name = 'lab_results' AND {sql.is_bad("raw", "transformations")} GROUP BY ALL
)
SELECT result_id, revision,
    CASE WHEN bad_columns IS NULL THEN 'released' ELSE 'quarantined' END AS destination,
    bad_columns, CASE WHEN bad_columns IS NULL THEN COLUMNS({_OUTPUT_LAB_COLUMNS}) END
FROM ({build_masked_select("lab_results", _OUTPUT_LAB_COLUMNS)})
LEFT JOIN reasons ON message = (result_id, revision)"""

LAB_RELATIVE_DAYS = f"""
WITH {SUBJECTS}
SELECT result_id, revision, {sql.encrypt("usubjid")} AS pseudonym, lbtestcd,
    CAST({sql.skewable_date("lbdtc")} - first_day AS INTEGER) AS relative_day
FROM lab_results LEFT JOIN subjects USING (usubjid)"""

DEMOGRAPHICS_WITH_CLASS_SIZES = f"""
SELECT *, count(*) OVER (PARTITION BY studyid, country, race, sex, age_band) AS class_size
FROM (
    SELECT * REPLACE ({sql.recode("sex")} AS sex), {sql.band("age")} AS age_band FROM demographics
)"""

SUPPRESSED_DEMOGRAPHICS = f"""
SELECT dm_id, studyid, {sql.encrypt("usubjid")} AS pseudonym, armcd,
    CASE WHEN class_size >= 5 THEN country END AS country,
    CASE WHEN class_size >= 5 THEN race END AS race,
    CASE WHEN class_size >= 5 THEN sex END AS sex,
    CASE WHEN class_size >= 5 THEN age_band END AS age_band,
    class_size < 5 AS suppressed
FROM ({DEMOGRAPHICS_WITH_CLASS_SIZES})"""

ADAPTIVE_AGE_BANDS = """
WITH RECURSIVE sets AS (
    SELECT siteid, sex, list(age ORDER BY age) AS ages
    FROM demographics WHERE age IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
    UNION ALL
    SELECT siteid, sex, unnest([younger, older]) FROM (
        SELECT siteid, sex, list_filter(ages, lambda age: age <= middle) AS younger,
            list_filter(ages, lambda age: age > middle) AS older
        FROM (SELECT *, ages[(len(ages) + 1) // 2] AS middle FROM sets)
    ) WHERE len(younger) >= 5 AND len(older) >= 5
), bands AS (
    SELECT siteid, sex, ages[1] AS low, ages[-1] AS high, len(ages) AS size FROM sets
)
SELECT dm_id, max(low) AS age_low, min(high) AS age_high, min(size) AS n_in_band
FROM demographics AS d LEFT JOIN bands AS b ON d.siteid IS NOT DISTINCT FROM b.siteid
    AND d.sex IS NOT DISTINCT FROM b.sex AND d.age BETWEEN low AND high
GROUP BY dm_id"""

PSEUDONYM_CROSSWALK = f"""
SELECT sha256(usubjid) AS pseudonym, usubjid, count(DISTINCT name) AS n_tables, count(*) AS n_rows
FROM ({union_all_tables(SUBJECT_TABLES, "SELECT '<table>' AS name, usubjid FROM <table>")})
WHERE usubjid <> '' GROUP BY usubjid"""
