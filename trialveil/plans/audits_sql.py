"""DuckDB reference queries for the audit jobs."""

from trialveil.functions import sql
from trialveil.plans.deidentify_sql import TABLE_SIZES
from trialveil.plans.inputs_sql import (
    CATALOG,
    MASK_NAMES,
    CELLS_WITH_RULES,
    RULES,
    union_all_tables,
)
from trialveil.plans.releases_sql import DEMOGRAPHICS_WITH_CLASS_SIZES
from trialveil.sources.tables import EVENT_SOURCES, SUBJECT_TABLES

RULES_PER_TABLE = f"""
WITH {RULES}, {CATALOG}
SELECT table_name,
    (SELECT count(*) FROM rules WHERE rules.table_name = listed.table_name) AS n_rules,
    table_name IN (SELECT table_name FROM rules) AS will_mask
FROM listed"""

RULES_INDEX = f"""
WITH {RULES}
SELECT table_name, transformations,
    string_agg(column_name, ',' ORDER BY column_name) AS column_names, count(*) AS n_rules
FROM rules GROUP BY ALL"""

RULE_DEFECTS = f"""
WITH {RULES}, {CATALOG}, judged AS (
    SELECT CASE WHEN table_name NOT IN (FROM listed) THEN 'unknown_table'
            WHEN NOT EXISTS (
                FROM listed_columns AS c
                WHERE c.table_name = r.table_name AND c.column_name = r.column_name
            ) THEN 'missing_column'
            WHEN transformations NOT IN {MASK_NAMES} THEN 'unknown_transformation'
            WHEN n_rules > 1 THEN 'repeated_rule'
            WHEN len(masks) > 1 THEN 'several_masks' END AS issue,
        r.*
    FROM (SELECT *, count(*) AS n_rules FROM rules GROUP BY ALL) AS r
    LEFT JOIN chains USING (table_name, column_name)
)
SELECT * FROM judged WHERE issue IS NOT NULL
UNION ALL SELECT 'table_without_rules', table_name, NULL, NULL, 0
    FROM listed ANTI JOIN rules USING (table_name)
UNION ALL SELECT 'no_rules', NULL, NULL, NULL, 0 WHERE NOT EXISTS (FROM rules)
UNION ALL SELECT 'no_tables', NULL, NULL, NULL, 0 WHERE NOT EXISTS (FROM listed)
UNION ALL SELECT 'incomplete_rule', NULL, NULL, NULL, count(*) FROM mask_rules
    WHERE table_name IS NULL OR column_name IS NULL OR transformations IS NULL
    HAVING count(*) > 0"""

COVERAGE_GAPS = f"""
WITH {RULES}, {CATALOG}, masked AS (
    SELECT * FROM rules JOIN listed_columns USING (table_name, column_name)
    WHERE transformations IN {MASK_NAMES}
), gaps AS (
    SELECT *, table_name IN (SELECT table_name FROM rules) AS released
    FROM listed_columns ANTI JOIN masked USING (table_name, column_name)
)
SELECT gaps.table_name, column_name,
    string_agg(DISTINCT transformations, ',' ORDER BY transformations) AS masks_elsewhere,
    count(DISTINCT masked.table_name) AS n_masked_tables, released
FROM gaps JOIN masked USING (column_name) GROUP BY ALL"""

BAD_VALUE_COUNTS = f"""
WITH {CELLS_WITH_RULES}, checked AS (
    SELECT DISTINCT rules.* FROM rules JOIN listed USING (table_name)
    JOIN listed_columns USING (table_name, column_name)
    WHERE transformations IN ('recode', 'skew', 'generalize')
)
SELECT table_name, column_name, transformations, n_rows,
    count(row_no) FILTER ({sql.is_bad("raw", "transformations")}) AS n_bad
FROM checked JOIN ({TABLE_SIZES}) USING (table_name) LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, transformations, n_rows"""

MASKING_EFFECTS = f"""
WITH {CELLS_WITH_RULES}
SELECT table_name, column_name, count(*) FILTER (raw <> '') AS n_filled,
    count(*) FILTER (raw <> '' AND masked = raw) AS n_unchanged,
    count(*) FILTER (raw <> '' AND masked IS NULL) AS n_nulled,
    count(DISTINCT raw) AS distinct_before, count(DISTINCT masked) AS distinct_after
FROM chains JOIN listed USING (table_name) JOIN listed_columns USING (table_name, column_name)
LEFT JOIN (SELECT *, {sql.apply_masks("raw", "masks")} AS masked FROM cells)
    USING (table_name, column_name)
GROUP BY table_name, column_name"""

_SUBJECT_IDS = union_all_tables(
    SUBJECT_TABLES,
    "SELECT '<table>' AS table_name, 'usubjid' AS column_name, usubjid FROM <table>",
)

LINK_CHANGES = f"""
WITH {RULES}, {CATALOG}, ids AS (
    SELECT table_name, usubjid AS raw, {sql.apply_masks("usubjid", "masks")} AS masked
    FROM ({_SUBJECT_IDS}) LEFT JOIN chains USING (table_name, column_name)
), register AS (FROM ids WHERE table_name = 'demographics')
SELECT table_name, count(*) AS n_rows,
    count(*) FILTER (raw <> '' AND raw IN (SELECT raw FROM register)) AS n_linked_before,
    count(*) FILTER (masked <> '' AND masked IN (SELECT masked FROM register)) AS n_linked_after
FROM ids SEMI JOIN listed USING (table_name) SEMI JOIN rules USING (table_name)
WHERE table_name <> 'demographics' GROUP BY table_name"""

_EVENT_INTERVALS = union_all_tables(
    EVENT_SOURCES,
    "SELECT '<table>', 'aestdtc', aestdtc::VARCHAR, 'aeendtc', aeendtc::VARCHAR FROM <table>",
)

INTERVAL_CHANGES = f"""
WITH {RULES}, {CATALOG}, spans(table_name, start_column, starts, end_column, ends) AS (
    SELECT 'demographics', 'rfstdtc', rfstdtc, 'rfendtc', rfendtc FROM demographics
    UNION ALL {_EVENT_INTERVALS}
), masked AS (
    SELECT spans.*, {sql.apply_masks("starts", "s.masks")} AS new_start,
        {sql.apply_masks("ends", "e.masks")} AS new_end
    FROM spans
    LEFT JOIN chains AS s ON (s.table_name, s.column_name) = (spans.table_name, start_column)
    LEFT JOIN chains AS e ON (e.table_name, e.column_name) = (spans.table_name, end_column)
), days AS (
    SELECT table_name, {sql.iso_date("ends")} - {sql.iso_date("starts")} AS before,
        {sql.iso_date("new_end")} - {sql.iso_date("new_start")} AS after
    FROM masked
)
SELECT table_name, count(before) AS n_intervals, count(*) FILTER (after = before) AS n_kept,
    count(*) FILTER (after <> before) AS n_changed, count(before) FILTER (after IS NULL) AS n_lost
FROM listed SEMI JOIN rules USING (table_name) LEFT JOIN days USING (table_name)
WHERE table_name IN {("demographics", *EVENT_SOURCES)} GROUP BY table_name"""

ID_MENTIONS = """
WITH texts AS (
    SELECT DISTINCT 'ae_source3' AS table_name, ae_id AS row_id, 1, narrative AS text
    FROM ae_source3
    UNION ALL SELECT DISTINCT 'lab_results', result_id, revision, lbcomm FROM lab_results
), tokens AS (
    SELECT table_name, row_id, upper(unnest(regexp_split_to_array(text, '[^A-Za-z0-9-]'))) AS token
    FROM texts
)
SELECT table_name, row_id, token AS mentioned_id, count(*) AS n_mentions FROM tokens
WHERE token IN (
    SELECT translate(usubjid, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM demographics WHERE usubjid <> ''
) GROUP BY ALL"""

RISK_BY_STUDY = f"""
SELECT studyid, count(*) AS n_rows, count(DISTINCT (country, race, sex, age_band)) AS n_classes,
    min(class_size) AS smallest_class, count(*) FILTER (class_size = 1) AS n_unique,
    count(*) FILTER (class_size < 5) AS n_below_5, avg(1 / class_size) AS mean_risk
FROM ({DEMOGRAPHICS_WITH_CLASS_SIZES}) GROUP BY studyid"""

ARM_DIVERSITY_BY_STUDY = f"""
SELECT studyid, count(*) AS n_rows, count(DISTINCT class) AS n_classes,
    count(DISTINCT class) FILTER (n_in_arm = class_size) AS n_uniform_classes,
    count(*) FILTER (n_in_arm = class_size) AS n_exposed_rows, avg(best / class_size) AS mean_guess
FROM (
    SELECT *, max(n_in_arm) OVER (PARTITION BY class) AS best FROM (
        SELECT *, count(*) OVER (PARTITION BY class, armcd) AS n_in_arm FROM (
            SELECT *, (studyid, country, race, sex, age_band) AS class
            FROM ({DEMOGRAPHICS_WITH_CLASS_SIZES})
        )
    )
) WHERE class_size >= 5 GROUP BY studyid"""
