"""DuckDB SQL equivalents of the schema-wide masking jobs."""

from trialveil.functions import sql
from trialveil.plans.inputs_sql import CELLS_WITH_RULES, union_all_tables
from trialveil.sources.tables import SUBJECT_TABLES

MASKED_VALUE_COUNTS = f"""
WITH {CELLS_WITH_RULES}
SELECT table_name, column_name, masked_value, count(*) AS n_rows
FROM (SELECT *, {sql.apply_masks("raw", "masks")} AS masked_value FROM cells) GROUP BY ALL"""

TABLE_SIZES = union_all_tables(
    SUBJECT_TABLES, "SELECT '<table>' AS table_name, count(*) AS n_rows FROM <table>"
)

_CHECKED_TABLES = f"""{CELLS_WITH_RULES}, steps AS (
    SELECT table_name, row_no, masks[step] AS mask, {sql.apply_masks("raw", "masks[:step - 1]")} AS input
    FROM (SELECT *, unnest(generate_series(1, len(masks))) AS step FROM cells)
), bad AS (
    SELECT table_name, count(DISTINCT row_no) AS n_bad
    FROM steps WHERE {sql.is_bad("input", "mask")} GROUP BY ALL
), checked AS (
    SELECT table_name, n_rows, coalesce(n_bad, 0) AS n_bad,
        table_name IN (SELECT table_name FROM rules) AS ruled,
        bad.n_bad IS NOT NULL OR table_name IN (
            SELECT table_name FROM rules ANTI JOIN listed_columns USING (table_name, column_name)
        ) AS defective
    FROM listed JOIN ({TABLE_SIZES}) USING (table_name) LEFT JOIN bad USING (table_name)
)"""

_OUTCOMES = """
SELECT table_name, status, CASE status WHEN 'written' THEN n_rows ELSE 0 END AS rows_written,
    CASE status WHEN 'failed' THEN n_bad END AS bad_rows
FROM judged"""

STRICT_OUTCOMES = f"""
WITH {_CHECKED_TABLES}, judged AS (
    SELECT *, min(table_name) FILTER (defective) OVER () AS stop,
        CASE WHEN NOT ruled THEN 'skipped' WHEN table_name = stop THEN 'failed'
            WHEN table_name > stop THEN 'not_reached' ELSE 'written' END AS status
    FROM checked
) {_OUTCOMES}"""

ALL_OR_NOTHING_OUTCOMES = f"""
WITH {_CHECKED_TABLES}, judged AS (
    SELECT *, CASE WHEN NOT ruled THEN 'skipped' WHEN defective THEN 'failed'
        WHEN bool_or(defective) OVER () THEN 'withheld' ELSE 'written' END AS status
    FROM checked
) {_OUTCOMES}"""
