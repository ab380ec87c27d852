"""Common table expressions shared by several ``*_sql`` modules."""

from collections.abc import Iterable

from trialveil.functions import sql
from trialveil.sources.tables import SUBJECT_TABLES

MASK_NAMES = "('encrypt', 'skew', 'generalize', 'recode', 'redact')"


def union_all_tables(tables: Iterable[str], select_template: str) -> str:
    """Build a ``UNION ALL`` of one ``SELECT`` per table, replacing ``<table>`` with the table name."""
    return "\nUNION ALL ".join(
        select_template.replace("<table>", table) for table in tables
    )


RULES = f"""rules AS (
    SELECT replace(table_name, 'sdtm.', '') AS table_name, lower(column_name) AS column_name,
        transformations
    FROM mask_rules WHERE COLUMNS(*) IS NOT NULL
), chains AS (
    SELECT table_name, column_name, list(transformations ORDER BY transformations) AS masks
    FROM rules WHERE transformations IN {MASK_NAMES} GROUP BY ALL
)"""

CATALOG = """listed AS (
    SELECT table_name FROM catalog_tables WHERE table_schema = 'newdata'
), listed_columns AS (
    SELECT table_name, column_name FROM catalog_columns WHERE table_schema = 'newdata'
)"""

TABLE_CELLS = """SELECT '<table>' AS table_name, * FROM (
    SELECT row_number() OVER () AS row_no, CAST(COLUMNS(*) AS VARCHAR) FROM <table>
) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))"""

# Masked columns unpivoted to one row per raw value, cast to text and joined to the mask chain.
CELLS_WITH_RULES = f"""{RULES}, {CATALOG}, cells AS (
    SELECT * FROM ({union_all_tables(SUBJECT_TABLES, TABLE_CELLS)})
    JOIN listed USING (table_name) JOIN chains USING (table_name, column_name)
)"""

SUBJECTS = f"""subjects AS (
    SELECT *, {sql.iso_date("rfstdtc")} AS first_day, {sql.iso_date("rfendtc")} AS last_day
    FROM demographics WHERE usubjid <> ''
    QUALIFY dm_id = max(dm_id) OVER (PARTITION BY usubjid)
)"""


def build_masked_select(
    table: str,
    text_columns: Iterable[str],
    date_columns: Iterable[str] = (),
    relation: str = "",
) -> str:
    """Build a ``SELECT`` from ``relation`` or ``table``, masking the given columns by the table's rules."""
    column_types = dict.fromkeys(text_columns, "VARCHAR") | dict.fromkeys(
        date_columns, "DATE"
    )
    replacements = []
    for column, dtype in column_types.items():
        masked_expr = sql.apply_masks(
            f"CAST({column} AS VARCHAR)", f"masks_of['{column}']"
        )
        replacements.append(f"CAST({masked_expr} AS {dtype}) AS {column}")
    return f"""SELECT * EXCLUDE (masks_of) REPLACE ({", ".join(replacements)}) FROM (
        SELECT *, (
            SELECT map(list(column_name), list(masks)) FROM chains WHERE table_name = '{table}'
        ) AS masks_of FROM {relation or table}
    )"""


MASKED_LAB_COLUMNS = ["usubjid", "siteid", "sex", "age", "lbdtc", "lbcomm"]
