"""DuckDB SQL reference queries for the unification jobs."""

from trialveil.functions import sql
from trialveil.plans.inputs_sql import union_all_tables
from trialveil.sources.tables import EVENT_SOURCES

_TYPED_DEMOGRAPHICS = """SELECT '<table>' AS source_table, usubjid, sex, CAST(age AS FLOAT) AS age,
    ageu, CAST(dthdt AS DATE) AS dthdt, dthfl, arm, armcd, TRY_CAST(siteid AS INTEGER) AS siteid,
    {'age': s.age::VARCHAR, 'dthdt': s.dthdt::VARCHAR, 'siteid': s.siteid::VARCHAR} AS raw
FROM <table> AS s"""

DEMOGRAPHICS_WITH_RAW_VALUES = f"""
{union_all_tables(["dm_source1", "dm_source2"], _TYPED_DEMOGRAPHICS)}
UNION ALL SELECT 'dm_source3', usubjid, sex, {sql.plain_decimal("age", "FLOAT")}, ageu,
    {sql.iso_date("dthdt")}, dthfl, arm, armcd, {sql.whole_number("siteid")},
    {{'age': age, 'dthdt': dthdt, 'siteid': siteid}}
FROM dm_source3"""

UNIFIED_DEMOGRAPHICS = (
    f"SELECT * EXCLUDE (source_table, raw) FROM ({DEMOGRAPHICS_WITH_RAW_VALUES})"
)

DEMOGRAPHICS_VALIDATION_RESULTS = f"""
SELECT source_table, nullif(concat_ws(',',
        CASE WHEN age IS NULL AND trim(raw.age, ' ') <> '' THEN 'age' END,
        CASE WHEN dthdt IS NULL AND trim(raw.dthdt, ' ') <> '' THEN 'dthdt' END,
        CASE WHEN siteid IS NULL AND trim(raw.siteid, ' ') <> '' THEN 'siteid' END,
        CASE WHEN coalesce(trim(usubjid, ' '), '') = '' THEN 'usubjid' END), '') AS bad_columns,
    count(*) AS n_rows
FROM ({DEMOGRAPHICS_WITH_RAW_VALUES}) GROUP BY ALL"""

STANDARDIZED_DEMOGRAPHICS = f"""
WITH unified AS (
    SELECT *, nullif(trim(arm, ' '), '') AS spelling,
        count(*) OVER (PARTITION BY trim(arm, ' ')) AS n_spelled_so,
        age::DOUBLE / CASE coalesce(upper(trim(ageu, ' ')), '') WHEN '' THEN 1 WHEN 'YEARS' THEN 1
            WHEN 'MONTHS' THEN 12 WHEN 'WEEKS' THEN 365.25 / 7 WHEN 'DAYS' THEN 365.25 END AS years
    FROM ({UNIFIED_DEMOGRAPHICS})
)
SELECT usubjid,
    CASE WHEN sex ~ '(?i) *(m|male|f|female) *' THEN upper(trim(sex)[1]) END AS sex,
    CASE WHEN years BETWEEN 0 AND 120 THEN years::FLOAT END AS age,
    CASE WHEN years BETWEEN 0 AND 120 THEN 'YEARS' END AS ageu, dthdt,
    CASE WHEN dthfl ~ '(?i) *(y|yes|n|no) *' THEN upper(trim(dthfl)[1]) END AS dthfl,
    first(spelling) OVER (PARTITION BY upper(spelling) ORDER BY n_spelled_so DESC, spelling) AS arm,
    nullif(upper(trim(armcd, ' ')), '') AS armcd, siteid
FROM unified"""

RESOLVED_TYPES = f"""
SELECT column_name, string_agg(DISTINCT data_type, ',' ORDER BY data_type) AS data_types,
    count(DISTINCT table_name) AS n_tables,
    CASE WHEN bool_or(data_type = 'timestamp') THEN 'timestamp'
        WHEN bool_or(data_type = 'date') THEN 'date'
        WHEN bool_or(data_type IN ('varchar', 'text')) THEN 'string'
        WHEN bool_or(data_type = 'integer') THEN 'int'
        WHEN bool_or(data_type IN ('double precision', 'numeric')) THEN 'double'
        ELSE 'string' END AS unified_type
FROM catalog_columns WHERE table_name IN {EVENT_SOURCES} GROUP BY column_name"""

_EVENT_COLUMNS = """ae_id, studyid, usubjid, siteid, sex, age, aeseq, aeterm, aedecod, aebodsys,
    aesev, aetoxgr, aeser, aeshosp, aeout, aestdtc, aeendtc, aedtc, dose_mg, weight_kg, reporter,
    narrative, updated_at"""

EVENTS_BY_SOURCE = f"""
SELECT source_table, {_EVENT_COLUMNS} FROM (
    SELECT 'ae_source1' AS source_table, * REPLACE (ae_id::VARCHAR AS ae_id,
        siteid::VARCHAR AS siteid, aetoxgr::VARCHAR AS aetoxgr, aestdtc::TIMESTAMP AS aestdtc)
    FROM ae_source1
    UNION ALL BY NAME
    SELECT 'ae_source2' AS source_table, * REPLACE (ae_id::VARCHAR AS ae_id,
        aeshosp::VARCHAR AS aeshosp, trunc(dose_mg)::INTEGER AS dose_mg)
    FROM ae_source2
    UNION ALL BY NAME
    SELECT 'ae_source3' AS source_table, * REPLACE (ae_id::VARCHAR AS ae_id,
        {sql.iso_timestamp("aestdtc")} AS aestdtc, {sql.iso_date("aeendtc")} AS aeendtc,
        weight_kg::DOUBLE AS weight_kg)
    FROM ae_source3
)"""

UNIFIED_EVENTS = f"SELECT * EXCLUDE (source_table) FROM ({EVENTS_BY_SOURCE})"

_SOURCES_UNIONED_BY_NAME = " UNION ALL BY NAME ".join(
    f"""SELECT '{table}' AS source_table,
        * REPLACE (aestdtc::VARCHAR AS aestdtc, aeendtc::VARCHAR AS aeendtc) FROM {table}"""
    for table in EVENT_SOURCES
)

WIDENED_EVENTS = f"""
SELECT * REPLACE (dose_mg::DOUBLE AS dose_mg)
FROM (SELECT source_table, {_EVENT_COLUMNS} FROM ({_SOURCES_UNIONED_BY_NAME}))"""

_NON_NULL_COUNTS_BEFORE = """SELECT '<table>' AS source_table, * FROM (SELECT count(COLUMNS(*)) FROM <table>)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(*)))"""

_NON_NULL_COUNTS_AFTER = """SELECT '<table>' AS source_table, * FROM (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (source_table)))
    FROM unified WHERE source_table = '<table>'
) UNPIVOT (n_kept FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))"""

EVENT_RECONCILIATION = f"""
WITH unified AS ({EVENTS_BY_SOURCE})
SELECT source_table, column_name, before.n_filled IS NOT NULL AS in_source, n_rows,
    coalesce(before.n_filled, 0) AS n_filled, coalesce(before.n_filled, 0) - n_kept AS n_lost,
    CASE WHEN (source_table, column_name) = ('ae_source2', 'dose_mg')
        THEN (SELECT count(*) FROM ae_source2 WHERE dose_mg <> trunc(dose_mg)) ELSE 0 END AS n_cut
FROM ({union_all_tables(EVENT_SOURCES, _NON_NULL_COUNTS_AFTER)})
LEFT JOIN ({union_all_tables(EVENT_SOURCES, _NON_NULL_COUNTS_BEFORE)}) AS before USING (source_table, column_name)"""
