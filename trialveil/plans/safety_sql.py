"""DuckDB SQL reference queries for the safety jobs."""

from trialveil.functions import sql
from trialveil.plans.inputs_sql import SUBJECTS, union_all_tables
from trialveil.sources.tables import EVENT_SOURCES

_REPORTS = union_all_tables(
    EVENT_SOURCES,
    f"""SELECT usubjid, aeseq::INTEGER AS aeseq, '<table>' AS source_table, ae_id, aedecod, aesev,
        aeser, updated_at, {sql.iso_date("aestdtc::VARCHAR")} AS onset FROM <table>""",
)

LATEST_REPORTS = f"""
SELECT * EXCLUDE (onset), count(*) OVER event AS n_reports
FROM (SELECT DISTINCT * FROM ({_REPORTS})) WHERE usubjid <> '' AND aeseq IS NOT NULL
WINDOW event AS (PARTITION BY usubjid, aeseq)
QUALIFY row_number() OVER (event ORDER BY updated_at DESC NULLS LAST, source_table, ae_id DESC) = 1
"""

INCIDENCE_BY_ARM = f"""
WITH {SUBJECTS}
SELECT studyid, armcd, aedecod, count(DISTINCT usubjid) AS n_affected, n_subjects,
    n_affected / n_subjects AS incidence
FROM (SELECT *, count(*) OVER (PARTITION BY studyid, armcd) AS n_subjects FROM subjects)
JOIN ({_REPORTS}) USING (usubjid)
WHERE onset >= first_day GROUP BY studyid, armcd, aedecod, n_subjects"""

RATE_BY_ARM = f"""
WITH {SUBJECTS}, per_subject AS (
    SELECT s.usubjid, studyid, armcd, last_day - first_day + 1 AS days,
        count(DISTINCT aeseq) AS events
    FROM subjects AS s LEFT JOIN ({_REPORTS}) AS r
        ON s.usubjid = r.usubjid AND onset BETWEEN first_day AND last_day
    WHERE last_day >= first_day GROUP BY ALL
)
SELECT studyid, armcd, count(*) AS n_subjects, sum(days)::BIGINT AS subject_days,
    sum(events)::BIGINT AS n_events, n_events * 36525 / subject_days AS events_per_100_years
FROM per_subject GROUP BY studyid, armcd"""

CURRENT_LAB_RESULTS = """
SELECT * FROM (
    SELECT * FROM lab_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY revision DESC) = 1
) WHERE lbstat IS DISTINCT FROM 'CANCELLED'"""

LAB_MEANS = f"""
WITH {SUBJECTS}
SELECT armcd, {sql.band("subjects.age")} AS age_band, lbtestcd, count(*) AS n_results,
    count(DISTINCT usubjid) AS n_subjects, avg({sql.plain_decimal("lborres")}) AS mean_result
FROM ({CURRENT_LAB_RESULTS}) JOIN subjects USING (usubjid) GROUP BY ALL"""
