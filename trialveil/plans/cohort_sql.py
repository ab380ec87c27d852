"""DuckDB SQL equivalents of the cohort jobs."""

from trialveil.functions import sql
from trialveil.plans.inputs_sql import SUBJECTS

SHIFTED_BIRTH_DATES = "SELECT * REPLACE (brthdt + 5 AS brthdt) FROM demographics"

ELDERLY_COHORT = f"{SHIFTED_BIRTH_DATES} WHERE age > 70 AND race = 'Asian'"

PARTICIPATION_DAYS = f"""
SELECT dm_id, usubjid, rfstdtc, rfendtc,
    CAST({sql.iso_date("rfendtc")} - {sql.iso_date("rfstdtc")} AS INTEGER) AS date_diff
FROM demographics"""

COHORT_METRICS = f"""
WITH cohort AS ({ELDERLY_COHORT}), participation AS ({PARTICIPATION_DAYS})
SELECT 'avg_age' AS metric, race, avg(age) AS amount FROM demographics GROUP BY race
UNION ALL SELECT 'cohort_rows', NULL, count(*) FROM cohort
UNION ALL SELECT 'total_age', NULL, sum(age) FROM cohort
UNION ALL SELECT 'date_diff_rows', NULL, count(date_diff) FROM participation
UNION ALL SELECT 'date_diff_sum', NULL, sum(date_diff) FROM participation"""

BASELINE_BY_ARM = f"""
WITH {SUBJECTS}
SELECT CASE grouping(armcd) WHEN 1 THEN 'study' ELSE 'arm' END AS scope, studyid, armcd,
    count(*) AS n_subjects,
    count(*) FILTER (sex = 'F') AS n_female,
    count(*) FILTER (sex = 'M') AS n_male,
    count(*) FILTER (dthfl = 'Y') AS n_deaths,
    avg(age) AS avg_age, median(CAST(age AS DOUBLE)) AS median_age, stddev_samp(age) AS sd_age
FROM subjects GROUP BY GROUPING SETS ((studyid, armcd), (studyid))"""
