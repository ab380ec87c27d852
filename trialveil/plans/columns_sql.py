"""DuckDB SQL equivalents of the single-mask jobs."""

from trialveil.functions import sql

HASHED_IDENTIFIERS = f"""
SELECT dm_id, {sql.encrypt("usubjid")} AS usubjid, {sql.encrypt("subjname")} AS subjname,
    {sql.encrypt("CAST(siteid AS VARCHAR)")} AS siteid
FROM demographics"""

SHIFTED_SAMPLING_DATES = f"""
SELECT result_id, revision, {sql.skew("lbdtc")} AS lbdtc FROM lab_results"""

BANDED_AGES = (
    f"SELECT result_id, revision, {sql.generalize('age')} AS age FROM lab_results"
)

SEX_LABELS = f"SELECT dm_id, {sql.recode('sex')} AS sex FROM demographics"

REDACTED_REPORTS = """
SELECT ae_id, left(CAST(COLUMNS(['aeterm', 'narrative']) AS VARCHAR), 0),
    left(CAST(weight_kg AS VARCHAR), 0) AS weight_kg
FROM ae_source3"""
