"""DuckDB SQL reference queries for the data that the transfer jobs read back."""

from trialveil.plans.inputs_sql import RULES, build_masked_select

DATABASE_COPY = "SELECT * FROM dm_source2"

_MASKED_COLUMNS = ["usubjid", "aeterm", "aeshosp", "weight_kg", "reporter"]

EXPORTED_EVENTS = f"WITH {RULES} {build_masked_select('ae_source2', _MASKED_COLUMNS)}"
