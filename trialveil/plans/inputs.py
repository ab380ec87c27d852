"""Loaders for the masking rules and table list, which jobs reload on every run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from trialveil.errors import ConfigurationError
from trialveil.operators.rules import TableRules, clean_rules, collect_rules
from trialveil.session import map_concurrently
from trialveil.sources import TableStore
from trialveil.sources.catalog import list_catalog_tables
from trialveil.sources.tables import MASK_RULES

log = logging.getLogger(__name__)


def read_rules(source: TableStore) -> DataFrame:
    """Read and clean the source's masking rules."""
    return clean_rules(source.read(MASK_RULES))


def load_rules(source: TableStore) -> dict[str, TableRules]:
    """Return the source's masking rules, keyed by table name."""
    return collect_rules(read_rules(source))


def load_table_rules(
    source: TableStore, table: str, required: bool = False
) -> TableRules:
    """Load one table's rules. If ``required``, raise when it has none, as it would stay unmasked."""
    rules = load_rules(source).get(table, {})
    check_has_rules(table, rules, required)
    return rules


def check_has_rules(table: str, rules: TableRules, required: bool) -> None:
    """Log a warning if a table has no rules, or raise instead if ``required``."""
    if not rules:
        if required:
            raise ConfigurationError(
                f"table {table!r} has no rules and would leave in clear"
            )
        log.warning("table %s has no rules, so nothing in it is masked", table)


def load_listed_table_rules(
    source: TableStore, schema: str, required: bool = False
) -> dict[str, TableRules]:
    """Map each catalog table in ``schema``, in order, to its rules, which may be empty.

    If ``required``, raises ``ConfigurationError`` when the rule table or the table list is empty.
    """
    loaders = [lambda: load_rules(source), lambda: list_catalog_tables(source, schema)]
    rules, tables = map_concurrently(source.spark, lambda loader: loader(), loaders)
    if required and not rules:
        raise ConfigurationError("there are no masking rules")
    if required and not tables:
        raise ConfigurationError(f"the catalog lists no tables in schema {schema!r}")
    return {table: rules.get(table, {}) for table in tables}
