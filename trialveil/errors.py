"""Exceptions raised by jobs."""

from pyspark.sql import DataFrame


class TrialveilError(Exception):
    """Base class for all errors raised by this library."""


class ConfigurationError(TrialveilError):
    """Invalid rules, catalog entries or settings prevent the job from starting."""


class SchemaError(TrialveilError):
    """A table is missing a required column."""


class ReadError(TrialveilError):
    """A table could not be read."""


class WriteError(TrialveilError):
    """A table could not be written. Its existing data is preserved."""


class TargetIsSourceError(TrialveilError):
    """A write was rejected because it would overwrite its own input."""


class DataQualityError(TrialveilError):
    """Strict masking found a missing column or an invalid value. ``result`` is the job's result."""

    def __init__(self, message: str, result: DataFrame):
        super().__init__(message)
        self.result = result
