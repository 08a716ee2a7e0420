"""Errors that abort a job. Discrepancies between systems are reported as output rows, never raised."""


class TieoutError(Exception):
    """Base class for non-retryable job errors."""


class SchemaError(TieoutError):
    """A source table is missing or does not match its declared schema."""


class DataTestError(TieoutError):
    """A job's data quality checks failed, so its output was not published."""


class ConcurrentRunError(TieoutError):
    """Another run is writing to the same output."""
