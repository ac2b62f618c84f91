"""Errors that callers are expected to handle."""


class DataQualityError(ValueError):
    """An input file or value failed validation in strict mode."""


class MissingColumnError(DataQualityError):
    """A table is missing a column that a stage requires."""


class ReconciliationError(RuntimeError):
    """Published files do not match the totals recorded by the run."""


class ConcurrentWriteError(RuntimeError):
    """Another writer published to the same store first. The job is safe to retry."""


class ConvergenceWarning(RuntimeWarning):
    """An iterative fit reached its iteration limit, so the result may not meet the expected tolerance."""
