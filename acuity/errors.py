"""Exceptions that let callers distinguish expected failures from bugs and cluster failures."""


class DataError(ValueError):
    """Raised when input data violates a constraint that the job depends on."""


class ReleaseGateError(RuntimeError):
    """Raised when a candidate model falls below a release gate threshold or fails a deployment check."""
