"""Exceptions raised by jobs."""


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""
