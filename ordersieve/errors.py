"""Exceptions that callers can handle separately from Spark errors."""


class VerificationError(RuntimeError):
    """Raised when data read back from storage does not match what was written."""
