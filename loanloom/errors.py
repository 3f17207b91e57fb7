"""Exceptions for invalid input, missing configuration and failed checks."""


class InputError(ValueError):
    """Raised when an input table, file or path is invalid."""


class SetupError(RuntimeError):
    """Raised when the Spark session is missing a setting that a job requires."""


class CheckError(RuntimeError):
    """Raised when a delivery or batch fails a validation check."""
