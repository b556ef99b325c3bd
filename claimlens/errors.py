"""Exceptions that callers can handle."""


class ClaimLensError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SettingsError(ClaimLensError):
    """A job or session setting is unknown, missing or out of range."""


class SchemaError(ClaimLensError):
    """An input or one of its declared columns is missing, or a column has the wrong type."""


class RejectedInputError(ClaimLensError):
    """Strict mode encountered input that would otherwise have been quarantined."""


class NotEnoughRowsError(ClaimLensError):
    """The input has too few rows for the requested sample or model fit."""


class ModelNotFoundError(ClaimLensError):
    """The model version is not in the registry or has no stored trees."""


class OutputError(ClaimLensError):
    """A job output is missing from its expected location."""
