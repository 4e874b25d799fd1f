"""Exceptions for user-correctable errors, as opposed to Spark failures."""


class PanelgradeError(Exception):
    """Base class for all errors explicitly raised by this package."""


class InputError(PanelgradeError):
    """The input data is invalid or unusable."""


class ModelError(PanelgradeError):
    """A model is missing, incomplete or of a type or size that cannot be served."""


class StorageError(PanelgradeError):
    """A required directory is not configured or does not have the expected contents."""
