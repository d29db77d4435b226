"""Exceptions for invalid job input and failed stages."""


class SchemaMismatch(ValueError):
    """A required column is missing from a table or has the wrong type."""


class InsufficientData(ValueError):
    """The input is valid but insufficient for training, e.g. the labels contain only one class."""


class StageFailed(RuntimeError):
    """A stage of the end-to-end run failed; the original exception is chained as the cause."""
