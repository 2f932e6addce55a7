"""Errors raised by the jobs."""


class TillsightError(Exception):
    """Base class of the package's errors."""


class MissingColumnsError(TillsightError, ValueError):
    """An input lacks a required column."""


class EmptyInputError(TillsightError, ValueError):
    """An input that must have rows has none."""


class InvalidInputError(TillsightError, ValueError):
    """An input holds values a job cannot accept (for example negative costs)."""


class ModelNotFoundError(TillsightError, FileNotFoundError):
    """A saved model is absent."""
