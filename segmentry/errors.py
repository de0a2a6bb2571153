"""Exceptions that jobs report with a readable message instead of a Spark stack trace."""


class SegmentryError(Exception):
    """Base class for all errors that this library raises explicitly."""


class MissingInputError(SegmentryError, FileNotFoundError):
    """A required table, model or upstream output does not exist."""


class SchemaError(SegmentryError, ValueError):
    """An input lacks required columns."""


class InvalidDataError(SegmentryError, ValueError):
    """The requested result cannot be computed from the input data."""


class InvalidOptionError(SegmentryError, ValueError):
    """A job received an invalid parameter value."""


class TooLargeError(SegmentryError, ValueError):
    """Data that must stay small, such as the set of cluster ids, exceeds its size limit."""


class UnsafeOutputError(SegmentryError, ValueError):
    """A job has no safe output location."""
