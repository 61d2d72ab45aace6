"""Exceptions for job failures that the user can fix."""


class MarksDueError(Exception):
    """Base class for all errors that the library raises intentionally."""


class SchemaError(MarksDueError):
    """A table is missing a column, or two column names would collide."""


class NoInputError(MarksDueError):
    """A requested snapshot, roster month or set of files does not exist."""


class CheckFailedError(MarksDueError):
    """A data quality check that is required for publishing a report failed."""


class ReportExistsError(MarksDueError):
    """A completed report already exists and must not be overwritten."""


class ConfigurationError(MarksDueError):
    """The session configuration or a parameter table is invalid."""
