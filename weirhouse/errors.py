"""Exceptions that jobs raise to avoid writing misleading results."""

from pyspark.sql import DataFrame


class WeirhouseError(Exception):
    """Base class for all weirhouse exceptions."""


class MissingInputError(WeirhouseError):
    """A required table, file, folder or column is missing."""


class ConstraintViolationError(WeirhouseError):
    """The model violates a key or type constraint and must not be published; ``checks`` holds all check results."""

    def __init__(self, message: str, checks: DataFrame):
        super().__init__(message)
        self.checks = checks


class ConcurrentWriteError(WeirhouseError):
    """Another writer committed first, so none of this transaction's changes are visible."""


class StageFailedError(WeirhouseError):
    """A build failed in ``stage``; subsequent stages did not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
