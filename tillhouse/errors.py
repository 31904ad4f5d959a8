"""Exceptions raised by this library."""

from __future__ import annotations

from typing import ClassVar


class TillhouseError(Exception):
    """Base class for all exceptions raised by this library."""


class DataValidationError(TillhouseError):
    """The input rows failed validation. No table was modified.

    Attributes:
        outcome: The status recorded in the audit table for a load that fails with this error.
    """

    outcome: ClassVar[str]


class SchemaMismatchError(DataValidationError):
    """The input has a different number of columns than the target table."""

    outcome = "layout"


class TypeConversionError(DataValidationError):
    """A value cannot be converted to the type of its column."""

    outcome = "value"


class RejectedSnapshotError(DataValidationError):
    """A snapshot violates the target's load rules, for example because it contains null ids."""

    outcome = "refused"


class EmptySnapshotError(RejectedSnapshotError):
    """A snapshot is empty, and the target's rules do not allow expiring every existing row."""

    outcome = "empty"


class LateSnapshotError(DataValidationError):
    """A snapshot is older than one that the target has already loaded."""

    outcome = "late"


class FailedLoadsError(TillhouseError):
    """A job ran to completion, but some loads failed. See the audit table for the reasons."""


class MissingSnapshotError(TillhouseError):
    """A job needs a previously processed snapshot that the source no longer retains."""


class CheckpointMismatchError(TillhouseError):
    """A stream's checkpoint does not match the one used to build its tables."""


class ConcurrentWriteError(TillhouseError):
    """Another writer modified a table after this writer opened it."""


class MissingTableError(TillhouseError):
    """A table was opened for reading before any job had created it."""
