"""Exceptions raised when a job's input or target is invalid."""


class TillhouseError(Exception):
    """Base class for all Tillhouse errors."""


class UnknownTableError(TillhouseError, ValueError):
    """Raised when a name does not match any declared or stored table."""


class MissingFilesError(TillhouseError, FileNotFoundError):
    """Raised when a delivery has no files for one or more required tables."""


class ConstraintError(TillhouseError):
    """Raised when rows violate a type or key constraint. Nothing is published."""


class FailedBatchError(ConstraintError):
    """Raised when a strict load encounters an item that would otherwise be quarantined."""

    def __init__(self, batch_number: int, reason: str):
        super().__init__(f"batch {batch_number} failed on {reason}")
        self.batch_number = batch_number


class LayerNotEmptyError(TillhouseError):
    """Raised when an initial load targets a layer that already contains rows."""


class ConcurrentCommitError(TillhouseError):
    """Raised when another writer commits to the layer during the current write."""
