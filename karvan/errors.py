"""Exceptions raised when a job rejects its input."""


class KarvanError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConfigurationError(KarvanError, ValueError):
    """An argument or setting is invalid."""


class TableNotFoundError(KarvanError, KeyError):
    """An input or stored table doesn't exist."""

    __str__ = KarvanError.__str__


class FileReadError(KarvanError):
    """Part of a file could not be read from the file system."""


class SchemaError(KarvanError):
    """A table is missing a required column."""


class CalendarError(KarvanError):
    """The calendar table is missing a required day or month."""


class LedgerError(KarvanError):
    """A start or finish call is incomplete, or references a batch that is unknown or belongs to another feed."""


class LandingError(KarvanError):
    """A landed extract is missing, incomplete or unverified."""


class ReconciliationError(KarvanError):
    """Rows don't match between two load steps."""


class CountMismatch(ReconciliationError):
    """Row counts differ between two load steps."""


class ContentMismatch(ReconciliationError):
    """Two load steps have the same row count but different values."""


class KeyViolation(KarvanError):
    """A key contains null or duplicate values."""


class BatchRefused(KarvanError):
    """A batch has nothing to publish or is inconsistent with its own metadata."""


class EmptyBatch(BatchRefused):
    """The source has no data for a batch."""


class DamagedSource(BatchRefused):
    """Source files exist for a batch, but none could be read in the expected format."""


class ConvergenceError(KarvanError):
    """An iterative method reached its iteration limit before converging within tolerance."""


class StaleSnapshotError(KarvanError):
    """A snapshot required by a plan wasn't published for the plan's date."""


def format_error(error: Exception) -> str:
    """Format an exception for the ledger and logs."""
    return f"{type(error).__name__}: {error}"
