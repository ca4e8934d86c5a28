"""Data and storage errors that require manual intervention before a rerun can succeed."""


class VelotallyError(Exception):
    """Base class for this library's input and output errors."""


class EmptyListingError(VelotallyError):
    """Raised when the saved listing contains no files for a requested programme."""


class DataTestError(VelotallyError):
    """Raised when a table fails a data test. The table is not published."""


class OutputConflictError(VelotallyError):
    """Raised when overwriting a table would delete files that were not written by a job."""
