"""Exceptions that jobs raise for user-correctable errors."""


class SourceError(ValueError):
    """An input is missing or contains no loadable data."""


class InvalidSearchError(ValueError):
    """A search term is not a valid regular expression."""


class ConcurrentWriteError(RuntimeError):
    """Another run published to the same target first."""


class StaleResultsError(ValueError):
    """A job would update songs and leave derived results at the same target stale."""
