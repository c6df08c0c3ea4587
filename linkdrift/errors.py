"""Exceptions raised by jobs and the read service."""


class LinkdriftError(Exception):
    """Base class for all linkdrift exceptions."""


class DumpError(LinkdriftError):
    """A dump is missing, unreadable or empty, or has too many rejected rows to load."""


class IntegrityError(LinkdriftError):
    """Publishing would violate a key constraint, or a load violates its policy."""


class StaleSnapshotError(LinkdriftError):
    """A snapshot is older than production, so merging it would overwrite pages with stale data."""


class ConcurrentCommitError(LinkdriftError):
    """Another job committed first, so this job's changes are based on a stale version."""


class NotPublishedError(LinkdriftError, LookupError):
    """The requested version or table has never been committed."""


class QueryRejectedError(LinkdriftError):
    """The SQL is not a single read-only query over the published tables."""


class QueryExecutionError(LinkdriftError):
    """A query passed validation but could not be executed."""


class CategoryNotFoundError(LinkdriftError, LookupError):
    """A category is not in the published rankings."""
