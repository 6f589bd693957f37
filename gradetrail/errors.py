"""Exceptions that abort a job before it publishes any output."""


class SchemaError(ValueError):
    """An input is missing a column, or a column's type differs between two inputs."""


class DataCheckError(ValueError):
    """Rows violate a constraint of the published tables."""


class ConcurrentCommitError(RuntimeError):
    """Another run committed to the same store first."""
