"""Exceptions that abort a job before it publishes any output."""


class ConstraintError(ValueError):
    """The data violates a key or referential integrity constraint enforced by the job."""


class ConcurrentUpdateError(RuntimeError):
    """Another job published to the same location while this one was writing."""
