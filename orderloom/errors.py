"""Exceptions that abort a job. All of them leave the published tables unchanged."""


class OrderloomError(Exception):
    """Base class of the errors raised by this library."""


class ConstraintViolation(OrderloomError):
    """Tables about to be published violate a unique, not-null or foreign key constraint."""


class ReconciliationError(OrderloomError):
    """Row counts of the written tables do not match the counts expected from their input."""


class TableExists(OrderloomError):
    """The table to be created already exists."""


class TableNotFound(OrderloomError):
    """The requested table does not exist in the store."""


class ConcurrentChange(OrderloomError):
    """Another job modified the same table concurrently."""
