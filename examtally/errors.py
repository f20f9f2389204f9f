"""Exceptions that abort a job before it modifies a stored table or reads an invalid one."""


class DataError(ValueError):
    """The input data is invalid and cannot be stored."""


class ConstraintError(DataError):
    """A key is null or duplicated, or a required column is null."""


class EmptyDeliveryError(DataError):
    """A delivery is missing the rows required to create or overwrite a year."""


class DamagedReleaseError(DataError):
    """A published year's files do not match its manifest."""
