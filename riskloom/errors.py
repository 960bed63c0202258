"""Exceptions for invalid job inputs or configuration, as opposed to bugs in the code."""


class InputError(ValueError):
    """A job's inputs or settings are invalid."""


class MissingInputError(InputError):
    """A file, folder or table does not exist."""


class MissingColumnError(InputError):
    """A table is missing a required column."""
