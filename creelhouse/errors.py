"""Custom exceptions raised by the library."""


class MissingInputError(FileNotFoundError):
    """A required input file, table or stage does not exist."""


class DataValidationError(ValueError):
    """The data failed a validation rule, so nothing was published."""
