"""Exceptions that callers may want to handle separately."""


class SourceUnavailable(RuntimeError):
    """A required table, file, database or saved model is unavailable."""


class MissingColumns(ValueError):
    """An input is missing required columns."""


class TooFewExamples(ValueError):
    """A class of the attrition label has too few training examples."""


class ConcurrentWrite(RuntimeError):
    """Another run modified a table while this run was writing to it."""
