"""Exceptions for errors that a user can fix, as opposed to bugs."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class HoldfastError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingInputError(HoldfastError, FileNotFoundError):
    """Raised when a required table, file, model or run does not exist."""


class DataError(HoldfastError, ValueError):
    """Raised when an input exists but is invalid or unusable."""


@contextmanager
def reading(what: str) -> Iterator[None]:
    """Re-raise Spark errors in the block, e.g. from a truncated file, as :class:`DataError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        cause = str(getattr(error, "java_exception", error)).partition("\n")[0]
        raise DataError(f"Cannot read {what}: {cause}") from error
