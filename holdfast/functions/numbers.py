"""Numeric parsing, safe division and binning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_double

# Stricter than Spark's casts, which accept "NaN", "inf", "1d", hexadecimals and surrounding
# control characters.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN, which Spark sorts above infinity. Nulls propagate."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal, ignoring surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def is_integer(text: Column) -> Column:
    """Return whether ``text`` consists only of an optional sign and ASCII digits."""
    return text.rlike(_INTEGER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Return null if invalid."""
    return F.when(is_integer(text), text.try_cast("bigint"))


NUMBER_PARSERS = {"bigint": parse_integer, "double": parse_number}


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def bin_index(column: str, edges: Sequence[float], *, upper_closed: bool) -> Column:
    """Return the zero-based bin index given ascending inner ``edges``. Nulls propagate.

    A value on an edge goes in the lower bin if ``upper_closed``, otherwise the upper bin. Values
    are compared directly with the edges because dividing by bin width misassigns boundary values.
    """
    op = "<=" if upper_closed else "<"

    def build_binary_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"{column} {op} {sql_double(edges[mid])}"
        return f"if({condition}, {build_binary_search(low, mid)}, {build_binary_search(mid + 1, high)})"

    return F.expr(f"if({column} IS NULL, NULL, {build_binary_search(0, len(edges))})")


def equal_width_edges(low: float, high: float, num_bins: int) -> list[float]:
    """Return ``num_bins + 1`` evenly spaced edges from ``low`` to exactly ``high``."""
    width = (high - low) / num_bins
    return [low + i * width for i in range(num_bins)] + [high]
