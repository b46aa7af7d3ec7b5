"""Distribution distance metrics and p-values."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_double

# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
_PSI_EPSILON = 1e-6
_SERIES_DEVIATIONS = 12


class Bin(NamedTuple):
    """A value range and the proportion of training rows within it."""

    lower_edge: float
    upper_edge: float
    proportion: float


def sql_psi_term(actual: str, expected: str) -> str:
    """Build SQL for one bin's PSI contribution from its actual and expected proportions."""
    p, q = (
        f"greatest({prop}, {sql_double(_PSI_EPSILON)})" for prop in (actual, expected)
    )
    return f"({p} - {q}) * ln({p} / {q})"


def population_stability_index(column: str, bins: Sequence[Bin]) -> Column:
    """Aggregate a column into its population stability index (PSI), or null if it has no values.

    Both bin edges are inclusive, so a value on a shared edge is counted twice. Values outside all
    bins count only toward the denominator.
    """
    terms = ["0D"]
    for lower, upper, expected in bins:
        bin_count = f"count_if({column} >= {sql_double(lower)} AND {column} <= {sql_double(upper)})"
        actual = f"try_divide({bin_count}, count({column}))"
        terms.append(sql_psi_term(actual, sql_double(expected)))
    return F.expr(f"if(count({column}) > 0, {' + '.join(terms)}, NULL)")


def sql_array_psi(values: str, bins: Sequence[Bin]) -> str:
    """Build SQL for the PSI of a non-empty array of values."""
    if not bins:
        return "0D"
    bins_sql = ", ".join(
        f"array({', '.join(map(sql_double, entry))})" for entry in bins
    )
    bin_count = f"size(filter({values}, value -> value >= bin[0] AND value <= bin[1]))"
    proportions = f"transform(array({bins_sql}), bin -> array({bin_count} / size({values}), bin[2]))"
    return f"aggregate({proportions}, 0D, (psi, it) -> psi + {sql_psi_term('it[0]', 'it[1]')})"


def kolmogorov_p_value(z: Column) -> Column:
    """Return the asymptotic p-value of the scaled Kolmogorov-Smirnov statistic ``z``."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(100)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(-1.0, k - 1) * F.exp(-2 * k * k * z * z),
    )
    # The series converges slowly near zero, where the p-value is 1 to double precision.
    return F.when(z < 0.1, 1.0).otherwise(F.least(2 * series, F.lit(1.0)))


def chi_square_p_value(statistic: str, degrees_freedom: str) -> Column:
    """Return the chi-square p-value. Uses a pandas UDF because Spark SQL has no gamma function."""

    @F.pandas_udf("double")
    def p_value_udf(statistics: pd.Series, degrees: pd.Series) -> pd.Series:
        return pd.Series(map(_chi_square_p_value, statistics, degrees), dtype="float64")

    return p_value_udf(statistic, degrees_freedom)


def _chi_square_p_value(statistic: float, degrees: int) -> float:
    """Compute the chi-square upper-tail probability for integer degrees of freedom.

    Uses the finite series from Abramowitz and Stegun 26.4.4 and 26.4.5. Terms peak where the
    exponent is half the statistic; those far from the peak are negligible and are skipped.
    """
    if degrees < 1 or statistic <= 0:
        return 1.0
    half = statistic / 2
    radius = _SERIES_DEVIATIONS * (math.sqrt(half) + 3)
    start = max(int(half - radius), 0)
    end = min(int(half + radius), degrees // 2)
    powers = (k + degrees % 2 / 2 for k in range(start, end))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(
        1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if degrees % 2 else 0.0)
    )
