"""Exact quantiles for groups of any size.

Spark's built-in exact percentile holds every distinct value of a group in one task's memory.
This module instead counts the values, computes cumulative counts in parallel, and looks up each
quantile where the cumulative count reaches its rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_double
from holdfast.operators.ordering import compute_running_counts

MEDIAN = {"median_value": 0.5}
QUARTILES = {"q1_value": 0.25, **MEDIAN, "q3_value": 0.75}


def compute_cumulative_value_counts(
    rows: DataFrame, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return each distinct ``value`` per group with its count (``copies``) and ``extra_aggs``.

    Null values are excluded from ``copies``, but retain their group and count in ``extra_aggs``.
    """
    keyed_df = rows.withColumn("point", F.expr("coalesce(value, 0D)"))
    counts_df = compute_running_counts(
        keyed_df, by, "point", copies=F.count("value"), **extra_aggs
    )
    return counts_df.withColumn("value", F.expr("if(copies > 0, point, NULL)"))


def sql_value_at(position: str) -> str:
    """Build a SQL aggregate that returns the value at a 1-based sorted position.

    Applies to the output of :func:`compute_cumulative_value_counts`. ``position`` is a SQL
    expression and may reference ``copies_total``, the number of values in the group.
    """
    return f"min(value) FILTER (WHERE copies_through >= {position})"


def _build_quantile_columns(levels: Mapping[str, float]) -> list[Column]:
    columns = []
    for name, level in levels.items():
        offset = f"{sql_double(level)} * (copies_total - 1)"
        lower = sql_value_at(f"floor({offset}) + 1")
        upper = sql_value_at(f"ceil({offset}) + 1")
        interpolated = (
            f"{lower} + ({upper} - {lower}) * max({offset} - floor({offset}))"
        )
        columns.append(F.expr(f"{interpolated} AS {name}"))
    return columns


def compute_exact_quantiles(
    rows: DataFrame, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of ``value`` per group using linear interpolation."""
    return (
        compute_cumulative_value_counts(rows, by)
        .groupBy(*by)
        .agg(*_build_quantile_columns(levels))
    )


def summarize_values(
    rows: DataFrame, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles, count, mean, standard deviations, min and max in one pass over the rows.

    ``std_value`` is the sample standard deviation and is null for fewer than two values.
    """
    sum_squares = "sum(copies * pow(value - try_divide(mass_total, copies_total), 2))"
    sum_squares = f"if(min(value) = max(value), 0D, {sum_squares})"
    return (
        compute_cumulative_value_counts(rows, by, mass=F.sum("value"))
        .groupBy(*by)
        .agg(
            F.expr("sum(copies) AS value_count"),
            F.expr("try_divide(sum(mass), sum(copies)) AS mean_value"),
            F.expr(f"sqrt(try_divide({sum_squares}, sum(copies) - 1)) AS std_value"),
            F.expr(f"sqrt(try_divide({sum_squares}, sum(copies))) AS population_std"),
            F.expr("min(value) AS min_value"),
            *_build_quantile_columns(levels),
            F.expr("max(value) AS max_value"),
        )
    )
