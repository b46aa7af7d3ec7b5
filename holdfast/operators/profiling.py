"""Profile the distributions of numeric columns. Missing values must be represented as null."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.execution import materialize, create_small_dataframe
from holdfast.functions.numbers import bin_index, equal_width_edges
from holdfast.operators.quantiles import QUARTILES, summarize_values
from holdfast.operators.reshaping import unpivot_non_null_features, unpivot_features

_Z_SCORE_THRESHOLD = 3
_IQR_MULTIPLIER = 1.5
_SKEWNESS_THRESHOLD = 0.5

# Kernel density estimation settings, with lengths in bandwidths. Binning values into narrow cells
# changes the curve by under 0.5%, and a cell is ignored where its kernel is below 1e-17 of its peak.
_GRID_POINTS = 200
_GRID_MARGIN = 3
_CELLS_PER_BANDWIDTH = 32
_KERNEL_RADIUS = 9


def summarize_columns(
    rows: DataFrame, columns: Sequence[str], **statistics: str
) -> DataFrame:
    """Compute ``statistics`` for each column, returning one row per column keyed by ``feature``.

    Each statistic is a SQL aggregate template in which ``{0}`` is the column cast to double.
    """
    summaries = []
    for column in columns:
        value_sql = f"double({column})"
        fields = [
            f"{template.format(value_sql)} AS {name}"
            for name, template in statistics.items()
        ]
        summaries.append(f"struct('{column}' AS feature, {', '.join(fields)})")
    return rows.selectExpr(f"array({', '.join(summaries)}) AS found").select(
        F.inline("found")
    )


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    # Append an all-null row so that every column appears in the output even if the input is empty.
    null_row = rows.sparkSession.range(0, 1, 1, 1).selectExpr(*["NULL"] * len(columns))
    values = unpivot_features(rows.select(*columns).union(null_row), columns, "double")
    return summarize_values(values, ["feature"], QUARTILES).drop("population_std")


def count_outliers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's z-score and IQR outliers, and compute its box plot statistics."""
    values = unpivot_non_null_features(rows, columns, "double")
    column_stats = summarize_values(values, ["feature"], QUARTILES)
    iqr_margin_sql = f"{_IQR_MULTIPLIER}D * (q3_value - q1_value)"
    within_fences_sql = (
        f"value BETWEEN q1_value - {iqr_margin_sql} AND q3_value + {iqr_margin_sql}"
    )
    z_outlier_sql = (
        f"abs(try_divide(value - mean_value, population_std)) > {_Z_SCORE_THRESHOLD}"
    )
    return (
        values.join(F.broadcast(column_stats), "feature")
        .groupBy("feature")
        .agg(
            F.count("*").alias("value_count"),
            F.expr(f"count_if({z_outlier_sql}) AS z_outliers"),
            F.expr(f"100D * count_if({z_outlier_sql}) / count(*) AS z_outlier_pct"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.expr(f"min(value) FILTER (WHERE {within_fences_sql}) AS low_whisker"),
            F.expr(f"max(value) FILTER (WHERE {within_fences_sql}) AS high_whisker"),
            F.expr(f"count_if(NOT {within_fences_sql}) AS box_outliers"),
        )
    )


def describe_shape(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's bias-corrected skewness and excess kurtosis, and a shape label."""
    population_stats = summarize_columns(
        rows,
        columns,
        n="double(count({0}))",
        is_constant="min({0}) = max({0})",
        skew="skewness({0})",
        excess="kurtosis({0})",
    )
    skew = F.col("skew_value")
    label = (
        F.when(F.abs(skew) < _SKEWNESS_THRESHOLD, "normal")
        .when(skew > 0, "right_skewed")
        .when(skew < 0, "left_skewed")
    )
    return population_stats.selectExpr(
        "feature",
        "bigint(n) AS value_count",
        """CASE WHEN n < 3 THEN NULL WHEN is_constant THEN 0D
           ELSE skew * sqrt(n * (n - 1)) / (n - 2) END AS skew_value""",
        """CASE WHEN n < 4 THEN NULL WHEN is_constant THEN 0D
           ELSE (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * excess + 6) END AS kurtosis_value""",
    ).withColumn("shape_label", label)


def count_in_bins(
    rows: DataFrame, bin_edges: Mapping[str, Sequence[float]], *, upper_closed: bool
) -> DataFrame:
    """Count the values in each bin, including empty bins. Edges must span each column's range."""
    bins = create_small_dataframe(
        rows.sparkSession,
        [
            (column, bin_no, lower, upper)
            for column, edges in bin_edges.items()
            for bin_no, (lower, upper) in enumerate(pairwise(edges))
        ],
        "feature string, bin_no int, lower_edge double, upper_edge double",
    )
    if not bin_edges:
        return bins.withColumn("row_count", F.lit(0).cast("bigint"))
    binned = rows.withColumns(
        {
            name: bin_index(name, edges[1:-1], upper_closed=upper_closed)
            for name, edges in bin_edges.items()
        }
    )
    bin_counts = (
        unpivot_non_null_features(binned, bin_edges, "int")
        .groupBy("feature", F.col("value").alias("bin_no"))
        .agg(F.count("*").alias("row_count"))
    )
    return bins.join(F.broadcast(bin_counts), ["feature", "bin_no"], "left").fillna(
        {"row_count": 0}
    )


def compute_histogram(
    rows: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute an equal-width histogram over each column's range.

    Each bin includes its lower edge; the last bin also includes its upper edge.
    """
    ranges = (
        summarize_columns(rows, columns, low="min({0})", high="max({0})")
        .dropna()
        .collect()
    )
    bin_edges = {}
    for column, low, high in ranges:
        margin = 0.5 if low == high else 0.0
        bin_edges[column] = equal_width_edges(low - margin, high + margin, num_bins)
    return count_in_bins(rows, bin_edges, upper_closed=False)


def estimate_class_densities(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each column and churn class.

    The bandwidth follows Scott's rule. Values are binned into cells before any kernel is
    evaluated, so only the scan and a map-side count scale with the input size.
    """
    group_key = ["feature", "churn"]
    labelled = customers.filter("churn IN ('Yes', 'No')")
    values = unpivot_non_null_features(labelled, columns, "double", ["churn"])
    grids = materialize(
        values.groupBy(*group_key)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
        )
        .filter("low < high AND bandwidth > 0")
        .selectExpr(
            *group_key,
            "n",
            "bandwidth",
            f"low - {_GRID_MARGIN} * bandwidth AS origin",
            f"(high - low + {2 * _GRID_MARGIN} * bandwidth) / {_GRID_POINTS - 1} AS spacing",
        )
    )
    points_in_radius_sql = f"""sequence(
        int(greatest(floor((offset - {_KERNEL_RADIUS} * bandwidth) / spacing), 0)),
        int(least(ceil((offset + {_KERNEL_RADIUS} * bandwidth) / spacing), {_GRID_POINTS - 1})))"""
    kernel_sql = "exp(-0.5D * pow((point_no * spacing - offset) / bandwidth, 2))"
    cell_index = F.expr(f"floor((value - origin) / bandwidth * {_CELLS_PER_BANDWIDTH})")
    # Grids and masses are safe to broadcast: there are only two fixed-size grids per column.
    masses = (
        values.join(F.broadcast(grids), group_key)
        .groupBy(*group_key, "bandwidth", "spacing", cell_index)
        .agg(F.count("*").alias("members"), F.expr("avg(value - origin) AS offset"))
        .withColumn("point_no", F.explode(F.expr(points_in_radius_sql)))
        .groupBy(*group_key, "point_no")
        .agg(F.expr(f"sum(members * {kernel_sql}) AS mass"))
    )
    grid_points = grids.withColumn(
        "point_no", F.expr(f"explode(sequence(0, {_GRID_POINTS - 1}))")
    )
    return grid_points.join(
        F.broadcast(masses), [*group_key, "point_no"], "left"
    ).selectExpr(
        *group_key,
        "point_no",
        "origin + point_no * spacing AS grid_value",
        "bandwidth",
        f"coalesce(mass, 0) / (n * bandwidth * {math.sqrt(math.tau)}D) AS density",
    )
