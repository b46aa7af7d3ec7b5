"""Training set feature distributions, used as the baseline for drift detection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import create_small_dataframe
from holdfast.functions.literals import sql_double, sql_isin
from holdfast.functions.nested import matching_condition_names
from holdfast.functions.numbers import equal_width_edges
from holdfast.functions.statistics import Bin
from holdfast.operators.cleaning import cast_customer_charges
from holdfast.operators.joins import join_dimension
from holdfast.operators.profiling import count_in_bins, summarize_columns
from holdfast.operators.reshaping import unpivot_non_null_features
from holdfast.schema import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES

BASELINE_BINS = 10
SUMMARY_STATISTICS = {
    "min_value": "min({0})",
    "max_value": "max({0})",
    "mean_value": "avg({0})",
    "std_value": "stddev_samp({0})",
}

# Bins are left-open, so the lowest edge is extended by this fraction to include the minimum.
_EDGE_MARGIN = 0.001
# Streaming joins on high-cardinality features assume this many top training values are hot keys.
_STREAMING_SALT_BUCKETS = 256


@dataclass(frozen=True)
class Baseline:
    """Training ranges and bins for continuous features, and value counts for categorical ones.

    Low-cardinality counts are in ``categories``; the rest are DataFrames in ``long_lists``.
    """

    ranges: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=dict
    )
    bins: Mapping[str, Sequence[Bin]] = field(default_factory=dict)
    categories: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    long_lists: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def categorical_features(self) -> list[str]:
        return [*self.categories, *self.long_lists]

    @property
    def features(self) -> list[str]:
        """The features that can be checked for drift, in code point order."""
        return sorted([*self.ranges, *self.categorical_features])

    def category_table(self, spark: SparkSession) -> DataFrame:
        """Return value counts as ``trained``, with a broadcast hint if ``long_lists`` is empty."""
        counts = [
            (feature, value, count)
            for feature, values in self.categories.items()
            for value, count in values.items()
        ]
        low_cardinality_df = create_small_dataframe(
            spark, counts, "feature string, value string, trained bigint"
        )
        if not self.long_lists:
            return F.broadcast(low_cardinality_df)
        return reduce(
            DataFrame.unionByName, self.long_lists.values(), low_cardinality_df
        )

    def marked(self, df: DataFrame) -> DataFrame:
        """Flag known values of high-cardinality features, as :meth:`sql_has_drifted` requires."""
        for feature, counts in self.long_lists.items():
            hot_keys = None
            if df.isStreaming:
                most_frequent = counts.orderBy(F.desc("trained")).take(
                    _STREAMING_SALT_BUCKETS
                )
                hot_keys = [row.value for row in most_frequent]
            known_values = counts.selectExpr(
                f"value AS {feature}", f"true AS {feature}_is_known"
            )
            df = join_dimension(df, known_values, feature, "request_no", hot_keys)
        return df

    def sql_has_drifted(self, feature: str) -> str:
        """Build a non-null SQL check for unseen or out-of-range values in :meth:`marked` rows."""
        if feature in self.long_lists:
            return f"({feature} IS NOT NULL AND {feature}_is_known IS NULL)"
        if feature in self.categories:
            return f"({sql_isin(feature, self.categories[feature])} IS FALSE)"
        low, high = map(sql_double, self.ranges[feature])
        return f"(({feature} < {low} OR {feature} > {high}) IS TRUE)"

    def drifted_features(self) -> Column:
        """Return the names of the drifted features for each row of :meth:`marked` output."""
        return matching_condition_names(
            {name: self.sql_has_drifted(name) for name in self.features}
        )


def compute_feature_distributions(raw_df: DataFrame) -> DataFrame:
    """Profile uncleaned data, returning one row per continuous feature bin or categorical value.

    Missing or invalid ``total_charges`` values are treated as not yet billed and filled with 0.
    """
    customers = cast_customer_charges(raw_df).fillna({"total_charges": 0.0})
    summary = summarize_columns(
        customers, CONTINUOUS_FEATURES, value_count="count({0})", **SUMMARY_STATISTICS
    )
    feature_stats = {row.feature: row for row in summary.collect() if row.value_count}
    total_rows = feature_stats["total_charges"].value_count if feature_stats else 0

    edges = {
        name: _bin_edges(row.min_value, row.max_value)
        for name, row in feature_stats.items()
    }
    stats_df = create_small_dataframe(
        raw_df.sparkSession, feature_stats.values(), summary.schema.toDDL()
    )
    bins = (
        count_in_bins(customers, edges, upper_closed=True)
        .join(F.broadcast(stats_df), "feature")
        .withColumn("bucket_name", F.expr("string(bin_no)"))
    )
    categories = (
        unpivot_non_null_features(raw_df, CATEGORICAL_FEATURES, "string")
        .groupBy("feature", F.col("value").alias("bucket_name"))
        .agg(F.count("*").alias("row_count"))
    )
    return bins.unionByName(categories, allowMissingColumns=True).selectExpr(
        "feature",
        "bucket_name",
        "lower_edge",
        "upper_edge",
        "row_count",
        f"row_count / {total_rows} AS proportion",
        *SUMMARY_STATISTICS,
    )


def _bin_edges(low: float, high: float) -> list[float]:
    if low == high:
        margin = _EDGE_MARGIN * (abs(low) or 1.0)
        return equal_width_edges(low - margin, high + margin, BASELINE_BINS)
    return [
        low - (high - low) * _EDGE_MARGIN,
        *equal_width_edges(low, high, BASELINE_BINS)[1:],
    ]
