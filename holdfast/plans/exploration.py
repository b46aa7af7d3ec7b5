"""Exploratory analysis of the customer table: distributions, outliers, segments and correlations.

Unless noted otherwise, reports use complete customer records, even those that fail validation.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import map_concurrently
from holdfast.operators import correlation, profiling, quality, segments
from holdfast.operators.cleaning import (
    filter_complete_customers,
    require_non_empty,
    cast_customer_charges,
)
from holdfast.schema import CONTINUOUS_FEATURES, NUMERIC_FEATURES
from holdfast.sources.sinks import write_table
from holdfast.sources.tables import read_table
from holdfast.sources.versions import publish_job_output

HISTOGRAM_BINS = 30
_DISTRIBUTION_COLUMNS = (*CONTINUOUS_FEATURES, "service_count")


def _load_complete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_customers(read_table(spark, data_dir, "subscribers"))


def _load_segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.with_segments(_load_complete_customers(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric columns of the raw table with moments and exact quartiles."""
    customers = cast_customer_charges(read_table(spark, data_dir, "subscribers"))
    summary = profiling.describe(customers, NUMERIC_FEATURES)
    return summary.withColumnRenamed("feature", "column_name")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to tenure, spend and service segments."""
    feature_columns = ("tenure", "monthly_charges", "service_count")
    segmented_df = _load_segmented_customers(spark, data_dir)
    return segmented_df.select(
        "customer_id", *feature_columns, *segments.SEGMENT_COLUMNS, "churn_flag"
    )


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer distribution and churn rate by value of each categorical feature."""
    return segments.summarize_churn_by_category(
        _load_complete_customers(spark, data_dir)
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn across the tenure, spend and service segments."""
    return segments.summarize_churn_by_segment(
        _load_segmented_customers(spark, data_dir)
    )


def rfm_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot churn by tenure and spend segment."""
    return segments.pivot_churn_by_tenure_and_spend(
        _load_segmented_customers(spark, data_dir)
    )


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in each continuous feature using z-scores and IQR bounds."""
    return profiling.count_outliers(
        _load_complete_customers(spark, data_dir), CONTINUOUS_FEATURES
    )


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skewness and kurtosis for the continuous features and service count."""
    customers = segments.with_service_count(_load_complete_customers(spark, data_dir))
    return profiling.describe_shape(customers, _DISTRIBUTION_COLUMNS)


def numeric_histogram(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms for the continuous features and service count."""
    customers = segments.with_service_count(_load_complete_customers(spark, data_dir))
    return profiling.compute_histogram(customers, _DISTRIBUTION_COLUMNS, bins)


def density_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of each continuous feature for churned and retained customers.

    Each curve differs from the exact kernel sum by less than 1% of its peak.
    """
    return profiling.estimate_class_densities(
        _load_complete_customers(spark, data_dir), CONTINUOUS_FEATURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among numeric features, categories, segments and churn."""
    return correlation.compute_correlations(_load_segmented_customers(spark, data_dir))


def correlation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features most correlated with churn and any collinear feature pairs."""
    return correlation.select_notable_correlations(correlation_matrix(spark, data_dir))


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all exploratory analysis tables and return a manifest with their row counts.

    Customers are parsed and segmented once; the analyses then read that table concurrently.
    """
    raw_df = require_non_empty(
        read_table(spark, data_dir, "subscribers"), "subscribers"
    )
    with publish_job_output(spark, output, "exploration") as folder:
        segmented_df = segments.with_segments(filter_complete_customers(raw_df))
        customers = write_table(segmented_df, f"{folder}/segments/customers")
        corr_matrix = write_table(
            correlation.compute_correlations(customers), f"{folder}/correlations/matrix"
        )
        analyses = {
            "profile/cleaning": lambda: quality.summarize_cleaning(raw_df),
            "profile/missing_values": lambda: quality.profile_missing_values(raw_df),
            "profile/numeric": lambda: profiling.describe(
                cast_customer_charges(raw_df), NUMERIC_FEATURES
            ),
            "profile/target": lambda: quality.describe_target(customers),
            "anomalies/schema": lambda: quality.count_schema_violations(raw_df),
            "anomalies/domain_rules": lambda: quality.count_domain_violations(raw_df),
            "anomalies/outliers": lambda: profiling.count_outliers(
                customers, CONTINUOUS_FEATURES
            ),
            "distributions/shape": lambda: profiling.describe_shape(
                customers, _DISTRIBUTION_COLUMNS
            ),
            "distributions/bins": lambda: profiling.compute_histogram(
                customers, _DISTRIBUTION_COLUMNS, HISTOGRAM_BINS
            ),
            "distributions/densities": lambda: profiling.estimate_class_densities(
                customers, CONTINUOUS_FEATURES
            ),
            "correlations/findings": lambda: correlation.select_notable_correlations(
                corr_matrix
            ),
            "segments/churn_by_category": lambda: segments.summarize_churn_by_category(
                customers
            ),
            "segments/churn_by_segment": lambda: segments.summarize_churn_by_segment(
                customers
            ),
            "segments/lifetime_by_spend": lambda: segments.pivot_churn_by_tenure_and_spend(
                customers
            ),
        }
        results = map_concurrently(
            spark,
            lambda name: write_table(analyses[name](), f"{folder}/{name}"),
            analyses,
        )
    tables = {"segments/customers": customers, "correlations/matrix": corr_matrix}
    tables |= dict(zip(analyses, results, strict=True))
    row_counts = [
        df.agg(*map(F.lit, path.split("/")), F.count("*"))
        for path, df in tables.items()
    ]
    return reduce(DataFrame.union, row_counts).toDF(
        "section", "table_name", "row_count"
    )
