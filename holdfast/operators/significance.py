"""Two-sample significance tests for drift between requests and the training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import materialize
from holdfast.functions.statistics import chi_square_p_value, kolmogorov_p_value
from holdfast.operators.baseline import Baseline
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.ordering import compute_running_counts
from holdfast.operators.reshaping import unpivot_non_null_features
from holdfast.schema import CONTINUOUS_FEATURES

SIGNIFICANCE_LEVEL = 0.05
_MIN_P_VALUE = 1e-9


def _with_significance(results_df: DataFrame, p_value: Column) -> DataFrame:
    clipped_df = results_df.withColumn(
        "p_value", F.greatest(p_value, F.lit(_MIN_P_VALUE))
    )
    return clipped_df.withColumn("has_drift", F.col("p_value") < SIGNIFICANCE_LEVEL)


def run_ks_test(training_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test per continuous feature, with an exact statistic."""
    combined_df = training_df.select(
        *CONTINUOUS_FEATURES, F.lit(True).alias("is_training")
    ).unionByName(
        requests_df.select(*CONTINUOUS_FEATURES, F.lit(False).alias("is_training"))
    )
    running_counts_df = compute_running_counts(
        unpivot_non_null_features(
            combined_df, CONTINUOUS_FEATURES, "double", ["is_training"]
        ),
        ["feature"],
        "value",
        trained=F.expr("count_if(is_training)"),
        sent=F.expr("count_if(NOT is_training)"),
    )
    cdf_diff = "abs(try_divide(trained_through, trained_total) - try_divide(sent_through, sent_total))"
    results_df = running_counts_df.groupBy("feature").agg(
        F.sum("trained").alias("training_count"),
        F.sum("sent").alias("request_count"),
        F.expr(f"max({cdf_diff}) AS ks_statistic"),
    )
    effective_size = (
        "double(training_count) * request_count / (training_count + request_count)"
    )
    p_value = kolmogorov_p_value(F.expr(f"ks_statistic * sqrt({effective_size})"))
    return _with_significance(results_df.filter("ks_statistic IS NOT NULL"), p_value)


def run_chi_square_test(
    requests_df: DataFrame, baseline: Baseline, by: Sequence[str]
) -> DataFrame:
    """Run Pearson's chi-square test against the baseline, per group and categorical feature.

    A category missing from a group adds a term proportional to its training count. These terms are
    pooled, which avoids cross joining each group with the full list of categories.
    """
    group_cols = [*by, "feature"]
    categories_df = baseline.category_table(requests_df.sparkSession)
    baseline_totals_df = categories_df.groupBy("feature").agg(
        F.sum("trained").alias("trained_total"),
        F.expr("count_if(trained > 0) AS known_values"),
    )
    values_df = unpivot_non_null_features(
        requests_df, baseline.categorical_features, "string", by
    )
    counts_df = materialize(
        values_df.groupBy(*group_cols, "value").agg(F.count("*").alias("sent"))
    )
    totals_df = materialize(
        counts_df.groupBy(*group_cols)
        .agg(F.sum("sent").alias("value_count"))
        .join(F.broadcast(baseline_totals_df.filter("trained_total > 0")), "feature")
        .withColumn("odds", F.expr("value_count / trained_total"))
    )
    counts_df = counts_df.join(categories_df, ["feature", "value"], "left").fillna(
        {"trained": 0}
    )
    statistic = """
        sum(pow(trained * odds - sent, 2) / (odds * (trained + sent)))
        + (trained_total - sum(trained)) * odds"""
    degrees_of_freedom = "known_values + count_if(trained = 0) - 1"
    results_df = (
        counts_df.join(broadcast_if_small(totals_df), group_cols)
        .groupBy(*group_cols, "odds", "trained_total", "known_values")
        .agg(
            F.sum("sent").alias("value_count"),
            F.expr(f"if({degrees_of_freedom} > 0, {statistic}, 0D) AS chi2_statistic"),
            F.expr(f"int({degrees_of_freedom}) AS degrees_freedom"),
        )
        .drop("odds", "trained_total", "known_values")
    )
    return _with_significance(
        results_df, chi_square_p_value("chi2_statistic", "degrees_freedom")
    )
