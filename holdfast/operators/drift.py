"""Feature drift detection for prediction requests against the training baseline.

``readings_df`` holds successfully parsed requests with one column per feature, as returned by
``parse_request_features``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import materialize
from holdfast.functions.grades import drift_status
from holdfast.functions.nested import record
from holdfast.functions.numbers import bin_index, equal_width_edges
from holdfast.functions.statistics import sql_psi_term, population_stability_index
from holdfast.operators.baseline import BASELINE_BINS, Baseline
from holdfast.operators.profiling import summarize_columns
from holdfast.operators.quantiles import MEDIAN, summarize_values
from holdfast.operators.reshaping import unpivot_non_null_features
from holdfast.schema import CONTINUOUS_FEATURES


def with_drift_counts(readings_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Add the number of checked and drifted features for each request."""
    checked_flags = [f"int({name} IS NOT NULL)" for name in baseline.features]
    drift_flags = [
        f"int({baseline.sql_has_drifted(name)})" for name in baseline.features
    ]
    return baseline.marked(readings_df).selectExpr(
        "*",
        f"{' + '.join(['0', *checked_flags])} AS checked_features",
        f"{' + '.join(['0', *drift_flags])} AS drift_score",
    )


def report_drift(readings_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Return each request's drift counts and drifted features, plus ``readings`` if any drifted."""
    return (
        with_drift_counts(readings_df, baseline)
        .withColumn("drifted_features", baseline.drifted_features())
        .selectExpr(
            "request_no",
            "checked_features",
            "size(drifted_features) AS drift_score",
            "size(drifted_features) > 0 AS drift_detected",
            "drifted_features",
            f"if(drift_detected, struct({', '.join(baseline.features)}), NULL) AS readings",
        )
    )


def drifted_readings(report_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`report_drift` into one row per drifted value."""
    id_cols = ["request_no", "drifted_features"]
    drifted_df = report_df.filter("drift_detected").select(*id_cols, "readings.*")
    feature_type = F.when(
        F.col("feature").isin(*CONTINUOUS_FEATURES), "numeric"
    ).otherwise("categorical")
    return (
        unpivot_non_null_features(
            drifted_df, drifted_df.columns[len(id_cols) :], "string", id_cols
        )
        .filter("array_contains(drifted_features, feature)")
        .select("request_no", "feature", feature_type.alias("feature_type"), "value")
    )


def aggregate_feature_checks(baseline: Baseline) -> Column:
    """Aggregate ``Baseline.marked`` rows into an array of ``(feature, checks, detections)``."""
    count_structs = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS checks, "
        f"count_if({baseline.sql_has_drifted(name)}) AS detections)"
        for name in baseline.features
    )
    return F.expr(f"array({count_structs})")


def find_unseen_categories(readings_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Return categories unseen in training, with their frequency and first and last timestamps."""
    values_df = unpivot_non_null_features(
        readings_df, baseline.categorical_features, "string", ["received_at"]
    )
    counts_df = materialize(
        values_df.groupBy("feature", "value").agg(
            F.count("*").alias("request_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    feature_totals_df = counts_df.groupBy("feature").agg(
        F.sum("request_count").alias("feature_count")
    )
    known_categories_df = baseline.category_table(readings_df.sparkSession)
    return (
        counts_df.join(known_categories_df, ["feature", "value"], "anti")
        .join(F.broadcast(feature_totals_df), "feature")
        .selectExpr(
            "feature",
            "value AS category",
            "request_count",
            "request_count / feature_count AS request_share",
            "first_seen",
            "last_seen",
        )
    )


def aggregate_psi(baseline: Baseline) -> Column:
    """Aggregate the continuous features into an array of ``(feature, value_count, psi)``."""
    return F.array(
        *[
            record(
                feature=name,
                value_count=F.count(name),
                psi=population_stability_index(name, baseline.bins.get(name, ())),
            )
            for name in CONTINUOUS_FEATURES
        ]
    )


def compute_psi_by_group(
    readings_df: DataFrame, baseline: Baseline, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) of each continuous feature per group.

    Supports both batch and streaming DataFrames.
    """
    aggregated_df = readings_df.groupBy(*group_cols).agg(
        aggregate_psi(baseline).alias("measures")
    )
    psi_df = aggregated_df.select(*group_cols, F.inline("measures")).filter(
        "value_count > 0"
    )
    return psi_df.withColumn("drift_status", drift_status())


def compute_max_split_psi(train_df: DataFrame, test_df: DataFrame) -> float:
    """Return the maximum PSI of any continuous feature between the train and test sets.

    A high value means the test distribution differs from the training distribution, which makes
    test metrics unreliable.
    """
    ranges = summarize_columns(
        train_df, CONTINUOUS_FEATURES, low="min({0})", high="max({0})"
    ).collect()
    bin_exprs = {
        name: F.when(
            F.col(name).between(low, high),
            bin_index(
                name,
                equal_width_edges(low, high, BASELINE_BINS)[1:-1],
                upper_closed=False,
            ),
        )
        for name, low, high in ranges
    }
    combined_df = train_df.withColumn("side", F.lit("train")).unionByName(
        test_df.withColumn("side", F.lit("test"))
    )

    def sql_psi(name: str) -> str:
        share_template = "avg(int({} <=> {})) FILTER (WHERE side = '{}')"
        return " + ".join(
            sql_psi_term(
                share_template.format(name, bin_no, "test"),
                share_template.format(name, bin_no, "train"),
            )
            for bin_no in range(BASELINE_BINS)
        )

    return max(
        combined_df.withColumns(bin_exprs)
        .selectExpr(*map(sql_psi, CONTINUOUS_FEATURES))
        .first()
    )


def summarize_numeric_features(
    readings_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute count, mean, exact median and sample stddev per group and continuous feature."""
    key_cols = [*group_cols, "feature"]
    summary_df = summarize_values(
        unpivot_non_null_features(
            readings_df, CONTINUOUS_FEATURES, "double", group_cols
        ),
        key_cols,
        MEDIAN,
    )
    return summary_df.select(
        *key_cols, "value_count", "mean_value", "median_value", "std_value"
    )
