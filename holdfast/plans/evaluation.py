"""Model evaluation jobs based on holdout scores.

Scores without a valid probability or a known label are excluded. Scores are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import materialize
from holdfast.functions.grades import model_severity, predicts_churn
from holdfast.functions.times import utc_day, utc_week
from holdfast.operators import comparison, decisions, evaluation, outcomes, ranking
from holdfast.operators.evaluation import CALIBRATION_BINS
from holdfast.policy import (
    MISCLASSIFICATION_COSTS,
    DECISION_THRESHOLD,
    DUMMY_STRATEGIES,
    RISK_BAND_LIMITS,
    SWEEP_THRESHOLDS,
    MisclassificationCosts,
)
from holdfast.sources.sinks import write_csv
from holdfast.sources.tables import read_table
from holdfast.sources.versions import publish_job_output

COMPARED_MODELS = (
    *(f"dummy_{name}" for name in DUMMY_STRATEGIES),
    "logistic",
    "mlp",
    "mlp_tuned",
)
AUDITED_FEATURES = ("contract", "payment_method")

_MODEL_KEY = ("model_name",)
_MODEL_SEGMENT_KEY = ("model_name", "segment_feature", "segment_value")


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def _load_segment_scores(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    customers = read_table(spark, data_dir, "subscribers")
    return outcomes.explode_by_segment(
        _load_scores(spark, data_dir), customers, features
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and seven classification metrics for each model."""
    metrics = evaluation.compute_binary_metrics(
        _load_scores(spark, data_dir), _MODEL_KEY
    )
    return metrics.select(
        *_MODEL_KEY, *evaluation.CONFUSION_COLUMNS, *evaluation.METRIC_COLUMNS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall and F1 per class, with their averages."""
    return evaluation.build_classification_report(
        _load_scores(spark, data_dir), _MODEL_KEY
    )


def calibration_error(
    spark: SparkSession, data_dir: str, bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute each model's calibration error between predicted and observed churn."""
    return evaluation.compute_calibration_errors(
        _load_scores(spark, data_dir), _MODEL_KEY, bins
    )


def calibration_curve(
    spark: SparkSession, data_dir: str, bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Return the points of each model's reliability curve."""
    return evaluation.compute_reliability_curve(
        _load_scores(spark, data_dir), _MODEL_KEY, bins
    )


def cost_analysis(
    spark: SparkSession,
    data_dir: str,
    false_negative_cost: int = MISCLASSIFICATION_COSTS.false_negative,
    false_positive_cost: int = MISCLASSIFICATION_COSTS.false_positive,
) -> DataFrame:
    """Compute each model's false negative (missed churn) and false positive (wasted offer) cost."""
    confusion = evaluation.confusion_matrix(_load_scores(spark, data_dir), _MODEL_KEY)
    model_costs = decisions.with_costs(
        confusion, MisclassificationCosts(false_negative_cost, false_positive_cost)
    )
    return model_costs.drop(*evaluation.CONFUSION_COLUMNS)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    false_negative_cost: int = MISCLASSIFICATION_COSTS.false_negative,
    false_positive_cost: int = MISCLASSIFICATION_COSTS.false_positive,
) -> DataFrame:
    """Compute metrics and cost at each threshold and publish them as CSV partitioned by model."""
    costs = MisclassificationCosts(false_negative_cost, false_positive_cost)
    sweep = decisions.sweep_thresholds(
        _load_scores(spark, data_dir), _MODEL_KEY, thresholds, costs
    )
    output_df = sweep.withColumn("model", _sanitize_folder_name(F.col("model_name")))
    output_df = output_df.repartition("model").sortWithinPartitions(
        "model", *_MODEL_KEY, "threshold_no"
    )
    output_df = materialize(output_df)
    with publish_job_output(spark, output, "threshold_sweep") as folder:
        write_csv(output_df, f"{folder}/sweeps", partition_by=["model"])
    return output_df.drop("model")


def _sanitize_folder_name(name: Column) -> Column:
    """Return the name if safe and distinct on any file system, else a sanitized prefix and hash."""
    prefix = F.regexp_replace(name, r"\W", "_").substr(1, 100)
    hashed_name = F.concat_ws("-", prefix, F.sha2(name, 256))
    return F.when(name.rlike(r"\A[a-z0-9_]{1,100}\z"), name).otherwise(hashed_name)


def optimal_threshold(
    spark: SparkSession,
    data_dir: str,
    false_negative_cost: int = MISCLASSIFICATION_COSTS.false_negative,
    false_positive_cost: int = MISCLASSIFICATION_COSTS.false_positive,
) -> DataFrame:
    """Select the minimum-cost decision threshold for each model."""
    costs = MisclassificationCosts(false_negative_cost, false_positive_cost)
    sweep = decisions.sweep_thresholds(
        _load_scores(spark, data_dir), _MODEL_KEY, costs=costs
    )
    return decisions.select_min_cost_thresholds(sweep, _MODEL_KEY)


def roc_pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of each model's ROC and precision-recall curves."""
    return ranking.compute_curve_points(_load_scores(spark, data_dir), _MODEL_KEY)


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's daily ROC AUC (within 0.002) and average precision (within 0.01)."""
    scores = _load_scores(spark, data_dir).withColumn(
        "score_date", utc_day("scored_at")
    )
    auc_metrics = ranking.estimate_auc_metrics(scores, [*_MODEL_KEY, "score_date"])
    return auc_metrics.fillna(0.0, ["roc_auc", "pr_auc"])


def precision_at_k(
    spark: SparkSession,
    data_dir: str,
    counts: Sequence[int] = ranking.TOP_COUNTS,
    percentages: Sequence[int] = ranking.TOP_PERCENTAGES,
) -> DataFrame:
    """Report how many churners a campaign reaches by targeting each model's top-k customers."""
    return ranking.compute_top_k_metrics(
        _load_scores(spark, data_dir), _MODEL_KEY, "score_id", counts, percentages
    )


def risk_band_metrics(
    spark: SparkSession, data_dir: str, band_limits: Sequence[float] = RISK_BAND_LIMITS
) -> DataFrame:
    """Report the size, churn rate and captured churners for each model's risk bands."""
    return decisions.describe_risk_bands(
        _load_scores(spark, data_dir), _MODEL_KEY, band_limits
    )


def model_comparison_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: Sequence[str] = COMPARED_MODELS,
) -> DataFrame:
    """Compare models by metrics, cost and confusion counts, and publish the table as CSV."""
    scores = _load_scores(spark, data_dir).filter(F.col("model_name").isin(*models))
    metrics = decisions.with_costs(
        evaluation.compute_binary_metrics(scores, _MODEL_KEY)
    )
    comparison_df = materialize(comparison.pivot_metrics_by_model(metrics, models))
    with publish_job_output(spark, output, "model_comparison") as folder:
        write_csv(comparison_df, f"{folder}/comparison")
    return comparison_df


def model_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best model by ranking, F1 and cost, and recommend the neural or logistic model."""
    return comparison.recommend_best_model(
        decisions.with_costs(binary_metrics(spark, data_dir))
    )


def segment_metrics(
    spark: SparkSession, data_dir: str, features: Sequence[str] = AUDITED_FEATURES
) -> DataFrame:
    """Compute each model's metrics by customer segment (e.g. contract type) to audit fairness."""
    scores = _load_segment_scores(spark, data_dir, features)
    confusion = evaluation.confusion_matrix(scores, _MODEL_SEGMENT_KEY)
    return evaluation.with_classification_metrics(confusion).selectExpr(
        *_MODEL_SEGMENT_KEY,
        "row_count",
        "(tp + fn) / row_count AS churn_rate",
        "(tp + fp) / row_count AS flagged_rate",
        "precision_score",
        "recall_score",
        "f1_score",
    )


def segment_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = AUDITED_FEATURES,
    false_negative_cost: int = MISCLASSIFICATION_COSTS.false_negative,
    false_positive_cost: int = MISCLASSIFICATION_COSTS.false_positive,
) -> DataFrame:
    """Sweep thresholds per customer segment to inform the choice of a global threshold."""
    scores = _load_segment_scores(spark, data_dir, features)
    costs = MisclassificationCosts(false_negative_cost, false_positive_cost)
    return decisions.sweep_thresholds(scores, _MODEL_SEGMENT_KEY, costs=costs)


def segment_thresholds(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = AUDITED_FEATURES,
    false_negative_cost: int = MISCLASSIFICATION_COSTS.false_negative,
    false_positive_cost: int = MISCLASSIFICATION_COSTS.false_positive,
) -> DataFrame:
    """Select the minimum-cost threshold per customer segment and compare it with the default."""
    costs = false_negative_cost, false_positive_cost
    sweep = segment_threshold_sweep(spark, data_dir, features, *costs)
    return sweep.groupBy(*_MODEL_SEGMENT_KEY).agg(
        F.expr("min_by(threshold, struct(total_cost, threshold_no)) AS threshold"),
        F.min("total_cost").alias("total_cost"),
        F.expr(
            f"min(total_cost) FILTER (WHERE threshold = {DECISION_THRESHOLD}) AS default_cost"
        ),
    )


def weekly_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly model metrics and severity to flag degraded discrimination or calibration."""
    group_keys = [*_MODEL_KEY, "week_start"]
    scores = _load_scores(spark, data_dir).withColumn(
        "week_start", utc_week("scored_at")
    )
    metrics = evaluation.compute_binary_metrics(
        scores, group_keys, predicts_churn(inclusive=True)
    )
    metric_exprs = (
        "row_count",
        "roc_auc",
        "f1_score",
        "squared_error AS brier_score",
        "ece",
    )
    return metrics.selectExpr(*group_keys, *metric_exprs).withColumn(
        "severity", model_severity()
    )
