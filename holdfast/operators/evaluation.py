"""Binary classification and calibration metrics for churn predictions.

The input is a DataFrame of scores with ``proba_churn`` in [0, 1] and a 0/1 ``true_churn`` label.
Metrics are grouped by ``group_cols``, for example by model or by model and week.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.grades import predicts_churn
from holdfast.functions.literals import sql_double
from holdfast.functions.nested import explode_structs, record
from holdfast.functions.numbers import bin_index, safe_divide
from holdfast.operators.ranking import (
    average_precision,
    has_both_classes,
    roc_area,
    count_classes_by_score,
)

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
RATE_COLUMNS = ("accuracy", "precision_score", "recall_score", "f1_score")
METRIC_COLUMNS = (*RATE_COLUMNS, "roc_auc", "pr_auc", "brier_score")

# Maps each metric column to the name used in runs and reports.
METRIC_NAMES = {
    "accuracy": "accuracy",
    "precision_score": "precision",
    "recall_score": "recall",
    "f1_score": "f1_score",
    "roc_auc": "roc_auc",
    "pr_auc": "pr_auc",
    "brier_score": "brier_score",
}

CALIBRATION_BINS = 10

# Brier score of a constant 0.5 prediction, reported when only one class is present.
_BASELINE_BRIER_SCORE = 0.25
# Probabilities are clipped to this minimum to keep the log loss finite.
_PROBABILITY_EPSILON = 1e-15


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows with a probability in [0, 1] and a 0/1 label."""
    return scores_df.filter("proba_churn BETWEEN 0 AND 1 AND true_churn IN (0, 1)")


def aggregate_confusion_counts(prediction: Column | None = None) -> dict[str, Column]:
    """Build confusion matrix aggregates. By default, scores above the threshold predict churn."""
    predicted = predicts_churn() if prediction is None else prediction
    actual = F.col("true_churn") == 1
    conditions = (
        ~actual & ~predicted,
        ~actual & predicted,
        actual & ~predicted,
        actual & predicted,
    )
    return {
        name: F.count_if(condition)
        for name, condition in zip(CONFUSION_COLUMNS, conditions, strict=True)
    }


def confusion_matrix(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn``, ``tp`` and the total ``row_count`` per group."""
    count_exprs = [
        count.alias(name) for name, count in aggregate_confusion_counts().items()
    ]
    return scores_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), *count_exprs
    )


def _build_class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    return {
        "precision_score": safe_divide(tp_col, F.expr(f"{tp_col} + {fp_col}")),
        "recall_score": safe_divide(tp_col, F.expr(f"{tp_col} + {fn_col}")),
        "f1_score": safe_divide(
            F.expr(f"2 * {tp_col}"), F.expr(f"2 * {tp_col} + {fp_col} + {fn_col}")
        ),
    }


def with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion matrix counts."""
    accuracy = safe_divide(F.expr("tp + tn"), F.expr("tn + fp + fn + tp"))
    return confusion_df.withColumns(
        {"accuracy": accuracy, **_build_class_metrics("tp", "fp", "fn")}
    )


def compute_binary_metrics(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    prediction: Column | None = None,
    bins: int = CALIBRATION_BINS,
) -> DataFrame:
    """Compute the confusion matrix and all ``METRIC_COLUMNS`` in a single pass over the scores.

    If only one class is present, ``roc_auc``, ``pr_auc`` and ``brier_score`` fall back to 0, 0 and
    0.25, while ``squared_error``, ``log_loss`` and ``ece`` are computed as usual. Rows with a null
    label contribute only to ``row_count``.
    """
    confusion_counts = aggregate_confusion_counts(prediction)
    score_counts_df = count_classes_by_score(
        scores_df,
        group_cols,
        members=F.count("*"),
        tp=confusion_counts["tp"],
        fp=confusion_counts["fp"],
    )
    labeled_count = "sum(churners + stayers)"
    squared_error_sum = "sum(churners * pow(1 - score, 2) + stayers * pow(score, 2))"
    mse = F.expr(f"try_divide({squared_error_sum}, {labeled_count})")
    calibration_gap = _sql_calibration_gap(
        "score", "churners - (churners + stayers) * score", bins
    )
    log_p_pos, log_p_neg = (
        f"ln(greatest({proba}, {_PROBABILITY_EPSILON}))"
        for proba in ("score", "1 - score")
    )
    confusion_exprs = {
        "tn": "stayers - fp",
        "fp": "fp",
        "fn": "churners - tp",
        "tp": "tp",
    }
    metrics_df = score_counts_df.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(members), 0) AS row_count"),
        *[
            F.expr(f"coalesce(sum({count}), 0) AS {name}")
            for name, count in confusion_exprs.items()
        ],
        F.coalesce(roc_area(), F.lit(0.0)).alias("roc_auc"),
        F.coalesce(average_precision(), F.lit(0.0)).alias("pr_auc"),
        F.when(has_both_classes(), mse)
        .otherwise(_BASELINE_BRIER_SCORE)
        .alias("brier_score"),
        mse.alias("squared_error"),
        F.expr(
            f"try_divide(-sum(churners * {log_p_pos} + stayers * {log_p_neg}), {labeled_count}) AS log_loss"
        ),
        F.expr(f"try_divide({calibration_gap}, {labeled_count}) AS ece"),
    )
    return with_classification_metrics(metrics_df)


def build_classification_report(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    neg_metrics = _build_class_metrics("tn", "fn", "fp")
    pos_metrics = _build_class_metrics("tp", "fp", "fn")
    neg_support = F.expr("tn + fp")
    pos_support = F.expr("fn + tp")
    total_support = F.col("row_count")
    macro_avg = {
        name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics
    }
    weighted_avg = {
        name: (neg_metrics[name] * neg_support + pos_metrics[name] * pos_support)
        / total_support
        for name in pos_metrics
    }
    accuracy = dict.fromkeys(pos_metrics, F.expr("(tp + tn) / row_count"))
    entries = [
        record(entry_name="class_0", **neg_metrics, support=neg_support),
        record(entry_name="class_1", **pos_metrics, support=pos_support),
        record(entry_name="accuracy", **accuracy, support=total_support),
        record(entry_name="macro_avg", **macro_avg, support=total_support),
        record(entry_name="weighted_avg", **weighted_avg, support=total_support),
    ]
    return confusion_matrix(scores_df, group_cols).select(
        *group_cols, explode_structs(entries)
    )


def _get_inner_bin_edges(bins: int) -> list[float]:
    return [i * (1 / bins) for i in range(1, bins)]


def _sql_calibration_gap(
    score_col: str, residual_sql: str, bins: int = CALIBRATION_BINS
) -> str:
    """Return SQL summing each left-closed bin's absolute net residual (label minus probability)."""
    edges = map(sql_double, [0.0, *_get_inner_bin_edges(bins), math.inf])
    return " + ".join(
        f"abs(sum(if({score_col} >= {lower} AND {score_col} < {upper}, {residual_sql}, 0D)))"
        for lower, upper in pairwise(edges)
    )


def compute_calibration_errors(
    scores_df: DataFrame, group_cols: Sequence[str], bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the Brier score and expected calibration error (``ece``) per group."""
    calibration_gap = _sql_calibration_gap(
        "proba_churn", "true_churn - proba_churn", bins
    )
    return scores_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.expr("avg(pow(proba_churn - true_churn, 2)) AS brier_score"),
        F.expr(f"try_divide({calibration_gap}, count(*)) AS ece"),
    )


def compute_reliability_curve(
    scores_df: DataFrame, group_cols: Sequence[str], bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean probability and observed churn rate of each non-empty, right-closed bin."""
    bin_no = bin_index("proba_churn", _get_inner_bin_edges(bins), upper_closed=True)
    return scores_df.groupBy(*group_cols, bin_no.alias("bin_no")).agg(
        F.count("*").alias("row_count"),
        F.avg("proba_churn").alias("mean_probability"),
        F.avg("true_churn").alias("churn_rate"),
    )
