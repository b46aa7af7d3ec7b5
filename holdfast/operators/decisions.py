"""Cost-based decision analysis: misclassification costs, threshold sweeps and risk bands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_double
from holdfast.functions.nested import record
from holdfast.functions.numbers import bin_index, safe_divide
from holdfast.operators.evaluation import RATE_COLUMNS, with_classification_metrics
from holdfast.operators.ordering import first_per_key
from holdfast.policy import (
    MISCLASSIFICATION_COSTS,
    RISK_BAND_LIMITS,
    RISK_BANDS,
    SWEEP_THRESHOLDS,
    MisclassificationCosts,
    validate_band_limits,
)

COST_COLUMNS = ("cost_false_negatives", "cost_false_positives", "total_cost")


def with_costs(
    confusion_df: DataFrame, costs: MisclassificationCosts = MISCLASSIFICATION_COSTS
) -> DataFrame:
    """Add misclassification costs and true-positive savings to confusion matrix counts."""
    fn_cost = f"fn * {costs.false_negative}"
    fp_cost = f"fp * {costs.false_positive}"
    return confusion_df.selectExpr(
        "*",
        f"{fn_cost} AS cost_false_negatives",
        f"{fp_cost} AS cost_false_positives",
        f"{fn_cost} + {fp_cost} AS total_cost",
        f"try_divide({fn_cost} + {fp_cost}, tn + fp + fn + tp) AS normalized_cost",
        f"tp * {costs.false_negative} AS savings_vs_no_action",
    )


def sweep_thresholds(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    costs: MisclassificationCosts = MISCLASSIFICATION_COSTS,
) -> DataFrame:
    """Compute error counts, metrics and costs per threshold, predicting churn at or above it.

    Scores are scanned once and aggregated by the number of thresholds they reach, so only the
    aggregates are exploded per threshold. Thresholds are compared at full precision and rounded to
    two decimals in the output.
    """
    sorted_thresholds = sorted(thresholds)
    threshold_structs = ", ".join(
        f"struct({threshold_no} AS threshold_no, {sql_double(round(threshold, 2))} AS threshold, "
        f"{sorted_thresholds.index(threshold)} AS lower_ones)"
        for threshold_no, threshold in enumerate(thresholds)
    )
    confusion_df = (
        scores_df.groupBy(
            *group_cols,
            bin_index("proba_churn", sorted_thresholds, upper_closed=False).alias(
                "reached"
            ),
        )
        .agg(
            F.sum("true_churn").alias("churners"),
            F.expr("sum(1 - true_churn) AS stayers"),
        )
        .selectExpr("*", f"inline(array({threshold_structs}))")
        .groupBy(*group_cols, "threshold_no", "threshold")
        .agg(
            F.expr("sum(if(reached > lower_ones, 0, stayers)) AS tn"),
            F.expr("sum(if(reached > lower_ones, stayers, 0)) AS fp"),
            F.expr("sum(if(reached > lower_ones, 0, churners)) AS fn"),
            F.expr("sum(if(reached > lower_ones, churners, 0)) AS tp"),
        )
    )
    return with_costs(with_classification_metrics(confusion_df), costs).selectExpr(
        *group_cols,
        "threshold_no",
        "threshold",
        "fp AS false_positives",
        "fn AS false_negatives",
        *RATE_COLUMNS,
        *COST_COLUMNS,
    )


def select_min_cost_thresholds(
    sweep_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the lowest-cost threshold per group, breaking ties by lowest ``threshold_no``."""
    return first_per_key(sweep_df, group_cols, ["total_cost", "threshold_no"]).select(
        *group_cols,
        "threshold",
        "total_cost",
        "false_negatives",
        "false_positives",
        *RATE_COLUMNS[1:],
    )


def describe_risk_bands(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    limits: Sequence[float] = RISK_BAND_LIMITS,
) -> DataFrame:
    """Compute the size, churn rate and churn capture rate of all three risk bands."""
    limits, bands = validate_band_limits(limits), []
    for band_no, name in enumerate(RISK_BANDS):
        row_count = F.expr(f"count_if(band_no = {band_no})")
        churn_count = F.expr(f"count_if(band_no = {band_no} AND true_churn = 1)")
        cumulative_churn_count = F.expr(
            f"count_if(band_no >= {band_no} AND true_churn = 1)"
        )
        bands.append(
            record(
                risk_band=name,
                row_count=row_count,
                row_share=safe_divide(row_count, F.count("*")),
                churn_rate=safe_divide(churn_count, row_count),
                capture_rate=safe_divide(churn_count, F.sum("true_churn")),
                cumulative_capture=safe_divide(
                    cumulative_churn_count, F.sum("true_churn")
                ),
            )
        )
    banded_df = scores_df.withColumn(
        "band_no", bin_index("proba_churn", limits, upper_closed=False)
    )
    return (
        banded_df.groupBy(*group_cols)
        .agg(F.array(*bands).alias("bands"))
        .select(*group_cols, F.inline("bands"))
    )
