"""Model comparison. The input has one row of performance and cost metrics per model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.decisions import COST_COLUMNS
from holdfast.operators.evaluation import METRIC_NAMES

_COMPARISON_METRICS = {
    **METRIC_NAMES,
    **{name: name for name in (*COST_COLUMNS, "normalized_cost")},
    "tn": "true_negatives",
    "fp": "false_positives",
    "fn": "false_negatives",
    "tp": "true_positives",
}


def pivot_metrics_by_model(metrics_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot to one row per metric and one column per model, with nulls for missing models."""
    values = F.expr(
        f"array({', '.join(f'double({column})' for column in _COMPARISON_METRICS)})"
    )
    metrics_by_model = metrics_df.agg(
        *[
            F.first(
                F.when(F.col("model_name") == model, values), ignorenulls=True
            ).alias(model)
            for model in models
        ]
    )
    metric_names = F.posexplode(F.lit(list(_COMPARISON_METRICS.values()))).alias(
        "metric_no", "metric_name"
    )
    return metrics_by_model.select(metric_names, "*").select(
        "metric_name",
        *[F.get(f"`{model}`", "metric_no").alias(model) for model in models],
    )


def recommend_best_model(metrics_df: DataFrame) -> DataFrame:
    """Return one row with the best model by ROC AUC, F1 and cost, recommending mlp or logistic.

    The MLP is harder to operate and interpret, so it must be better on both ROC AUC and cost.
    Models evaluated on only one class are excluded.
    """

    def get_metric(model: str, column: str) -> Column:
        return F.expr(f"max({column}) FILTER (WHERE model_name = '{model}')")

    mlp_has_higher_auc = get_metric("mlp", "roc_auc") > get_metric(
        "logistic", "roc_auc"
    )
    mlp_has_lower_cost = get_metric("mlp", "normalized_cost") < get_metric(
        "logistic", "normalized_cost"
    )
    recommendation = (
        F.when(mlp_has_higher_auc.isNull(), "insufficient")
        .when(mlp_has_higher_auc & mlp_has_lower_cost, "mlp")
        .when(~mlp_has_higher_auc & ~mlp_has_lower_cost, "logistic")
        .otherwise("case_by_case")
    )
    return metrics_df.filter("tp + fn > 0 AND tn + fp > 0").agg(
        F.expr("min_by(model_name, struct(-roc_auc, model_name)) AS best_roc_model"),
        F.max("roc_auc").alias("best_roc_auc"),
        F.expr("min_by(model_name, struct(-f1_score, model_name)) AS best_f1_model"),
        F.max("f1_score").alias("best_f1_score"),
        F.expr(
            "min_by(model_name, struct(normalized_cost, model_name)) AS cheapest_model"
        ),
        F.min("normalized_cost").alias("lowest_cost_per_row"),
        recommendation.alias("recommendation"),
    )
