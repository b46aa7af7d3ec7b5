"""Train challenger models and evaluate them against the quality goals."""

import operator

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.execution import materialize, run_concurrently
from holdfast.learning.assessment import named_quality
from holdfast.learning.challengers import (
    MODEL_NAMES,
    Challengers,
    TreeSettings,
    fit_challengers,
)
from holdfast.learning.settings import NETWORK, NetworkSettings
from holdfast.operators.cleaning import filter_clean_complete_customers
from holdfast.operators.evaluation import compute_binary_metrics
from holdfast.operators.ranking import compute_top_k_metrics
from holdfast.plans.tracking import training_job
from holdfast.sources.models import load_model
from holdfast.sources.registry import Run
from holdfast.sources.tables import read_table_with_inferred_schema
from holdfast.sources.versions import resolve_current_folder

CHALLENGER_EXPERIMENT = "churn-challengers"

# Metric thresholds that a challenger should meet on the test set.
QUALITY_GOALS = {
    "roc_auc": (operator.gt, 0.85),
    "pr_auc": (operator.gt, 0.65),
    "f1_score": (operator.gt, 0.62),
    "brier_score": (operator.lt, 0.13),
    "precision_at_100": (operator.gt, 0.75),
}


def train_challengers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    registry_dir: str | None = None,
    experiment: str = CHALLENGER_EXPERIMENT,
    settings: NetworkSettings = NETWORK,
    tree_settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train the logistic, MLP, gradient-boosted and blended models, and score the test set.

    Each model is logged as a run, and ``goals.json`` records which quality goals it meets.
    :func:`load_challengers` loads all four from ``output``.
    """
    runs = {name: Run(experiment, name, {"model_type": name}) for name in MODEL_NAMES}
    with training_job(spark, list(runs.values()), output, registry_dir) as job:
        raw_df = read_table_with_inferred_schema(spark, data_dir, "subscribers")
        split = job.split(
            raw_df, filter_clean_complete_customers(raw_df), settings.seed
        )
        models, network = fit_challengers(split, settings, tree_settings)
        output_cols = [
            "customer_id",
            "true_churn",
            *(f"proba_{name}" for name in MODEL_NAMES),
        ]
        scores_df = materialize(models.score(split.test).select("row_no", *output_cols))

        blend_params = {"mlp_weight": models.mlp_weight}
        path_params = {"challengers_path": files.qualify_path(spark, job.folder)}
        runs["boosted"].params.update(vars(tree_settings) | path_params)
        runs["blend"].params.update(blend_params | path_params)
        metrics_by_model, *_ = run_concurrently(
            spark,
            lambda: _compute_test_metrics(scores_df),
            lambda: job.keep_model(
                runs["logistic"], models.logistic, f"{job.folder}/logistic"
            ),
            lambda: job.keep_network(runs["mlp"], network, f"{job.folder}/mlp"),
            lambda: models.boosted.save(f"{job.folder}/boosted"),
        )
        for name, metrics in metrics_by_model.items():
            runs[name].log(
                {f"test_{metric}": value for metric, value in metrics.items()}
            )
        goal_results = {
            name: _check_quality_goals(metrics_by_model[name]) for name in MODEL_NAMES
        }
        files.write_json(spark, f"{job.folder}/blend.json", blend_params)
        files.write_json(spark, f"{job.folder}/goals.json", goal_results)
    return scores_df.select(*output_cols, F.lit(models.mlp_weight).alias("mlp_weight"))


def load_challengers(spark: SparkSession, output: str) -> Challengers:
    """Load the models that :func:`train_challengers` published under ``output``."""
    folder = resolve_current_folder(spark, output)
    blend_path = files.require_path(
        spark, f"{folder}/blend.json", "the challenger models"
    )
    return Challengers(
        load_model(spark, f"{folder}/logistic"),
        load_model(spark, f"{folder}/mlp"),
        GBTClassificationModel.load(f"{folder}/boosted"),
        spark.read.schema("mlp_weight double")
        .json(blend_path, multiLine=True)
        .first()
        .mlp_weight,
    )


def _compute_test_metrics(scores_df: DataFrame) -> dict[str, dict[str, float]]:
    map_entries = ", ".join(f"'{name}', proba_{name}" for name in MODEL_NAMES)
    unpivot_expr = f"explode(map({map_entries})) AS (model_name, proba_churn)"
    unpivoted_df = scores_df.selectExpr("row_no", "true_churn", unpivot_expr)
    top_k_df = compute_top_k_metrics(
        unpivoted_df, ["model_name"], "row_no", counts=[100], percentages=[]
    )
    precision_by_model = dict(
        top_k_df.select("model_name", "precision_score").collect()
    )
    return {
        row.model_name: named_quality(row)
        | {"precision_at_100": precision_by_model[row.model_name]}
        for row in compute_binary_metrics(unpivoted_df, ["model_name"]).collect()
    }


def _check_quality_goals(metrics: dict[str, float]) -> dict[str, dict]:
    return {
        name: {
            "value": metrics[name],
            "goal": goal,
            "is_met": compare(metrics[name], goal),
        }
        for name, (compare, goal) in QUALITY_GOALS.items()
    }
