"""A single, resumable entry point that runs the training jobs against a shared registry."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.runs import filter_finished_runs, with_final_metrics, with_param
from holdfast.plans import training
from holdfast.plans.selection import compare_models
from holdfast.plans.tracking import dataset_version
from holdfast.sources.registry import has_registry, read_registry
from holdfast.sources.tables import read_table_with_inferred_schema
from holdfast.sources.versions import Versions, resolve_output_location

_STAGES = {
    training.DUMMY_EXPERIMENT: training.train_dummy_baselines,
    training.MLP_EXPERIMENT: training.train_mlp,
    training.LOGISTIC_EXPERIMENT: training.train_logistic,
}


def train_all_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every training job in order, compare the models, and return the recorded runs.

    The job stops at the first failed stage. A rerun with the same data and ``output`` skips
    completed stages.
    """
    location = resolve_output_location(spark, output, "training")
    registry_dir = f"{location}/registry"
    version = dataset_version(
        read_table_with_inferred_schema(spark, data_dir, "subscribers")
    )

    completed_stages = set()
    if has_registry(spark, registry_dir):
        stages_df = (
            _read_finished_runs(spark, registry_dir, version)
            .select("stage_no")
            .distinct()
        )
        completed_stages = {stage_no for (stage_no,) in stages_df.collect()}
    for stage_no, (experiment, train_fn) in enumerate(_STAGES.items(), start=1):
        if stage_no not in completed_stages:
            train_fn(spark, data_dir, f"{location}/{experiment}", registry_dir)

    report_dir = f"{location}/comparison/{version}"
    if not Versions(spark, report_dir).folder():
        compare_models(spark, data_dir, report_dir)
    return _read_finished_runs(spark, registry_dir, version)


def _read_finished_runs(
    spark: SparkSession, registry_dir: str, version: str
) -> DataFrame:
    registry = read_registry(spark, registry_dir)
    runs = with_param(
        filter_finished_runs(registry.runs), registry.params, "dataset_version"
    )
    suite_runs = runs.filter(
        f"dataset_version = '{version}' AND experiment_name IN {tuple(_STAGES)}"
    )
    metric_names = ["roc_auc", "f1_score", "test_roc_auc", "test_f1_score"]
    return with_final_metrics(suite_runs, registry.metrics, metric_names).selectExpr(
        "run_name AS model_name",
        f"int(array_position(array{tuple(_STAGES)}, experiment_name)) AS stage_no",
        "run_status",
        "run_id",
        "dataset_version",
        "coalesce(test_roc_auc, roc_auc) AS roc_auc",
        "coalesce(test_f1_score, f1_score) AS f1_score",
    )
