"""Reporting jobs for the training run registry, which is read from ``data_dir``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.errors import DataError
from holdfast.execution import materialize
from holdfast.learning.dummy import DummyModel
from holdfast.learning.settings import NETWORK
from holdfast.operators import run_replays, run_reports, runs
from holdfast.sources.models import save_model
from holdfast.sources.registry import find_run, read_registry, load_run_model
from holdfast.sources.run_exports import read_run_export, write_run_export
from holdfast.sources.sinks import write_table
from holdfast.sources.tables import read_table
from holdfast.sources.versions import resolve_current_folder, publish_job_output

_SUMMARY_PARAMS = ("strategy", "model_type")
_SUMMARY_METRICS = (
    "f1_score",
    "test_f1_score",
    "val_f1",
    "roc_auc",
    "test_roc_auc",
    "accuracy",
    "test_accuracy",
    "precision",
    "recall",
    "pr_auc",
    "test_pr_auc",
)

logger = logging.getLogger(__name__)


def _load_runs_and_metrics(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("experiment_runs", "run_metrics")
    ]


def export_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all finished runs as one wide CSV and return their summary parameters and metrics.

    Nothing is published if no run has finished.
    """
    registry = read_registry(spark, data_dir)
    finished_runs = runs.format_run_metadata(runs.filter_finished_runs(registry.runs))
    entries = materialize(
        runs.get_run_entries(registry).join(finished_runs, "run_id", "semi")
    )
    if not finished_runs.isEmpty():
        with publish_job_output(spark, output, "run_export") as folder:
            write_run_export(finished_runs, entries, folder)
    summary_fields = {"param": _SUMMARY_PARAMS, "metric": _SUMMARY_METRICS}
    return runs.with_entry_summary(finished_runs, entries, summary_fields)


def experiment_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Publish metric summary statistics for the dummy, logistic and neural runs.

    If ``export`` is set, runs are read from the export at that location instead of the registry.
    """
    if export is None:
        registry = read_registry(spark, data_dir)
    else:
        registry = read_run_export(spark, resolve_current_folder(spark, export))
    run_counts = run_reports.count_runs_by_family(registry.runs).first()
    if not run_counts.all_runs:
        raise DataError(f"There are no runs in {export or data_dir}.")
    for family in runs.MODEL_FAMILIES:
        if not run_counts[family]:
            logger.warning("There are no finished %s runs to report on.", family)
    with publish_job_output(spark, output, "experiment_report") as folder:
        return write_table(
            run_reports.summarize_run_metrics(registry), f"{folder}/report"
        )


def recover_latest_runs(
    spark: SparkSession,
    data_dir: str,
    experiment: str | None = None,
    strategy: str | None = None,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the latest run per experiment and strategy for model recovery.

    Pass ``experiment`` (optionally with ``strategy``) or ``run_id`` to select a single run. If
    ``output`` is also set, that run's model is restored there.
    """
    all_runs = read_table(spark, data_dir, "experiment_runs")
    if not any((experiment, strategy, run_id, output)):
        return runs.get_latest_runs(all_runs)
    selected_run = find_run(all_runs, experiment, strategy, run_id)
    if output:
        model = load_run_model(spark, data_dir, run_id=selected_run.first().run_id)
        with publish_job_output(spark, output, "recovered_model") as folder:
            if isinstance(model, DummyModel):
                files.write_json(spark, f"{folder}/dummy_model.json", vars(model))
            else:
                save_model(spark, model, folder)
    return selected_run


def run_details(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return one row per parameter and final metric for all runs, or only for ``run_id``."""
    registry = read_registry(spark, data_dir)
    if run_id is not None:
        registry = registry.only(run_id)
    details = runs.get_run_entries(registry).join(registry.runs, "run_id")
    key_columns = ("run_id", "entry_kind", "entry_name")
    return details.select(
        *key_columns, "experiment_name", "run_status", "param_value", "metric_value"
    )


def experiment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the experiments with their run counts and model families."""
    return run_reports.describe_experiments(
        read_table(spark, data_dir, "experiment_runs")
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each experiment's logged learning curves by epoch across its finished runs."""
    return run_reports.compute_mean_learning_curves(
        *_load_runs_and_metrics(spark, data_dir)
    )


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best finished run per experiment by F1 and per model family by test ROC AUC."""
    return run_reports.select_best_runs(*_load_runs_and_metrics(spark, data_dir))


def overfit_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overfitting in neural runs from gaps between training, validation and test metrics."""
    return run_reports.diagnose_overfitting(*_load_runs_and_metrics(spark, data_dir))


def early_stop_replay(
    spark: SparkSession,
    data_dir: str,
    patience: int = NETWORK.patience,
    min_delta: float = NETWORK.min_delta,
) -> DataFrame:
    """Replay early stopping on each logged validation loss curve to estimate training savings."""
    loss_curves = runs.get_step_metrics(
        read_table(spark, data_dir, "run_metrics"), ["val_loss"]
    )
    return run_replays.replay_early_stopping(loss_curves, patience, min_delta)


def promotion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay promotion decisions for each experiment's finished runs, ordered by start time."""
    all_runs, metrics = _load_runs_and_metrics(spark, data_dir)
    promotion_metrics = ["test_roc_auc", "test_f1_score"]
    candidate_runs = runs.with_final_metrics(
        runs.filter_finished_runs(all_runs), metrics, promotion_metrics
    )
    return run_replays.replay_promotions(
        candidate_runs.dropna(subset=promotion_metrics)
    )


def model_card_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a JSON model card for each finished run and return the card entries."""
    registry = read_registry(spark, data_dir)
    entries = materialize(runs.get_model_card_entries(registry))
    with publish_job_output(spark, output, "model_cards") as folder:
        runs.model_cards(registry, entries).write.json(f"{folder}/model_cards")
    return entries
