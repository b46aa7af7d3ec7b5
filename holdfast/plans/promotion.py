"""Monthly model retraining and promotion.

``output/current`` holds one version for every model that has been current, each with its drift
baseline. It can be passed to other jobs as ``model_dir`` and ``baseline_dir``.
"""

from datetime import date
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.errors import DataError, MissingInputError
from holdfast.execution import Stage, materialize, create_small_dataframe
from holdfast.functions.grades import overfitting_level, predicts_churn
from holdfast.learning import assessment
from holdfast.learning.model import ChurnModel
from holdfast.learning.settings import NETWORK, NetworkSettings
from holdfast.operators.baseline import compute_feature_distributions
from holdfast.operators.cleaning import filter_clean_complete_customers
from holdfast.operators.drift import compute_max_split_psi
from holdfast.operators.evaluation import CONFUSION_COLUMNS, compute_binary_metrics
from holdfast.operators.extracts import get_latest_lines, parse_lines
from holdfast.operators.splitting import Split
from holdfast.plans.tracking import model_location, training_job
from holdfast.policy import PSI_MODERATE
from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.sources.baselines import publish_baseline
from holdfast.sources.deliveries import list_extract_months, read_deliveries
from holdfast.sources.models import load_model, save_model
from holdfast.sources.registry import Run
from holdfast.sources.tables import read_table, get_table_path
from holdfast.sources.versions import Versions

RETRAINING_EXPERIMENT = "churn-mlp-retraining"
RECENT_MONTHS = 3

_DECISION_SCHEMA = """
    labelled_rows bigint, test_rows bigint, new_roc_auc double, stored_roc_auc double,
    new_f1 double, stored_f1 double, split_psi double, promoted boolean"""
_SPLIT_METRICS_SCHEMA = """
    split_name string, row_count bigint, tn bigint, fp bigint, fn bigint, tp bigint,
    f1_score double, roc_auc double, log_loss double, auc_gap double, loss_gap double"""


class _RetrainingResult(NamedTuple):
    decision: DataFrame
    overfit_check: DataFrame


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    months: int = RECENT_MONTHS,
    settings: NetworkSettings = NETWORK,
) -> DataFrame:
    """Retrain on the latest months of extracts and promote the new model if it is no worse.

    Promotion requires test ROC AUC and F1 at least equal to the current model's, and a train/test
    PSI below ``PSI_MODERATE``. Until the first promotion, the current model is in ``data_dir``.
    """
    return _retrain(spark, data_dir, output, csv_folder, months, settings).decision


def retrain_overfit_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    months: int = RECENT_MONTHS,
    settings: NetworkSettings = NETWORK,
) -> DataFrame:
    """Run the same workflow as ``retrain_and_promote`` and return the overfitting report.

    The train/test metric gaps and their diagnosis are recorded with every promotion decision,
    but do not affect it.
    """
    return _retrain(spark, data_dir, output, csv_folder, months, settings).overfit_check


def _retrain(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    csv_folder: str | None,
    months: int,
    settings: NetworkSettings,
) -> _RetrainingResult:
    location = model_location(spark, output, "retraining")
    model_store = Versions(spark, f"{location}/current")
    run = Run(RETRAINING_EXPERIMENT, "mlp", {"model_type": "mlp", "months": months})
    with training_job(
        spark, [run], f"{location}/candidates", f"{location}/registry"
    ) as job:
        stored_model = load_model(spark, model_store.folder() or data_dir)
        recent_customers = _load_recent_customers(
            spark, data_dir, csv_folder, months, job.stage
        )
        split = job.split(
            recent_customers,
            filter_clean_complete_customers(recent_customers),
            settings.seed,
        )
        (network,) = assessment.fit_networks(split, assessment.NO_FOLD, settings)

        stored_metrics, new_metrics, train_metrics = _evaluate_models(
            split, network.model, stored_model
        )
        psi = compute_max_split_psi(split.train, split.test)
        is_no_worse = (
            new_metrics.roc_auc >= stored_metrics.roc_auc
            and new_metrics.f1_score >= stored_metrics.f1_score
        )
        promoted = is_no_worse and psi < PSI_MODERATE
        row_counts = (split.train_rows + split.test_rows, split.test_rows)
        promotion_metrics = (
            new_metrics.roc_auc,
            stored_metrics.roc_auc,
            new_metrics.f1_score,
            stored_metrics.f1_score,
            psi,
        )
        decision = create_small_dataframe(
            spark, [(*row_counts, *promotion_metrics, promoted)], _DECISION_SCHEMA
        )
        overfit_report = _build_overfit_report(spark, train_metrics, new_metrics)
        diagnostics = (
            overfit_report.select("auc_gap", "loss_gap", "diagnosis").first().asDict()
        )

        run.params.update(promoted=promoted, diagnosis=diagnostics["diagnosis"])
        run.log(
            {
                "split_psi": psi,
                "auc_gap": diagnostics["auc_gap"],
                "loss_gap": diagnostics["loss_gap"],
            }
        )
        for row in (stored_metrics, new_metrics, train_metrics):
            prefix = f"{row.split_name}_"
            run.log(
                assessment.named_quality(row, prefix)
                | {f"{prefix}log_loss": row.log_loss}
            )
        job.keep_network(run, network)
        files.write_json(
            spark,
            f"{job.folder}/decision.json",
            decision.first().asDict() | diagnostics,
        )
        if promoted:
            if not model_store.folder():
                _promote_model(model_store, data_dir)
            with model_store.publish() as folder:
                save_model(spark, network.model, folder)
                publish_baseline(
                    materialize(compute_feature_distributions(recent_customers)), folder
                )
    return _RetrainingResult(decision, overfit_report)


def roll_back(spark: SparkSession, output: str) -> str:
    """Revert the last change to the current model under a retraining job's ``output``.

    Republishes the previous model and baseline as a new version and returns its folder.
    """
    model_store = Versions(spark, f"{output}/current")
    for _, previous_dir in islice(model_store.newest_first(), 1, 2):
        return _promote_model(model_store, previous_dir)
    raise MissingInputError(f"There is no earlier model under {model_store.root}.")


def _promote_model(model_store: Versions, source_dir: str) -> str:
    spark = model_store.spark
    with model_store.publish() as folder:
        save_model(spark, load_model(spark, source_dir), folder)
        if files.exists(spark, get_table_path(source_dir, "drift_baseline")):
            baseline = read_table(spark, source_dir, "drift_baseline")
            baseline.write.parquet(get_table_path(folder, "drift_baseline"))
    return folder


def _load_recent_customers(
    spark: SparkSession,
    data_dir: str,
    csv_folder: str | None,
    months: int,
    stage: Stage,
) -> DataFrame:
    """Return each customer's latest valid record within a window of ``months`` calendar months.

    The window ends with the latest month that has a valid record. That is nearly always the
    latest extract month, so extracts older than the window are not read at all.
    """
    for end_month in list_extract_months(spark, data_dir, csv_folder):
        start_year, month_index = divmod(
            max(end_month.year * 12 + end_month.month - months, 12), 12
        )
        lines = read_deliveries(
            spark, data_dir, csv_folder, since=date(start_year, month_index + 1, 1)
        )
        valid_df = stage(
            parse_lines(lines).filter("verdict = 'sound'").drop("line_text")
        )
        if not valid_df.filter(F.col("extract_date") >= end_month).isEmpty():
            return stage(get_latest_lines(valid_df).select(*CUSTOMER_COLUMNS))
    raise DataError("There are no sound lines in the extracts.")


def _evaluate_models(
    split: Split, new_model: ChurnModel, stored_model: ChurnModel
) -> list[Row]:
    """Return the stored model's test metrics, then the new model's test and training metrics."""
    scores = split.rows.select(
        "split_name", "true_churn", new_model.probability().alias("proba_churn")
    )
    scores = scores.union(
        split.test.select(F.lit("stored"), "true_churn", stored_model.probability())
    )
    return sorted(
        compute_binary_metrics(
            scores, ["split_name"], predicts_churn(inclusive=True)
        ).collect()
    )


def _build_overfit_report(spark: SparkSession, train: Row, test: Row) -> DataFrame:
    gaps = train.roc_auc - test.roc_auc, test.log_loss - train.log_loss
    report_columns = (
        "split_name",
        "row_count",
        *CONFUSION_COLUMNS,
        "f1_score",
        "roc_auc",
        "log_loss",
    )
    rows = [(*(row[name] for name in report_columns), *gaps) for row in (train, test)]
    metrics_df = create_small_dataframe(spark, rows, _SPLIT_METRICS_SCHEMA)
    return metrics_df.withColumn("diagnosis", overfitting_level("auc_gap", "loss_gap"))
