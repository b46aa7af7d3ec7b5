"""Summary statistics for the finished runs in a registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.grades import overfitting_level
from holdfast.functions.nested import explode_structs, record
from holdfast.operators.evaluation import METRIC_NAMES
from holdfast.operators.ordering import first_per_key
from holdfast.operators.quantiles import MEDIAN, summarize_values
from holdfast.operators.runs import (
    CURVE_METRICS,
    MODEL_FAMILIES,
    NOT_AVAILABLE,
    RunTables,
    get_final_metrics,
    filter_finished_runs,
    in_family,
    get_step_metrics,
    with_final_metrics,
    with_param,
)

_BASE_METRICS = tuple(METRIC_NAMES.values())
_TEST_METRICS = tuple(f"test_{name}" for name in _BASE_METRICS)
_FOLD_METRICS = tuple(
    f"cv_{name}_{stat}"
    for name in ("accuracy", "f1", "precision", "recall", "roc_auc")
    for stat in ("mean", "std")
)
# Cross-validated F1 has been logged under two names; the second is a fallback for the first.
_METRIC_FALLBACKS = {"cv_f1_mean": "cv_f1_score_mean", "cv_f1_std": "cv_f1_score_std"}


def count_runs_by_family(runs: DataFrame) -> DataFrame:
    """Return one row with the total run count and the finished run count per model family."""
    is_finished = F.col("run_status") == "FINISHED"
    counts = [
        F.count_if(is_finished & in_family(name)).alias(name) for name in MODEL_FAMILIES
    ]
    return runs.agg(F.count("*").alias("all_runs"), *counts)


def describe_experiments(runs: DataFrame) -> DataFrame:
    """Summarize each experiment's model families, run counts by status and start time range."""
    families = F.array(*[F.when(in_family(name), name) for name in MODEL_FAMILIES])
    return runs.groupBy("experiment_name").agg(
        F.array_compact(families).alias("families"),
        F.count("*").alias("run_count"),
        F.expr("count_if(run_status = 'FINISHED') AS finished_runs"),
        F.expr("count_if(run_status IN ('FAILED', 'KILLED')) AS stopped_runs"),
        F.min("start_ms").alias("first_start_ms"),
        F.max("start_ms").alias("last_start_ms"),
    )


def compute_mean_learning_curves(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each learning curve per experiment and epoch.

    Each epoch includes only the finished runs that reached it.
    """
    steps = get_step_metrics(metrics, CURVE_METRICS).filter("metric_value IS NOT NULL")
    return (
        steps.join(filter_finished_runs(runs), "run_id")
        .groupBy("experiment_name", "metric_name", "step_no")
        .agg(
            F.count("*").alias("run_count"),
            F.avg("metric_value").alias("mean_value"),
            F.stddev_pop("metric_value").alias("std_value"),
        )
    )


def summarize_run_metrics(registry: RunTables) -> DataFrame:
    """Summarize metrics for dummy strategies, test evaluations and logistic cross-validation."""
    names = [
        *_BASE_METRICS,
        *_TEST_METRICS,
        *_FOLD_METRICS,
        *_METRIC_FALLBACKS.values(),
    ]
    runs = with_param(filter_finished_runs(registry.runs), registry.params, "strategy")
    runs = with_final_metrics(runs, registry.metrics, names)
    runs = runs.withColumns(
        {
            name: F.coalesce(name, fallback)
            for name, fallback in _METRIC_FALLBACKS.items()
        }
    )

    def sql_metric_map(metrics: Sequence[str]) -> str:
        return "map({})".format(", ".join(f"'{name}', `{name}`" for name in metrics))

    has_test_auc = F.isnotnull("test_roc_auc")
    groups = [
        ("dummy", F.when(in_family("dummy"), F.col("strategy")), _BASE_METRICS),
        ("test", F.when(in_family("mlp") & has_test_auc, "mlp"), _TEST_METRICS),
        (
            "test",
            F.when(in_family("logistic") & has_test_auc, "logistic"),
            _TEST_METRICS,
        ),
        ("cv", F.when(in_family("logistic"), "logistic"), _FOLD_METRICS),
    ]
    exploded_groups = explode_structs(
        record(
            report_section=section,
            group_name=group,
            figures=F.expr(sql_metric_map(metrics)),
        )
        for section, group, metrics in groups
    )
    values = (
        runs.select(exploded_groups)
        .filter("group_name IS NOT NULL")
        .selectExpr(
            "report_section", "group_name", "explode(figures) AS (metric_name, value)"
        )
        .filter("value IS NOT NULL")
    )
    group_cols = ["report_section", "group_name", "metric_name"]
    return summarize_values(values, group_cols, MEDIAN).selectExpr(
        *group_cols,
        "value_count AS run_count",
        "mean_value",
        "if(value_count > 1, population_std, NULL) AS std_value",
        "min_value",
        "median_value",
        "max_value",
    )


def select_best_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Select the best finished run per experiment by F1, and per trained family by test ROC AUC."""
    is_auc = F.col("metric_name") == "test_roc_auc"
    experiment = F.when(~is_auc, F.col("experiment_name"))
    scopes = [record(scope_kind="experiment", scope_name=experiment)]
    scopes += [
        record(scope_kind="family", scope_name=F.when(is_auc & in_family(name), name))
        for name in ("mlp", "logistic")
    ]
    candidates = (
        filter_finished_runs(runs)
        .fillna({"run_name": NOT_AVAILABLE})
        .join(
            get_final_metrics(metrics, ["f1_score", "test_f1_score", "test_roc_auc"]),
            "run_id",
        )
        .select(
            explode_structs(scopes), "metric_name", "run_id", "run_name", "metric_value"
        )
        .filter("scope_name IS NOT NULL")
    )
    is_fallback = F.col("metric_name") == "test_f1_score"
    order_cols = [is_fallback, F.negative("metric_value"), "run_id"]
    return first_per_key(candidates, ["scope_kind", "scope_name"], order_cols)


def diagnose_overfitting(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Grade MLP overfitting from train/validation/test gaps, per experiment and overall."""
    names = ["train_loss", "val_loss", "val_auc", "test_roc_auc"]
    scopes = [
        record(scope_kind="experiment", scope_name=F.col("experiment_name")),
        record(scope_kind="family", scope_name="mlp"),
    ]
    return (
        with_final_metrics(
            filter_finished_runs(runs).filter(in_family("mlp")), metrics, names
        )
        .filter("test_roc_auc IS NOT NULL")
        .select(explode_structs(scopes), *names)
        .groupBy("scope_kind", "scope_name")
        .agg(
            F.count("*").alias("run_count"),
            F.avg("train_loss").alias("train_loss_mean"),
            F.avg("val_loss").alias("val_loss_mean"),
            F.expr("avg(val_loss - train_loss) AS loss_gap_mean"),
            F.expr("stddev_pop(val_loss - train_loss) AS loss_gap_std"),
            F.expr("avg(val_auc - test_roc_auc) AS auc_gap_mean"),
            F.expr("stddev_pop(val_auc - test_roc_auc) AS auc_gap_std"),
        )
        .withColumn("diagnosis", overfitting_level("auc_gap_mean", "loss_gap_mean"))
    )
