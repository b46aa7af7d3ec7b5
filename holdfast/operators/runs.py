"""Query the training run registry: final metrics, lookups, exports and model cards."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import MissingInputError
from holdfast.functions.literals import sql_isin
from holdfast.functions.nested import matching_condition_names, record
from holdfast.functions.numbers import finite_or_null
from holdfast.functions.times import format_utc_timestamp
from holdfast.operators.evaluation import CONFUSION_COLUMNS, METRIC_NAMES
from holdfast.operators.ordering import first_per_key
from holdfast.policy import (
    MISCLASSIFICATION_COSTS,
    DUMMY_STRATEGIES,
    RISK_BAND_LIMITS,
    RISK_BANDS,
)

MODEL_FAMILIES = ("dummy", "mlp", "logistic")
CURVE_METRICS = ("train_loss", "val_loss", "val_f1", "val_auc")
NOT_AVAILABLE = "N/A"

# Entries of each model card section. The top_k section is matched by _TOP_K_PREFIXES instead.
MODEL_CARD_ENTRIES = {
    "primary_metrics": tuple(METRIC_NAMES.values()),
    "calibration": ("brier_score", "expected_calibration_error"),
    "confusion_matrix": CONFUSION_COLUMNS,
    "cost_analysis": (
        "total_cost",
        "optimal_threshold_cost",
        "optimal_threshold_total_cost",
    ),
    "risk_bands": tuple(
        f"{metric}_{band.lower()}"
        for metric in ("pct", "churn_rate", "capture")
        for band in RISK_BANDS
    ),
}
_TOP_K_PREFIXES = ("precision_at_", "recall_at_")


class RunTables(NamedTuple):
    """The registry tables: ``experiment_runs``, ``run_params`` and ``run_metrics``."""

    runs: DataFrame
    params: DataFrame
    metrics: DataFrame

    def only(self, run_id: str) -> "RunTables":
        """Filter all tables to one run, raising ``MissingInputError`` if it does not exist."""
        filtered = RunTables(
            *(table.filter(F.col("run_id") == run_id) for table in self)
        )
        if filtered.runs.isEmpty():
            raise MissingInputError(f"There is no run with the id {run_id!r}.")
        return filtered


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that finished successfully."""
    return runs.filter("run_status = 'FINISHED'")


def in_family(family: str) -> Column:
    """Check whether a run's experiment name contains ``family``, ignoring ASCII case."""
    return F.col("experiment_name").rlike(f"(?i){family}")


def _last_logged_value(*order_cols: str) -> Column:
    """Aggregate to the last logged value, breaking ties by the largest finite value."""
    value = finite_or_null(F.col("metric_value")).alias("value")
    return F.max(F.struct(*order_cols, value))["value"].alias("metric_value")


def get_step_metrics(metrics: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the latest value per step of the named metrics, or null if missing or non-finite."""
    selected_metrics = metrics.filter(sql_isin("metric_name", names))
    return selected_metrics.groupBy("run_id", "metric_name", "step_no").agg(
        _last_logged_value("logged_ms")
    )


def get_final_metrics(
    metrics: DataFrame, names: Iterable[str] | None = None
) -> DataFrame:
    """Return the last step's value per run and metric, dropping null or non-finite results."""
    if names is not None:
        metrics = metrics.filter(sql_isin("metric_name", names))
    final_metrics = metrics.groupBy("run_id", "metric_name").agg(
        _last_logged_value("step_no", "logged_ms")
    )
    return final_metrics.filter("metric_value IS NOT NULL")


def with_final_metrics(
    runs: DataFrame, metrics: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add each named metric's final value as a column, dropping runs that have none of them."""
    columns = [
        F.expr(f"max(if(metric_name = '{name}', metric_value, NULL)) AS `{name}`")
        for name in names
    ]
    return runs.join(
        get_final_metrics(metrics, names).groupBy("run_id").agg(*columns), "run_id"
    )


def with_param(runs: DataFrame, params: DataFrame, name: str) -> DataFrame:
    """Add one parameter as a column, null for runs that lack it."""
    values = params.filter(F.col("param_name") == name)
    return runs.join(
        values.select("run_id", F.col("param_value").alias(name)), "run_id", "left"
    )


def get_run_entries(registry: RunTables) -> DataFrame:
    """Union each run's parameters and final metrics, keyed by ``entry_kind`` and ``entry_name``."""
    params = registry.params.selectExpr(
        "run_id", "'param' AS entry_kind", "param_name AS entry_name", "param_value"
    )
    metrics = get_final_metrics(registry.metrics).selectExpr(
        "run_id", "'metric' AS entry_kind", "metric_name AS entry_name", "metric_value"
    )
    return params.unionByName(metrics, allowMissingColumns=True)


def format_run_metadata(runs: DataFrame) -> DataFrame:
    """Format each run's ID, experiment, name and start time for export."""
    return runs.select(
        "run_id",
        "experiment_name",
        F.coalesce("run_name", F.lit(NOT_AVAILABLE)).alias("run_name"),
        F.coalesce(format_utc_timestamp("start_ms"), F.lit(NOT_AVAILABLE)).alias(
            "start_time"
        ),
    )


def with_entry_summary(
    runs: DataFrame, entries: DataFrame, names_by_kind: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add each run's entry counts by kind and a ``KIND_NAME`` column for each requested entry."""
    counts = {
        f"{kind}_count": f"count_if(entry_kind = '{kind}')" for kind in names_by_kind
    }
    values = {
        f"{kind}_{name}": f"max(if(entry_name = '{name}', {kind}_value, NULL))"
        for kind in names_by_kind
        for name in names_by_kind[kind]
    }
    columns = (
        F.expr(agg_sql).alias(name) for name, agg_sql in (counts | values).items()
    )
    summary_df = entries.groupBy("run_id").agg(*columns)
    return runs.join(summary_df, "run_id", "left").fillna(0, list(counts))


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run per experiment, and also per strategy for dummy experiments."""
    strategies = [
        F.when(
            in_family("dummy") & (F.col("run_name") == f"dummy_{strategy}"), strategy
        )
        for strategy in DUMMY_STRATEGIES
    ]
    candidates = runs.select(
        "experiment_name",
        F.explode(F.array(F.lit("latest"), *strategies)).alias("selector"),
        "run_id",
        "run_name",
        "run_status",
        "start_ms",
    ).filter("selector IS NOT NULL")
    newest_first = [F.isnull("start_ms"), F.bitwise_not("start_ms"), "run_id"]
    return first_per_key(candidates, ["experiment_name", "selector"], newest_first)


def _get_versioned_runs(registry: RunTables) -> DataFrame:
    runs = with_param(
        filter_finished_runs(registry.runs), registry.params, "dataset_version"
    )
    return runs.fillna({"dataset_version": "unknown"})


def get_model_card_entries(registry: RunTables) -> DataFrame:
    """Return the model card metrics for each finished run.

    An unprefixed metric takes precedence over its ``test_`` counterpart.
    """
    section_filters = {
        name: sql_isin("entry_name", names)
        for name, names in MODEL_CARD_ENTRIES.items()
    }
    section_filters["top_k"] = " OR ".join(
        f"startswith(entry_name, '{p}')" for p in _TOP_K_PREFIXES
    )
    entry_name = F.expr(
        "if(startswith(metric_name, 'test_'), substr(metric_name, 6), metric_name)"
    )
    card_metrics = registry.metrics.withColumn("entry_name", entry_name).filter(
        " OR ".join(section_filters.values())
    )
    return (
        get_final_metrics(card_metrics)
        .groupBy("run_id", entry_name.alias("entry_name"))
        .agg(F.min_by("metric_value", F.length("metric_name")).alias("entry_value"))
        .join(_get_versioned_runs(registry), "run_id")
        .withColumn(
            "card_section", F.explode(matching_condition_names(section_filters))
        )
        .select(
            "run_id", "card_section", "entry_name", "entry_value", "dataset_version"
        )
    )


def model_cards(registry: RunTables, entries: DataFrame) -> DataFrame:
    """Build one nested model card per finished run from :func:`get_model_card_entries`.

    Empty sections are omitted.
    """
    sections = (
        entries.groupBy("run_id", "card_section")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(entry_name, entry_value))) AS figures"
            )
        )
        .groupBy("run_id")
        .agg(
            F.expr(
                "collect_list(struct(card_section, map_from_entries(figures))) AS sections"
            )
        )
    )
    medium_threshold, high_threshold = RISK_BAND_LIMITS
    cards = _get_versioned_runs(registry).join(sections, "run_id", "left")
    return cards.select(
        "run_id",
        "experiment_name",
        "run_name",
        "dataset_version",
        record(**vars(MISCLASSIFICATION_COSTS)).alias("unit_costs"),
        record(medium_from=medium_threshold, high_from=high_threshold).alias(
            "risk_band_limits"
        ),
        F.map_from_entries("sections").alias("sections"),
    )
