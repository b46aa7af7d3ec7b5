"""Monthly customer and churn risk history built from billing office extracts.

A *snapshot* is a customer's latest valid line among the extracts of one calendar month. The model
is loaded from ``data_dir`` unless ``model_dir`` points to a saved or promoted model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import map_concurrently, materialize, staging
from holdfast.functions.grades import risk_band
from holdfast.functions.times import utc_day, utc_midnight
from holdfast.operators import decisions, evaluation, ranking
from holdfast.operators.cleaning import filter_clean_complete_customers
from holdfast.operators.extracts import REJECTION_COLUMNS, validate_data_lines
from holdfast.operators.history import (
    IS_NOT_CHURNED,
    compute_churn_associations,
    get_adjacent_month_value,
    build_monthly_snapshots,
)
from holdfast.operators.scoring import (
    RANKED_DECIMALS,
    get_rejected_customers,
    score_customers,
)
from holdfast.policy import (
    MISCLASSIFICATION_COSTS,
    RISK_BAND_LIMITS,
    MisclassificationCosts,
)
from holdfast.sources.deliveries import News, read_deliveries
from holdfast.sources.models import load_model
from holdfast.sources.months import MonthlyTables, write_monthly_table
from holdfast.sources.sinks import write_report, write_table
from holdfast.sources.tables import get_table_path
from holdfast.sources.versions import (
    Versions,
    resolve_output_location,
    publish_job_output,
)

CAMPAIGN_PERCENTAGE = 10

_MONTH_KEY = ["month_start"]
_SCORES_SCHEMA = "customer_id string, month_start date, churn_probability double"


def risk_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    model_dir: str | None = None,
    band_limits: Sequence[float] = RISK_BAND_LIMITS,
) -> DataFrame:
    """Update active customers' monthly scores and return each with the previous month's score.

    New, late-arriving or corrected files trigger rescoring of the affected months only; if there
    are none, nothing is written. Each version of ``output`` contains ``snapshots``, ``scores`` and
    rejected snapshots (``refused``) for those months, newly quarantined lines (``set_aside``), and
    a ``report`` of the latest month's customer counts by current and previous risk band.
    """
    probability = load_model(spark, model_dir or data_dir).probability()
    history = MonthlyTables(
        Versions(spark, resolve_output_location(spark, output, "risk_history"))
    )
    changes = News.since(
        history.versions.folder(), read_deliveries(spark, data_dir, csv_folder)
    )
    if not changes.new_files.isEmpty():
        _merge_new_extracts(history, changes, probability, band_limits)
    return _with_risk_bands(history.read("scores", _SCORES_SCHEMA), band_limits)


def _merge_new_extracts(
    history: MonthlyTables,
    changes: News,
    probability: Column,
    band_limits: Sequence[float],
) -> None:
    with staging(changes.lines.sparkSession) as stage:
        lines = stage(validate_data_lines(changes.new_lines()))
        valid_lines = lines.filter("reason IS NULL")
        months_df = valid_lines.select(F.trunc("extract_date", "month")).distinct()
        affected_months = {month for (month,) in months_df.collect()}
        existing_snapshots = history.read(
            "snapshots", build_monthly_snapshots(valid_lines).schema, affected_months
        )
        last_two_months = sorted({*history.months(), *affected_months})[-2:]
        unchanged_scores = history.read(
            "scores", _SCORES_SCHEMA, set(last_two_months) - affected_months
        )

        with history.replace(affected_months) as folder:
            snapshots = write_monthly_table(
                build_monthly_snapshots(valid_lines, existing_snapshots),
                folder,
                "snapshots",
            )
            active_snapshots = snapshots.filter(IS_NOT_CHURNED)
            scores = score_customers(active_snapshots, probability, _MONTH_KEY).select(
                *unchanged_scores.columns
            )
            scores = write_monthly_table(scores, folder, "scores")
            write_monthly_table(
                get_rejected_customers(active_snapshots), folder, "refused"
            )
            rejected_lines = lines.filter("reason IS NOT NULL").select(
                *REJECTION_COLUMNS
            )
            rejected_lines.write.parquet(f"{folder}/set_aside")

            recent_scores = scores.filter(
                F.col("month_start").isin(last_two_months)
            ).union(unchanged_scores)
            is_latest_month = F.col("month_start").isin(last_two_months[-1:])
            latest_scores = _with_risk_bands(recent_scores, band_limits).filter(
                is_latest_month
            )
            band_transitions = latest_scores.groupBy(
                "month_start", "risk_band", "previous_band"
            )
            report = band_transitions.agg(F.count("*").alias("customers"))
            write_report(report, f"{folder}/report", "risk_band", "previous_band")
            changes.record(folder)


def _with_risk_bands(scores: DataFrame, band_limits: Sequence[float]) -> DataFrame:
    banded_scores = scores.withColumn(
        "risk_band", risk_band("churn_probability", band_limits)
    )
    lag_columns = {
        "previous_probability": "churn_probability",
        "previous_band": "risk_band",
    }
    return banded_scores.withColumns(
        {
            name: get_adjacent_month_value(column, ["customer_id"], -1)
            for name, column in lag_columns.items()
        }
    )


def _load_snapshots(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> DataFrame:
    lines = validate_data_lines(read_deliveries(spark, data_dir, csv_folder))
    return build_monthly_snapshots(lines.filter("reason IS NULL"))


def monthly_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    model_dir: str | None = None,
    false_negative_cost: int = MISCLASSIFICATION_COSTS.false_negative,
    false_positive_cost: int = MISCLASSIFICATION_COSTS.false_positive,
    band_limits: Sequence[float] = RISK_BAND_LIMITS,
    counts: Sequence[int] = ranking.TOP_COUNTS,
    percentages: Sequence[int] = ranking.TOP_PERCENTAGES,
    campaign_percentage: int = CAMPAIGN_PERCENTAGE,
    bins: int = evaluation.CALIBRATION_BINS,
) -> DataFrame:
    """Evaluate each month's scores against the churn labels in the next month's extract.

    Customers missing from that extract have a null label. Scores are published as
    ``holdout_scores``, so ``output`` can serve as the data directory of any evaluation job. The
    output also includes each month's minimum-cost threshold, risk bands, calibration curve, and
    top-k campaign metrics for the given ``counts`` and ``percentages``.
    """
    probability = load_model(spark, model_dir or data_dir).probability()
    costs = MisclassificationCosts(false_negative_cost, false_positive_cost)
    next_label = get_adjacent_month_value("churn", ["customer_id"], 1)
    outcome = F.when(next_label == "Yes", 1).when(next_label == "No", 0)
    snapshots = _load_snapshots(spark, data_dir, csv_folder).withColumn(
        "true_churn", outcome
    )
    scores = score_customers(
        snapshots.filter(IS_NOT_CHURNED), probability, [*_MONTH_KEY, "true_churn"]
    )
    scores = scores.select(
        F.monotonically_increasing_id().alias("score_id"),
        F.lit("backtest").alias("model_name"),
        "customer_id",
        utc_midnight(F.col("month_start")).alias("scored_at"),
        F.col("churn_probability").alias("proba_churn"),
        "true_churn",
    )
    with publish_job_output(spark, output, "backtest") as folder:
        scores = write_table(scores, get_table_path(folder, "holdout_scores"))
        scores = scores.withColumn("month_start", utc_day("scored_at"))
        labelled_scores = evaluation.filter_valid_scores(scores)
        rounded_scores = labelled_scores.withColumn(
            "proba_churn", F.round("proba_churn", RANKED_DECIMALS)
        )
        cutoffs = counts, [*percentages, campaign_percentage]
        analyses = {
            "campaigns": lambda: ranking.compute_top_k_metrics(
                rounded_scores, _MONTH_KEY, "customer_id", *cutoffs
            ),
            "risk_bands": lambda: decisions.describe_risk_bands(
                labelled_scores, _MONTH_KEY, band_limits
            ),
            "calibration": lambda: evaluation.compute_reliability_curve(
                labelled_scores, _MONTH_KEY, bins
            ),
            "thresholds": lambda: decisions.select_min_cost_thresholds(
                decisions.sweep_thresholds(labelled_scores, _MONTH_KEY, costs=costs),
                _MONTH_KEY,
            ),
        }
        campaigns, *_ = map_concurrently(
            spark,
            lambda name: write_table(analyses[name](), f"{folder}/{name}"),
            analyses,
        )

    is_high_risk_churner = (risk_band("proba_churn", band_limits) == "High") & (
        F.col("true_churn") == 1
    )
    high_risk_churn_counts = labelled_scores.groupBy(*_MONTH_KEY).agg(
        F.count_if(is_high_risk_churner).alias("high_band_churners")
    )
    campaign = campaigns.filter(f"cutoff_name = 'top_{campaign_percentage}pct'")
    metrics = decisions.with_costs(
        evaluation.compute_binary_metrics(scores, _MONTH_KEY, bins=bins), costs
    )
    return (
        metrics.join(high_risk_churn_counts, _MONTH_KEY)
        .join(campaign.select(*_MONTH_KEY, "churners_found"), _MONTH_KEY)
        .selectExpr(
            "month_start",
            "row_count AS scored_rows",
            "tn + fp + fn + tp AS labelled_rows",
            "fn + tp AS churners",
            "roc_auc",
            "squared_error AS brier_score",
            "ece",
            "total_cost",
            "high_band_churners",
            "churners_found AS campaign_churners",
        )
    )


def concept_drift(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Track the monthly churn rate and the strength of each feature's association with churn.

    Only clean, complete snapshots are included.
    """
    with staging(spark) as stage:
        customers = stage(
            filter_clean_complete_customers(
                _load_snapshots(spark, data_dir, csv_folder)
            )
        )
        associations = materialize(compute_churn_associations(customers))
    lag_columns = ("churn_rate", "strength")
    return associations.withColumns(
        {
            f"previous_{name}": get_adjacent_month_value(name, ["feature"], -1)
            for name in lag_columns
        }
    )
