"""Monitor stored prediction requests for drift from the training data.

The baseline is read from ``data_dir`` unless ``baseline_dir`` points to a published baseline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import materialize
from holdfast.functions.grades import PSI_DECIMALS, predicts_churn
from holdfast.functions.times import MINUTE, floor_seconds, utc_day, utc_midnight
from holdfast.operators import alerts, drift, significance
from holdfast.operators.baseline import compute_feature_distributions
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.count_windows import BUFFER_KEY, closed_windows
from holdfast.operators.evaluation import filter_valid_scores
from holdfast.operators.ordering import with_running_aggregates, last_per_key
from holdfast.operators.ranking import compute_auc_metrics
from holdfast.operators.requests import parse_request_features
from holdfast.operators.scoring import score_with_drift
from holdfast.operators.telemetry import RATE_WINDOW_SECONDS, compute_rolling_sums
from holdfast.policy import QUALITY_THRESHOLDS, PSI_SIGNIFICANT, SERVED_MODEL
from holdfast.schema import FEATURES, CONTINUOUS_FEATURES
from holdfast.sources.baselines import load_baseline, publish_baseline
from holdfast.sources.models import load_model
from holdfast.sources.sinks import write_table
from holdfast.sources.tables import read_table
from holdfast.sources.versions import publish_job_output

# Thresholds on the share of requests with at least one drifted value.
_WARN_SHARE_THRESHOLD = 0.05
_INVESTIGATE_SHARE_THRESHOLD = 0.15
_QUALITY_WINDOW_DAYS = 7


def _load_request_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    features_df = parse_request_features(
        read_table(spark, data_dir, "scoring_requests"), features
    )
    return features_df.withColumn("request_date", utc_day("received_at"))


def build_drift_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the distribution of every feature as a baseline that the drift jobs can use."""
    raw_df = read_table(spark, data_dir, "subscribers")
    with publish_job_output(spark, output, "drift_baseline") as folder:
        distributions_df = write_table(
            compute_feature_distributions(raw_df), f"{folder}/distributions"
        )
        publish_baseline(distributions_df, folder)
    return distributions_df


def request_drift_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Flag requests with values not seen in training, and publish those values."""
    baseline = load_baseline(spark, baseline_dir or data_dir)
    report_df = drift.report_drift(_load_request_features(spark, data_dir), baseline)
    with publish_job_output(spark, output, "request_drift") as folder:
        report_df = write_table(report_df, f"{folder}/requests")
        drift.drifted_readings(report_df).write.parquet(f"{folder}/drifted_readings")
    return report_df.drop("readings")


def drift_counters(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """Count drift checks and detections per feature, to show which features drift most."""
    baseline = load_baseline(spark, baseline_dir or data_dir)
    flagged_df = baseline.marked(_load_request_features(spark, data_dir))
    totals_df = flagged_df.agg(
        drift.aggregate_feature_checks(baseline).alias("features")
    )
    checked_df = totals_df.select(F.inline("features")).filter("checks > 0")
    return checked_df.withColumn("drift_share", F.expr("detections / checks"))


def drift_share_series(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """Compute rolling five-minute drift shares, with severity set by the share of drifted requests."""
    baseline = load_baseline(spark, baseline_dir or data_dir)
    windows_df = compute_rolling_sums(
        drift.with_drift_counts(
            _load_request_features(spark, data_dir), baseline
        ).filter("checked_features > 0"),
        "received_at",
        MINUTE,
        checks=F.sum("checked_features"),
        detections=F.sum("drift_score"),
        request_count=F.count("*"),
        drifted_requests=F.expr("count_if(drift_score > 0)"),
    )
    # Every fifth window forms a tumbling series, so a running total per phase counts each value once.
    phased_df = windows_df.withColumn(
        "phase", F.pmod("tick", F.lit(RATE_WINDOW_SECONDS))
    )
    return with_running_aggregates(
        phased_df, ["phase"], ["tick"], ["detections"]
    ).selectExpr(
        "timestamp_seconds(tick) AS window_end",
        "checks",
        "detections",
        "detections / checks AS drift_share",
        "detections > 0 AS has_drift",
        "coalesce(detections_before, 0) + detections AS total_detections",
        "request_count",
        "drifted_requests / request_count AS request_share",
        f"""CASE WHEN request_share > {_INVESTIGATE_SHARE_THRESHOLD} THEN 'CRITICAL'
            WHEN request_share > {_WARN_SHARE_THRESHOLD} THEN 'WARNING' ELSE 'OK' END AS severity""",
    )


def drift_prediction_impact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Compare predictions for requests with and without drift, per day and drifted feature.

    Every affected prediction is published so that it can be reviewed or rescored.
    """
    baseline = load_baseline(spark, baseline_dir or data_dir)
    probability = load_model(spark, model_dir or data_dir).probability()
    requests_df = read_table(spark, data_dir, "scoring_requests")
    scored_df = score_with_drift(requests_df, probability, baseline)
    scored_df = materialize(
        scored_df.withColumn("request_date", utc_day("received_at"))
    )
    with publish_job_output(spark, output, "drift_impact") as folder:
        affected_df = write_table(
            scored_df.filter("size(drifted_features) > 0"), f"{folder}/affected"
        )

    mean_probability = F.avg("churn_probability")
    positive_rate = F.avg(predicts_churn("churn_probability").cast("int"))
    unaffected_by_date = scored_df.filter("size(drifted_features) = 0").groupBy(
        "request_date"
    )
    unaffected_stats_df = unaffected_by_date.agg(
        F.count("*").alias("unaffected_requests"),
        mean_probability.alias("unaffected_mean_probability"),
        positive_rate.alias("unaffected_positive_rate"),
    )
    return (
        affected_df.withColumn("feature", F.explode("drifted_features"))
        .groupBy("request_date", "feature")
        .agg(
            F.count("*").alias("affected_requests"),
            F.count_distinct("customer_id").alias("affected_customers"),
            mean_probability.alias("mean_probability"),
            positive_rate.alias("positive_rate"),
        )
        .join(unaffected_stats_df, "request_date", "left")
        .fillna({"unaffected_requests": 0})
    )


def unseen_categories(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """List the categories that appear in requests but not in the training data."""
    baseline = load_baseline(spark, baseline_dir or data_dir)
    return drift.find_unseen_categories(
        _load_request_features(spark, data_dir), baseline
    )


def psi_count_windows(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """Replay each replica's drift monitor, computing PSI per 200 values of a continuous feature."""
    baseline = load_baseline(spark, baseline_dir or data_dir)
    return closed_windows(
        _load_request_features(spark, data_dir, CONTINUOUS_FEATURES), baseline
    )


def latest_psi(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """Return the latest PSI for each replica and continuous feature."""
    return last_per_key(
        psi_count_windows(spark, data_dir, baseline_dir), BUFFER_KEY, ["window_no"]
    )


def psi_daily(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """Compute daily PSI per continuous feature, for example to backfill against a new baseline."""
    baseline = load_baseline(spark, baseline_dir or data_dir)
    features_df = _load_request_features(spark, data_dir, CONTINUOUS_FEATURES)
    return drift.compute_psi_by_group(features_df, baseline, ["request_date"])


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a KS test per continuous feature, comparing requests with the cleaned customer data."""
    training_df = clean_customers(read_table(spark, data_dir, "subscribers"))
    return significance.run_ks_test(
        training_df, _load_request_features(spark, data_dir, CONTINUOUS_FEATURES)
    )


def chi2_drift(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """Run a chi-square test per day and categorical feature, comparing requests with the baseline."""
    baseline = load_baseline(spark, baseline_dir or data_dir)
    return significance.run_chi_square_test(
        _load_request_features(spark, data_dir), baseline, ["request_date"]
    )


def daily_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, median and spread of continuous features, to spot abrupt changes."""
    return drift.summarize_numeric_features(
        _load_request_features(spark, data_dir, CONTINUOUS_FEATURES), ["request_date"]
    )


def retrain_trigger(
    spark: SparkSession,
    data_dir: str,
    baseline_dir: str | None = None,
    model: str = SERVED_MODEL,
) -> DataFrame:
    """Decide each day whether to retrain, investigate or keep the model.

    A significant PSI for any continuous feature, or a critically low ROC AUC over the last week,
    triggers retraining. A high share of drifted requests may just come from a faulty client, so it
    only triggers an investigation.
    """
    baseline = load_baseline(spark, baseline_dir or data_dir)
    daily_drift_df = materialize(
        drift.with_drift_counts(_load_request_features(spark, data_dir), baseline)
        .groupBy("request_date")
        .agg(
            F.expr("avg(int(drift_score > 0)) AS drifted_share"),
            F.array_max(drift.aggregate_psi(baseline)["psi"]).alias("max_psi"),
        )
    )
    scores_df = filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))
    roc_auc_df = _compute_rolling_roc_auc(
        scores_df.filter(F.col("model_name") == model), daily_drift_df
    )
    decision_expr = f"""CASE
        WHEN max_psi > {PSI_SIGNIFICANT} OR roc_auc < {QUALITY_THRESHOLDS.roc_auc_critical} THEN 'retrain'
        WHEN drifted_share > {_INVESTIGATE_SHARE_THRESHOLD} THEN 'investigate'
        ELSE 'keep' END"""
    return daily_drift_df.join(roc_auc_df, "request_date", "left").withColumn(
        "decision", F.expr(decision_expr)
    )


def _compute_rolling_roc_auc(scores_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Compute trailing 7-day ROC AUC over the date range of ``dates_df``. Older scores are not read."""
    start_date, end_date = dates_df.agg(
        F.min("request_date"), F.max("request_date")
    ).first()
    start_date = F.lit(start_date).cast("date")
    end_date = F.lit(end_date).cast("date")
    lookback_days = _QUALITY_WINDOW_DAYS - 1
    score_date = utc_day("scored_at")
    windowed_df = (
        scores_df.filter(F.col("scored_at") >= utc_midnight(start_date - lookback_days))
        .withColumn(
            "request_date",
            F.explode(F.sequence(score_date, score_date + lookback_days)),
        )
        .filter(F.col("request_date").between(start_date, end_date))
    )
    return compute_auc_metrics(windowed_df, ["request_date"]).select(
        "request_date", "roc_auc"
    )


def drift_alerts(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """List the periods when the share of drifted feature checks would have fired an alert."""
    baseline = load_baseline(spark, baseline_dir or data_dir)
    windows_df = compute_rolling_sums(
        drift.with_drift_counts(_load_request_features(spark, data_dir), baseline),
        "received_at",
        alerts.TICK_SECONDS,
        checks=F.sum("checked_features"),
        detections=F.sum("drift_score"),
    )
    shares_df = windows_df.withColumn(
        "drift_share", F.try_divide("detections", "checks")
    )
    return alerts.find_firing_periods(shares_df, alerts.DRIFT_RULES)


def psi_alerts(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """List the periods when a replica's PSI would have fired an alert."""
    windows_df = psi_count_windows(spark, data_dir, baseline_dir)
    requests_df = read_table(spark, data_dir, "scoring_requests")
    final_tick = requests_df.agg(
        floor_seconds("max(received_at)", alerts.TICK_SECONDS)
    ).scalar()
    rounded_df = windows_df.withColumn("psi", F.round("psi", PSI_DECIMALS))
    gauge_df = alerts.forward_fill_gauge(
        rounded_df, BUFFER_KEY, "closed_at", "window_no", "psi", final_tick
    )
    return alerts.find_firing_periods(gauge_df, alerts.STABILITY_RULES, BUFFER_KEY)
