"""Health reports for the prediction service, built from its access log.

Every report deduplicates redelivered log entries and uses the request's event time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import materialize
from holdfast.functions.grades import predicts_churn
from holdfast.functions.times import MINUTE, utc_day, utc_hour
from holdfast.operators import alerts, telemetry
from holdfast.operators.evaluation import compute_binary_metrics, filter_valid_scores
from holdfast.operators.outcomes import (
    get_customer_labels,
    join_customers,
    with_churn_label,
)
from holdfast.operators.scoring import score_customers
from holdfast.operators.telemetry import (
    HAS_RESPONSE,
    IS_PREDICTION,
    IS_TIMED,
    IS_TIMED_PREDICT_CALL,
    status_share,
)
from holdfast.plans.drift import psi_count_windows
from holdfast.policy import (
    LATENCY_OBJECTIVE_MS,
    PSI_MODERATE,
    PSI_SIGNIFICANT,
    SERVED_MODEL,
)
from holdfast.sources.models import load_model
from holdfast.sources.tables import read_table
from holdfast.sources.versions import publish_job_output

# Service level thresholds. A null metric never triggers a threshold.
_SERVICE_LEVEL = """CASE
    WHEN uptime < 0.99 OR share_5xx > 0.01 OR share_4xx > 0.05 THEN 'CRITICAL'
    WHEN uptime < 0.995 OR share_5xx > 0.001 OR share_4xx > 0.01 THEN 'WARNING'
    ELSE 'OK' END"""
_INCIDENT_CLASS = f"""CASE
    WHEN share_5xx > 0.05 THEN 'P1'
    WHEN p99_ms > 2000 OR max_psi > {PSI_SIGNIFICANT} THEN 'P2'
    WHEN p95_ms > 500 OR max_psi > {PSI_MODERATE} THEN 'P3'
    WHEN p95_ms > 300 OR p99_ms > 500 OR share_5xx > 0.001 OR share_4xx > 0.01 THEN 'P4'
    ELSE 'OK' END"""
_SHIFT_SEVERITY = """CASE
    WHEN abs(relative_shift) > 0.15 THEN 'CRITICAL'
    WHEN abs(relative_shift) > 0.10 THEN 'WARNING'
    WHEN relative_shift IS NOT NULL THEN 'OK' END"""


def _load_calls(
    spark: SparkSession, data_dir: str, condition: str, *columns: str
) -> DataFrame:
    period_columns = {
        "log_date": utc_day("requested_at"),
        "hour_start": utc_hour("requested_at"),
    }
    access_log = read_table(spark, data_dir, "access_log").withColumns(period_columns)
    return telemetry.deduplicate_calls(access_log, columns, condition)


def _with_window_end(windows: DataFrame) -> DataFrame:
    return windows.selectExpr(
        "timestamp_seconds(tick) AS window_end", "* EXCEPT (tick)"
    )


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by method, path and status, to backfill or audit the live counters."""
    columns = ("requested_at", *telemetry.COUNTER_LABELS)
    return telemetry.count_requests(
        _load_calls(spark, data_dir, HAS_RESPONSE, *columns)
    )


def status_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling five-minute success and error rates over the stored log."""
    calls = _load_calls(spark, data_dir, HAS_RESPONSE, "requested_at", "status_code")
    return _with_window_end(telemetry.compute_rolling_status_shares(calls, MINUTE))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative latency histogram of each endpoint."""
    group_keys = ("http_method", "url_path")
    calls = _load_calls(spark, data_dir, IS_TIMED, *group_keys, "latency_ms")
    return telemetry.count_latency_buckets(calls, group_keys)


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the churn probabilities returned by the service."""
    predictions = _load_calls(spark, data_dir, IS_PREDICTION, "churn_probability")
    return telemetry.count_probability_buckets(predictions)


def request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and mean latency per path in five-minute windows sliding every minute."""
    windows = telemetry.compute_rolling_sums(
        _load_calls(
            spark, data_dir, HAS_RESPONSE, "requested_at", "url_path", "latency_ms"
        ),
        "requested_at",
        MINUTE,
        ["url_path"],
        request_count=F.count("*"),
        timed_calls=F.expr(f"count_if({IS_TIMED})"),
        total_ms=F.expr(f"sum(latency_ms) FILTER (WHERE {IS_TIMED})"),
    )
    return _with_window_end(windows).selectExpr(
        "window_end",
        "url_path",
        "request_count",
        f"request_count / {telemetry.RATE_WINDOW_SECONDS} AS requests_per_second",
        "try_divide(total_ms, timed_calls) AS mean_latency_ms",
    )


def latency_bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling p50, p95 and p99 prediction latency from buckets, as dashboards do."""
    calls = _load_calls(
        spark, data_dir, IS_TIMED_PREDICT_CALL, "requested_at", "latency_ms"
    )
    return _with_window_end(telemetry.compute_rolling_latency_quantiles(calls, MINUTE))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each replica's daily prediction latency percentiles and check them against targets.

    Each estimate is an observed latency with a rank error of at most 0.1%.
    """
    group_keys = ("log_date", "replica_name")
    condition = f"http_method = 'POST' AND {IS_TIMED_PREDICT_CALL}"
    calls = _load_calls(spark, data_dir, condition, *group_keys, "latency_ms")
    return telemetry.estimate_latency_percentiles(calls, group_keys)


def slo_breaches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    objective_ms: float = LATENCY_OBJECTIVE_MS,
) -> DataFrame:
    """Summarise latency SLO breaches per day and endpoint, and publish the breaching calls."""
    group_keys = ("log_date", "http_method", "url_path")
    calls = _load_calls(
        spark, data_dir, IS_TIMED, *group_keys, "request_id", "latency_ms"
    )
    is_breach = F.col("latency_ms") > objective_ms
    with publish_job_output(spark, output, "slo_breaches") as folder:
        calls.filter(is_breach).write.parquet(f"{folder}/breaching_calls")
    return calls.groupBy(*group_keys).agg(
        F.count("*").alias("request_count"),
        F.count_if(is_breach).alias("breach_count"),
        (F.count_if(is_breach) / F.count("*")).alias("breach_share"),
        F.max("latency_ms").alias("worst_latency_ms"),
        F.expr(
            "min_by(request_id, struct(0 - latency_ms, log_id)) AS worst_request_id"
        ),
    )


def daily_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify daily uptime and error rates. A health check with no response counts as failed."""
    calls = _load_calls(spark, data_dir, "true", "log_date", "url_path", "status_code")
    daily_stats = calls.groupBy("log_date").agg(
        F.expr("count_if(url_path = '/health') AS health_checks"),
        F.expr(
            "avg(int(status_code <=> '200')) FILTER (WHERE url_path = '/health') AS uptime"
        ),
        F.count("status_code").alias("answered_calls"),
        status_share(4),
        status_share(5),
    )
    return daily_stats.withColumn("severity", F.expr(_SERVICE_LEVEL))


def incident_severity(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """Classify each hour as P1 to P4, or OK, based on error rates, latency and drift."""
    columns = ("hour_start", "url_path", "status_code", "latency_ms")
    calls = _load_calls(spark, data_dir, HAS_RESPONSE, *columns)
    psi_windows = psi_count_windows(spark, data_dir, baseline_dir)
    psi_by_hour = psi_windows.groupBy(utc_hour("closed_at").alias("hour_start"))
    return (
        telemetry.summarize_errors_and_tail_latency(calls, ["hour_start"])
        .join(psi_by_hour.agg(F.max("psi").alias("max_psi")), "hour_start", "left")
        .withColumn("incident_class", F.expr(_INCIDENT_CLASS))
    )


def error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a server or client error rate alert would have fired."""
    calls = _load_calls(spark, data_dir, HAS_RESPONSE, "requested_at", "status_code")
    status_shares = telemetry.compute_rolling_status_shares(calls, alerts.TICK_SECONDS)
    return alerts.find_firing_periods(status_shares, alerts.ERROR_RULES)


def latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a prediction latency alert would have fired."""
    calls = _load_calls(
        spark, data_dir, IS_TIMED_PREDICT_CALL, "requested_at", "latency_ms"
    )
    quantiles = telemetry.compute_rolling_latency_quantiles(calls, alerts.TICK_SECONDS)
    return alerts.find_firing_periods(quantiles, alerts.LATENCY_RULES)


def served_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for the served model on predictions with a ground-truth label."""
    predictions = _load_calls(
        spark, data_dir, IS_PREDICTION, "log_date", "customer_id", "churn_probability"
    )
    scores = with_churn_label(
        materialize(predictions), read_table(spark, data_dir, "subscribers")
    )
    scores = scores.withColumnRenamed("churn_probability", "proba_churn")
    return compute_binary_metrics(scores, ["log_date"]).selectExpr(
        "log_date",
        "row_count AS predictions",
        "tn + fp + fn + tp AS labelled",
        "roc_auc",
        "precision_score",
        "recall_score",
        "f1_score",
        "squared_error AS brier_score",
    )


def shadow_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Replay served predictions with a shadow model to assess its impact before a rollout.

    A customer's shadow probability is the maximum across their rows. Calls where the two models
    predict different classes are published with both probabilities.
    """
    probability = load_model(spark, model_dir or data_dir).probability()
    customers = read_table(spark, data_dir, "subscribers")
    shadow_scores = score_customers(customers, probability).groupBy("customer_id")
    shadow_scores = shadow_scores.agg(F.max("churn_probability").alias("shadow"))
    served_scores = _load_calls(
        spark, data_dir, IS_PREDICTION, "log_date", "customer_id", "churn_probability"
    )
    served_scores = materialize(
        served_scores.withColumnRenamed("churn_probability", "served")
    )
    customer_lookup = shadow_scores.join(
        get_customer_labels(customers), "customer_id", "left"
    )
    calls = materialize(
        join_customers(served_scores, customer_lookup, spread_by="log_id")
    )

    served_positive = predicts_churn("served")
    shadow_positive = predicts_churn("shadow")
    with publish_job_output(spark, output, "shadow_scoring") as folder:
        column_renames = {
            model: f"{model}_probability" for model in ("served", "shadow")
        }
        disagreements = calls.filter(
            served_positive != shadow_positive
        ).withColumnsRenamed(column_renames)
        disagreements.write.parquet(f"{folder}/disagreements")

    daily_stats = calls.groupBy("log_date").agg(
        F.count("*").alias("predictions"),
        F.count("shadow").alias("paired"),
        F.count("true_churn").alias("labelled"),
        F.count_if(served_positive & ~shadow_positive).alias("only_served"),
        F.count_if(shadow_positive & ~served_positive).alias("only_shadow"),
        F.expr("avg(abs(served - shadow)) AS mean_gap"),
    )
    unpivot_expr = (
        "explode(map('served', served, 'shadow', shadow)) AS (model, proba_churn)"
    )
    labelled_scores = calls.dropna(subset="true_churn").selectExpr(
        "log_date", "true_churn", unpivot_expr
    )
    daily_metrics = compute_binary_metrics(
        labelled_scores, ["log_date", "model"]
    ).groupBy("log_date")
    daily_metrics = daily_metrics.pivot("model", ["served", "shadow"]).agg(
        F.first("roc_auc").alias("roc_auc"),
        F.first("f1_score").alias("f1"),
        F.expr("first(tn + fp > 0 AND fn + tp > 0) AS has_both"),
    )
    metric_columns = ["served_roc_auc", "shadow_roc_auc", "served_f1", "shadow_f1"]
    no_worse_expr = "served_has_both AND shadow_roc_auc >= served_roc_auc AND shadow_f1 >= served_f1"
    return (
        daily_stats.join(daily_metrics, "log_date", "left")
        .selectExpr(
            *daily_stats.columns,
            *metric_columns,
            f"({no_worse_expr}) IS TRUE AS shadow_no_worse",
        )
        .fillna(0.0, metric_columns)
    )


def positive_rate_shift(
    spark: SparkSession, data_dir: str, model: str = SERVED_MODEL
) -> DataFrame:
    """Compare the daily positive prediction rate with the model's rate on the holdout set."""
    holdout_scores = filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))
    baseline_rate = holdout_scores.filter(F.col("model_name") == model).agg(
        F.avg(predicts_churn().cast("int"))
    )
    return (
        _load_calls(spark, data_dir, IS_PREDICTION, "log_date", "churn_probability")
        .groupBy("log_date")
        .agg(
            F.count("*").alias("predictions"),
            F.avg("churn_probability").alias("mean_probability"),
            F.stddev_samp("churn_probability").alias("std_probability"),
            F.avg(predicts_churn("churn_probability").cast("int")).alias(
                "positive_rate"
            ),
        )
        .withColumn("baseline_rate", baseline_rate.scalar())
        .withColumn(
            "relative_shift", F.try_divide("positive_rate", "baseline_rate") - 1
        )
        .withColumn("severity", F.expr(_SHIFT_SEVERITY))
    )
