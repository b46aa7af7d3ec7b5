"""Traffic, error and latency metrics from the prediction service's access log."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_double
from holdfast.functions.times import MINUTE, ceil_seconds
from holdfast.operators.quantiles import compute_cumulative_value_counts, sql_value_at

HAS_RESPONSE = "status_code IS NOT NULL"
IS_TIMED = "latency_ms > double('-inf') AND latency_ms < double('inf')"
IS_TIMED_PREDICT_CALL = f"url_path = '/predict' AND {IS_TIMED}"
IS_PREDICTION = "churn_probability BETWEEN 0 AND 1"

RATE_WINDOW_SECONDS = 5 * MINUTE
COUNTER_LABELS = ("http_method", "url_path", "status_code")
STATUS_CLASSES = (2, 4, 5)

# The inclusive upper bounds of the histogram buckets that the dashboards show.
LATENCY_BUCKETS_MS = (
    5,
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    2500,
    5000,
    7500,
    10000,
)
PROBABILITY_BUCKETS = tuple(step / 20 for step in range(21))

# Maps each reported prediction latency percentile to its target (exclusive upper bound, in ms).
LATENCY_TARGETS_MS = {50: 100, 95: 300, 99: 500}


def deduplicate_calls(
    log_df: DataFrame, columns: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Return the distinct ``log_id`` and ``columns`` of calls that match a SQL condition.

    The collector redelivers some rows. They are exact duplicates, so the log can be filtered and
    projected before the shuffle.
    """
    return log_df.filter(condition).select("log_id", *columns).distinct()


def count_status_class(first_digit: int) -> Column:
    """Return an aggregate counting three-character status codes that start with ``first_digit``."""
    return F.expr(
        f"count_if(length(status_code) = 3 AND startswith(status_code, '{first_digit}'))"
    )


def status_share(first_digit: int) -> Column:
    """Return an aggregate for the share of responses in a status class, named like ``share_5xx``."""
    share = F.try_divide(count_status_class(first_digit), F.count("status_code"))
    return share.alias(f"share_{first_digit}xx")


def compute_rolling_sums(
    events_df: DataFrame,
    time_col: str,
    step_seconds: int,
    by: Sequence[str] = (),
    **sums: Column,
) -> DataFrame:
    """Compute additive aggregates over each non-empty five-minute window ending at a ``tick``.

    Ticks are multiples of ``step_seconds`` in epoch seconds. Events are pre-aggregated per step, so
    only the partial sums, not the raw events, are exploded across overlapping windows.
    """
    window_ends = f"explode(sequence(tick, tick + {RATE_WINDOW_SECONDS - step_seconds}, {step_seconds}))"
    return (
        events_df.groupBy(ceil_seconds(time_col, step_seconds).alias("tick"), *by)
        .agg(*[agg_expr.alias(name) for name, agg_expr in sums.items()])
        .withColumn("tick", F.expr(window_ends))
        .groupBy("tick", *by)
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in sums])
    )


def compute_rolling_status_shares(
    responses_df: DataFrame, step_seconds: int
) -> DataFrame:
    """Compute the rolling request count and the share of each status class per tick."""
    status_counts = {
        f"calls_{digit}xx": count_status_class(digit) for digit in STATUS_CLASSES
    }
    windows_df = compute_rolling_sums(
        responses_df,
        "requested_at",
        step_seconds,
        request_count=F.count("*"),
        **status_counts,
    )
    share_exprs = [
        f"calls_{digit}xx / request_count AS share_{digit}xx"
        for digit in STATUS_CLASSES
    ]
    return windows_df.selectExpr("tick", "request_count", *share_exprs)


def count_requests(responses_df: DataFrame) -> DataFrame:
    """Return the count and latest request time per method, path and status (batch or streaming)."""
    return responses_df.groupBy(*COUNTER_LABELS).agg(
        F.count("*").alias("request_count"),
        F.max("requested_at").alias("last_requested_at"),
    )


def count_latency_buckets(calls_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a cumulative latency histogram per group. The last bucket is unbounded."""
    bucket_exprs = [
        f"struct({ms}, count_if(latency_ms <= {ms}))" for ms in LATENCY_BUCKETS_MS
    ]
    return (
        calls_df.groupBy(*by)
        .agg(
            F.expr(
                f"array({', '.join(bucket_exprs)}, struct(int(NULL), count(*))) AS buckets"
            ),
            F.count("*").alias("call_count"),
            F.sum("latency_ms").alias("latency_sum_ms"),
        )
        .selectExpr("*", "posexplode(buckets) AS (place, bucket)")
        .selectExpr(
            *by,
            "place + 1 AS bucket_no",
            "bucket.col1 AS upper_ms",
            "bucket.col2 AS cumulative_count",
            "call_count",
            "latency_sum_ms",
        )
    )


def count_probability_buckets(predictions_df: DataFrame) -> DataFrame:
    """Build a histogram of churn probabilities with cumulative and per-bucket counts."""
    bounds = [sql_double(bound) for bound in PROBABILITY_BUCKETS]
    count_exprs = [f"count_if(churn_probability <= {bound})" for bound in bounds]
    return (
        predictions_df.selectExpr(f"array(0L, {', '.join(count_exprs)}) AS counts")
        .selectExpr(
            "counts",
            f"posexplode(array({', '.join(bounds)})) AS (bucket_no, upper_bound)",
        )
        .selectExpr(
            "bucket_no",
            "upper_bound",
            "counts[bucket_no + 1] AS cumulative_count",
            "counts[bucket_no + 1] - counts[bucket_no] AS bucket_count",
        )
    )


def compute_rolling_latency_quantiles(
    calls_df: DataFrame, step_seconds: int
) -> DataFrame:
    """Interpolate latency percentiles per tick from histogram buckets, as a dashboard does."""
    bucket_counts = {
        f"within_{ms}": F.expr(f"count_if(latency_ms <= {ms})")
        for ms in LATENCY_BUCKETS_MS
    }
    windows_df = compute_rolling_sums(
        calls_df,
        "requested_at",
        step_seconds,
        request_count=F.count("*"),
        **bucket_counts,
    )
    quantile_exprs = [
        f"{_sql_bucket_quantile(p / 100)} AS p{p}_ms" for p in LATENCY_TARGETS_MS
    ]
    return windows_df.selectExpr("tick", "request_count", *quantile_exprs)


def _sql_bucket_quantile(quantile: float) -> str:
    rank = f"{sql_double(quantile)} * request_count"
    cases = []
    for lower, upper in pairwise((0, *LATENCY_BUCKETS_MS)):
        lower_count = f"within_{lower}" if lower else "0"
        interpolated = f"{lower} + {upper - lower} * ({rank} - {lower_count}) / (within_{upper} - {lower_count})"
        cases.append(f"WHEN within_{upper} >= {rank} THEN {interpolated}")
    return f"CASE {' '.join(cases)} ELSE {LATENCY_BUCKETS_MS[-1]} END"


def summarize_errors_and_tail_latency(
    responses_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute error rates and exact nearest-rank p95 and p99 prediction latency per group."""
    latencies_df = responses_df.withColumn(
        "value", F.expr(f"if({IS_TIMED_PREDICT_CALL}, latency_ms, NULL)")
    )
    counts = {
        "calls": F.count("*"),
        "errors_5xx": count_status_class(5),
        "errors_4xx": count_status_class(4),
    }
    metric_exprs = [
        f"sum(errors_{status}) / sum(calls) AS share_{status}"
        for status in ("5xx", "4xx")
    ]
    for percentile in (95, 99):
        rank = f"({percentile} * copies_total + 99) div 100"
        metric_exprs.append(f"{sql_value_at(rank)} AS p{percentile}_ms")
    return (
        compute_cumulative_value_counts(latencies_df, by, **counts)
        .groupBy(*by)
        .agg(*map(F.expr, metric_exprs))
    )


def estimate_latency_percentiles(calls_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate latency percentiles per group with a mergeable sketch (rank error within 0.01%)."""
    quantiles = [percentile / 100 for percentile in LATENCY_TARGETS_MS]
    percentiles_df = calls_df.groupBy(*by).agg(
        F.count("*").alias("request_count"),
        F.percentile_approx("latency_ms", quantiles, accuracy=10_000).alias("found"),
    )
    target_checks = [
        f"found[{i}] < {target}" for i, target in enumerate(LATENCY_TARGETS_MS.values())
    ]
    return percentiles_df.selectExpr(
        *by,
        "request_count",
        *[
            f"found[{i}] AS p{percentile}_ms"
            for i, percentile in enumerate(LATENCY_TARGETS_MS)
        ],
        f"{' AND '.join(target_checks)} AS meets_targets",
    )
