"""Tests for service reports at window, bucket and alert pending-period boundaries."""

import math
from datetime import timedelta

import numpy as np

from holdfast.functions.times import DAY
from holdfast.plans import service
from tests.builders import START_TIME, make_api_call
from tests.comparing import collect_by_key, get_published_path, collect_records


def test_alert_fires_only_after_pending_period_even_across_midnight(spark, data):
    transient_errors = [make_api_call(600, status_code="422")]
    sustained_errors = [
        make_api_call(DAY - 60, status_code="422"),
        make_api_call(DAY - 45, status_code="404"),
    ]
    data.add("access_log", transient_errors + sustained_errors)
    (alert,) = collect_records(service.error_rate_alerts(spark, data.path))
    assert (alert["alert_name"], alert["peak_value"]) == ("HighErrorRate4xx", 1.0)
    assert alert["active_from"] == START_TIME + timedelta(days=1, seconds=-60)
    assert (
        alert["firing_from"]
        == alert["last_active"]
        == START_TIME + timedelta(days=1, seconds=240)
    )


def test_calls_breaching_custom_slo_are_published_without_duplicates(
    spark, data, output
):
    slow_call = make_api_call(latency_ms=100.1, request_id="slow")
    data.add("access_log", [slow_call, slow_call, make_api_call(latency_ms=100.0)])
    assert (
        service.slo_breaches(spark, data.path, output, 100.0).first().breach_share
        == 0.5
    )
    breaches_df = spark.read.parquet(
        str(get_published_path(spark, output) / "breaching_calls")
    )
    assert [row.request_id for row in breaches_df.collect()] == ["slow"]


def test_approximate_percentiles_are_observed_latencies_within_rank_tolerance(
    spark, data
):
    rng = np.random.default_rng(8)
    latencies_by_replica = {
        "busy": rng.lognormal(3, 1, 60_000),
        "slow": rng.lognormal(6, 1, 7),
    }
    log = [
        make_api_call(replica_name=name, latency_ms=ms)
        for name in latencies_by_replica
        for ms in latencies_by_replica[name]
    ]
    data.add("access_log", log).add("access_log", log[:500])
    percentiles = collect_by_key(
        service.latency_percentiles_approx(spark, data.path), "replica_name"
    )
    for name, latencies in latencies_by_replica.items():
        row = percentiles[name]
        count = len(latencies)
        sorted_latencies = sorted(latencies)
        assert (row.request_count, row.meets_targets) == (count, name == "busy")
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert (
                abs(sorted_latencies.index(estimate) + 1 - quantile * count)
                <= 0.001 * count + 1
            )
