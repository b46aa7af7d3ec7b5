"""Tests for reports on small datasets with hand-calculated expected values."""

import json
import math
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from holdfast.errors import DataError
from holdfast.functions.times import DAY
from holdfast.plans import drift, evaluation, experiments, exploration, service
from tests.builders import make_api_call, make_customer, metric, request, run, scores
from tests.comparing import get_published_path

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 3, day) for day in range(3, 7))
# Population stability index (PSI) of 75/25 and 100/0 splits against a 50/50 baseline.
# The proportion of an empty bin is floored at 1e-6.
PSI_THREE_TO_ONE_SPLIT = math.log(3) / 4
PSI_ALL_IN_ONE_BIN = math.log(2) / 2 + (0.5 - 1e-6) * math.log(500_000)


def at(seconds):
    return datetime(2025, 3, 3) + timedelta(seconds=seconds)


def sent(seconds=0, replica="a", **features):
    return request(json.dumps(features), seconds, replica)


def listed(df, *columns):
    return list(map(tuple, df.select(*columns).orderBy(*columns).collect()))


@pytest.fixture
def monitored(spark, data):
    """Write a drift baseline and return a function that adds requests and returns the data path.

    The baseline has two equally weighted tenure bins (0-10 and 10-20) and one gender category.
    """
    bins = [
        {"lower_edge": lower, "upper_edge": lower + 10, "proportion": 0.5}
        for lower in (0, 10)
    ]
    tenure = {"feature": "tenure", "min_value": 0, "max_value": 20, "bins": bins}
    gender = {
        "feature": "gender",
        "categories": [{"category": "Female", "row_count": 1}],
    }
    data.add("drift_baseline", [tenure, gender])
    return lambda requests: data.add("scoring_requests", requests).path


def test_ks_statistic_handles_tied_values(spark, data, monitored):
    data.add("subscribers", [make_customer(tenure=months) for months in (1, 2, 2, 3)])
    (row,) = drift.ks_drift(
        spark, monitored(sent(tenure=n) for n in (2, 2, 2, 5))
    ).collect()
    assert row[:4] == ("tenure", 4, 4, 0.25)
    assert (row.p_value, row.has_drift) == (approx(0.99963, abs=1e-5), False)


def test_daily_feature_stats_psi_and_drift_counters(spark, monitored):
    requests = [sent(tenure=months, gender="Female") for months in (1, 3, 5, 15)]
    requests += [
        sent(DAY, tenure=10),
        sent(2 * DAY, tenure=21, gender="x"),
        sent(tenure="many"),
    ]
    path = monitored(requests)
    columns = "request_date", "value_count", "mean_value", "median_value", "std_value"
    assert listed(drift.daily_feature_stats(spark, path), *columns) == [
        (MONDAY, 4, 6, 4, approx(math.sqrt(116 / 3))),
        (TUESDAY, 1, 10, 10, None),
        (WEDNESDAY, 1, 21, 21, None),
    ]
    # Tuesday's value is on the shared edge and counts in both bins; Wednesday's is out of range.
    assert listed(drift.psi_daily(spark, path), "request_date", "psi") == [
        (MONDAY, approx(PSI_THREE_TO_ONE_SPLIT)),
        (TUESDAY, approx(math.log(2))),
        (WEDNESDAY, approx((1 - 2e-6) * math.log(500_000))),
    ]
    counters = listed(
        drift.drift_counters(spark, path), "feature", "checks", "detections"
    )
    assert counters == [("gender", 5, 1), ("tenure", 6, 1)]


def test_retrain_trigger_decision_for_each_condition(spark, data, monitored):
    stable_requests = [
        sent(day * DAY, tenure=months) for day in (0, 1, 3) for months in (5, 15) * 10
    ]
    drifted_requests = (
        [sent(0, gender="x")] * 3
        + [sent(DAY, gender="x")] * 5
        + [sent(2 * DAY, tenure=5)]
    )
    holdout_scores = scores([0, 1], [0.2, 0.8]) + scores(
        [1], [0.1], scored_at=at(3 * DAY)
    )
    data.add("holdout_scores", holdout_scores)
    result_df = drift.retrain_trigger(
        spark, monitored(stable_requests + drifted_requests)
    )
    assert listed(
        result_df, "request_date", "drifted_share", "max_psi", "roc_auc", "decision"
    ) == [
        (MONDAY, 3 / 23, 0, 1, "keep"),
        (TUESDAY, 0.2, 0, 1, "investigate"),
        (WEDNESDAY, 0, approx(PSI_ALL_IN_ONE_BIN), 1, "retrain"),
        (THURSDAY, 0, 0, 0.5, "retrain"),
    ]


def test_drift_alert_does_not_fire_before_pending_period_elapses(spark, monitored):
    # Each request keeps the alert condition true for 285 seconds; the pending period is 600.
    offsets = [0, 300, 3600, 3900, 3915]
    alerts_df = drift.drift_alerts(
        spark, monitored(sent(offset, tenure=5, gender="x") for offset in offsets)
    )
    columns = "active_from", "firing_from", "last_active", "peak_value"
    assert listed(alerts_df, *columns) == [(at(3600), at(4200), at(4200), 0.5)]


def test_drift_share_series_reports_windowed_and_cumulative_counts(spark, monitored):
    requests = [
        sent(0, tenure=99, gender="x"),
        *[sent(1, tenure=5)] * 9,
        sent(3600, tenure=-1),
    ]
    result_df = drift.drift_share_series(
        spark, monitored([*requests, sent(900, partner="Yes")])
    )
    assert listed(
        result_df, "window_end", "checks", "detections", "total_detections", "severity"
    ) == [
        (at(0), 2, 2, 2, "CRITICAL"),
        *[(at(60 * minute), 11, 2, 2, "WARNING") for minute in range(1, 5)],
        (at(300), 9, 0, 2, "OK"),
        *[(at(60 * minute), 1, 1, 3, "CRITICAL") for minute in range(60, 65)],
    ]


def test_psi_alert_stays_active_until_next_window(spark, monitored):
    def make_window(seconds, replica, lower_bin_count):
        return [
            sent(seconds, replica, tenure=5 if n < lower_bin_count else 15)
            for n in range(200)
        ]

    # Both replicas report a 75/25 split, but replica b recovers one evaluation interval before
    # the pending period ends.
    requests = (
        make_window(0, "a", 150) + make_window(75, "a", 100) + make_window(0, "b", 150)
    )
    path = monitored(requests + make_window(60, "b", 100) + make_window(900, "b", 200))
    columns = "replica_name", "window_no", "psi", "drift_status"
    latest = listed(drift.latest_psi(spark, path), *columns)
    assert latest == [
        ("a", 2, 0, "stable"),
        ("b", 3, approx(PSI_ALL_IN_ONE_BIN), "significant"),
    ]
    columns = "alert_name", "replica_name", "firing_from", "last_active", "peak_value"
    alerts = listed(drift.psi_alerts(spark, path), *columns)
    assert alerts == [("SignificantPSI", "a", at(60), at(60), 0.2747)]


@pytest.fixture
def scored(spark, data):
    """Write four holdout scores for a yearly-contract customer and one for an unknown customer."""
    matched_scores = scores([0, 1, 0, 1], [0.12, 0.33, 0.5, 0.82], customer_id="c")
    data.add("subscribers", [make_customer(customer_id="c", contract="Yearly")])
    return data.add("holdout_scores", matched_scores + scores([0], [0.97])).path


def test_segment_thresholds_with_custom_costs(spark, scored):
    sweep_df = evaluation.segment_threshold_sweep(spark, scored, ["contract"], 10, 1)
    costs = listed(sweep_df, "segment_value", "threshold_no", "total_cost")
    expected_yearly_costs = [2] * 2 + [1] * 4 + [11] * 4 + [10] * 6 + [20] * 3
    assert [cost for *_, cost in costs] == [1] * 19 + expected_yearly_costs
    columns = "segment_value", "threshold", "total_cost", "default_cost"
    thresholds = listed(
        evaluation.segment_thresholds(spark, scored, ["contract"], 1, 10), *columns
    )
    assert thresholds == [("(unknown)", 0.05, 10, 10), ("Yearly", 0.55, 1, 11)]
    optimal_df = evaluation.optimal_threshold(spark, scored, 1, 10)
    assert listed(optimal_df, "threshold", "total_cost") == [(0.55, 11)]


def test_custom_calibration_bins_risk_bands_and_top_k_cutoffs(spark, scored):
    # A score of 0.5 falls in the upper bin for ECE but the lower bin for the calibration curve.
    assert evaluation.calibration_error(spark, scored, bins=2).first().ece == approx(
        1.84 / 5
    )
    curve_df = evaluation.calibration_curve(spark, scored, bins=2)
    assert listed(curve_df, "bin_no", "row_count", "churn_rate") == [
        (0, 3, 1 / 3),
        (1, 2, 0.5),
    ]
    bands_df = evaluation.risk_band_metrics(spark, scored, band_limits=[0.5, 0.9])
    assert listed(bands_df, "risk_band", "row_count") == [
        ("High", 1),
        ("Low", 2),
        ("Medium", 2),
    ]
    top_k_df = evaluation.precision_at_k(spark, scored, counts=[1], percentages=[90])
    columns = "cutoff_name", "selected_rows", "churners_found"
    assert listed(top_k_df, *columns) == [("top_1", 1, 0), ("top_90pct", 4, 2)]
    with pytest.raises(DataError, match="two rising limits"):
        evaluation.risk_band_metrics(spark, scored, band_limits=[0.9, 0.5])


def test_similar_model_names_get_distinct_partition_dirs(spark, data, output):
    names = ["a_b", "a/b", "A_B", "x" * 100 + "1", "x" * 100 + "2"]
    data.add(
        "holdout_scores", [row for name in names for row in scores([1], [0.5], name)]
    )
    evaluation.threshold_sweep(spark, data.path, output)
    assert (
        len(list((get_published_path(spark, output) / "sweeps").glob("model=*"))) == 5
    )


def test_tenure_segment_upper_bounds_are_inclusive(spark, data):
    months = [-1, 0, 12, 13, 24, 25, 48, 49]
    data.add(
        "subscribers",
        [make_customer(customer_id=f"{n + 1:02d}", tenure=n) for n in months],
    )
    rows = listed(
        exploration.rfm_segments(spark, data.path), "customer_id", "tenure_segment"
    )
    segments = [segment for _, segment in rows]
    assert (segments[0], list(map(segments.index, segments))) == (
        None,
        [0, 1, 1, 3, 3, 5, 5, 7],
    )
    tenure_stats_df = exploration.describe_numeric(spark, data.path).filter(
        "feature = 'tenure'"
    )
    assert listed(tenure_stats_df, "q1_value", "median_value", "q3_value") == [
        (9, 18.5, 30.75)
    ]


def test_latency_bucket_boundaries_and_invalid_status_codes(spark, data):
    log = [
        make_api_call(latency_ms=ms) for ms in (5.0, 5.1, 10_000.0, 10_000.1, math.nan)
    ]
    log += [
        make_api_call(latency_ms=None, status_code=code)
        for code in ("500", "5000", "404", None)
    ]
    data.add("access_log", log + log[:2])
    buckets = listed(
        service.latency_histogram(spark, data.path), "bucket_no", "cumulative_count"
    )
    assert [count for _, count in buckets] == [1] + [2] * 12 + [3, 4]
    ratios_df = service.status_ratios(spark, data.path)
    rows = listed(
        ratios_df, "window_end", "request_count", "share_2xx", "share_4xx", "share_5xx"
    )
    assert rows == [(at(60 * minute), 8, 5 / 8, 1 / 8, 1 / 8) for minute in range(5)]


def test_early_stopping_resets_patience_only_on_min_delta_improvement(spark, data):
    losses = [1.0, 0.95, math.nan, 0.89, 0.85, 0.80, 0.9, 0.1]
    data.add(
        "run_metrics",
        [metric("r", "val_loss", x, step) for step, x in enumerate(losses)],
    )
    result_df = experiments.early_stop_replay(
        spark, data.path, patience=3, min_delta=0.1
    )
    assert result_df.collect() == [("r", 8, 6, 1, 5, 0.80)]


def test_run_is_promoted_only_if_neither_auc_nor_f1_regresses(spark, data):
    run_metrics = {"a": (0.7, 0.5), "b": (0.9, 0.4), "c": (0.7, 0.5), "d": (0.6, 0.9)}
    metric_names = ("test_roc_auc", "test_f1_score")
    data.add(
        "run_metrics",
        [
            metric(r, *pair)
            for r in run_metrics
            for pair in zip(metric_names, run_metrics[r])
        ],
    )
    data.add("experiment_runs", map(run, run_metrics))
    history_df = experiments.promotion_history(spark, data.path)
    assert listed(history_df, "run_id", "current_run_id", "promoted") == [
        ("a", None, True),
        ("b", "a", False),
        ("c", "a", True),
        ("d", "c", False),
    ]
