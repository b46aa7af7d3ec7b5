"""Tests for drift baselines, drift reports and count windows (against a sequential replay)."""

import json
import math
import random
from collections import Counter, defaultdict, deque

import numpy as np
import pytest

from holdfast.errors import MissingInputError
from holdfast.operators.requests import parse_request_features
from holdfast.plans import drift
from holdfast.schema import CONTINUOUS_FEATURES
from holdfast.sources.baselines import (
    BASELINE_FILE_NAME,
    load_baseline,
    read_baseline_json,
)
from holdfast.sources.tables import read_table
from holdfast.streaming.drift import get_covering_batches, psi_count_windows_stream
from tests.builders import body, make_customer, request
from tests.comparing import (
    assert_matches_sql,
    collect_by_key,
    get_published_path,
    collect_records,
)


@pytest.fixture
def with_baseline(spark, data, small_dir):
    return data.copy(small_dir, "drift_baseline")


def test_published_baseline_round_trips_with_table_schema(
    spark, data, small_dir, output
):
    rows = [
        make_customer(tenure=0, gender="Male"),
        make_customer(tenure=72),
        make_customer(tenure=None),
    ]
    data.add("subscribers", [row | {"total_charges": " "} for row in rows])
    assert_matches_sql(spark, drift.build_drift_baseline, data.path, output=output)

    baseline_path = get_published_path(spark, output) / BASELINE_FILE_NAME
    assert json.loads(baseline_path.read_text())["total_rows"] == 3
    baseline_df = read_baseline_json(spark, str(baseline_path))
    assert baseline_df.dtypes == read_table(spark, small_dir, "drift_baseline").dtypes
    actual = collect_by_key(baseline_df, "feature")
    assert tuple(actual["tenure"].bins[0]) == (-0.072, 7.2, 1, 0.3333)
    genders = list(map(tuple, actual["gender"].categories))
    assert genders == [("Female", 2, 0.6667), ("Male", 1, 0.3333)]
    assert load_baseline(spark, output).ranges["tenure"] == (0, 72)


def test_missing_baseline_raises_missing_input_error(spark, data):
    with pytest.raises(MissingInputError, match="drift_baseline"):
        drift.request_drift_report(spark, data.path)
    with pytest.raises(MissingInputError, match="baseline document"):
        read_baseline_json(spark, f"{data.path}/{BASELINE_FILE_NAME}")


def test_drift_report_publishes_each_drifted_value(spark, with_baseline, output):
    normal = request(body(tenure=0, senior_citizen="1"))
    drifted = request(body(tenure=-1, contract="one year", gender="", partner=None))
    with_baseline.add("scoring_requests", [normal, drifted])
    actual = collect_by_key(
        drift.request_drift_report(spark, with_baseline.path, output), "request_no"
    )
    assert actual[normal["request_no"]][1:] == (19, 0, False, [])
    assert actual[drifted["request_no"]][1:] == (
        18,
        3,
        True,
        ["contract", "gender", "tenure"],
    )
    published_df = spark.read.parquet(
        str(get_published_path(spark, output) / "drifted_readings")
    )
    assert sorted(row[1:] for row in published_df.collect()) == [
        ("contract", "categorical", "one year"),
        ("gender", "categorical", ""),
        ("tenure", "numeric", "-1.0"),
    ]


@pytest.mark.parametrize(
    "job",
    [drift.request_drift_report, drift.unseen_categories, drift.psi_count_windows],
)
def test_jobs_match_sql_with_incomplete_baseline(spark, data, job):
    baseline_rows = [
        {"feature": "tenure", "feature_type": "numeric", "max_value": 5.0},
        {"feature": "gender", "feature_type": "categorical"},
        {"feature": "shoe_size", "feature_type": "numeric"},
    ]
    requests = [request(body(tenure=i % 9 - 2), i) for i in range(210)]
    data.add("drift_baseline", baseline_rows).add("scoring_requests", requests)
    assert_matches_sql(spark, job, data.path)


def test_chi_square_matches_full_contingency_table(spark, sample_dir):
    baseline_counts = load_baseline(spark, sample_dir).categories
    request_counts = defaultdict(Counter)
    for row in collect_records(
        parse_request_features(read_table(spark, sample_dir, "scoring_requests"))
    ):
        for feature in (name for name in baseline_counts if row[name] is not None):
            request_counts[row["received_at"].date(), feature][row[feature]] += 1

    actual = collect_by_key(
        drift.chi2_drift(spark, sample_dir), "request_date", "feature"
    )
    assert actual.keys() == request_counts.keys()
    for (day, feature), counts in request_counts.items():
        categories = {*counts, *baseline_counts[feature]}
        observed = np.array(
            [
                [baseline_counts[feature].get(value, 0), counts[value]]
                for value in categories
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        result = actual[day, feature]
        assert (result.value_count, result.degrees_freedom) == (
            counts.total(),
            len(categories) - 1,
        )
        assert result.chi2_statistic == pytest.approx(
            ((observed - expected) ** 2 / expected).sum()
        )
        assert result.has_drift == (1e-9 <= result.p_value < 0.05)


@pytest.fixture(scope="module")
def patchy_traffic():
    """Generate out-of-order requests, skewed to one replica, with varying missing rates per feature."""
    rng, requests = random.Random(7), []
    for i in range(4000):
        values = {"tenure": rng.randrange(90), "monthly_charges": rng.uniform(10, 130)}
        values["total_charges"] = rng.expovariate(1 / 2000)
        has_outage = 1000 < i < 2200
        fill_rates = {
            "tenure": 1,
            "monthly_charges": 0.85,
            "total_charges": 0 if has_outage else 0.3,
        }
        payload = {
            name: value
            for name, value in values.items()
            if rng.random() < fill_rates[name]
        }
        request_body = json.dumps(payload) if rng.random() < 0.95 else "unreadable"
        requests.append(
            request(request_body, i + rng.randrange(30), rng.choice("aaab"))
        )
    return requests


def replay_drift_monitor(requests, bins):
    request_counts = Counter()
    window_counts = Counter()
    windows = []
    buffers = defaultdict(lambda: deque(maxlen=200))
    for record in (row for row in requests if row["request_body"] != "unreadable"):
        replica = record["replica_name"]
        values = json.loads(record["request_body"])
        request_counts[replica] += 1
        for feature in CONTINUOUS_FEATURES:
            buffer = buffers[replica, feature]
            buffer.extend([values[feature]] if feature in values else [])
            if request_counts[replica] % 50 == 0 and len(buffer) == 200:
                psi = 0.0
                for lower, upper, expected_share in bins[feature]:
                    actual_share = max(
                        sum(lower <= value <= upper for value in buffer) / 200, 1e-6
                    )
                    psi += (actual_share - expected_share) * math.log(
                        actual_share / expected_share
                    )
                window_counts[replica, feature] += 1
                window = {"replica_name": replica, "feature": feature, "psi": psi}
                window.update(
                    window_no=window_counts[replica, feature],
                    closed_at=record["received_at"],
                )
                windows.append(window)
                buffer.clear()
    return windows


def test_compaction_covers_each_batch_once_with_bounded_directory_count():
    batch_counts = {}
    for batch_id in range(3000):
        compacted_ids = set(get_covering_batches(batch_id - 1)) - set(
            get_covering_batches(batch_id)
        )
        batch_counts[batch_id] = 1 + sum(
            batch_counts[compacted_id] for compacted_id in compacted_ids
        )
        assert (
            sum(
                batch_counts[covering_id]
                for covering_id in get_covering_batches(batch_id)
            )
            == batch_id + 1
        )
        assert len(get_covering_batches(batch_id)) <= 11
