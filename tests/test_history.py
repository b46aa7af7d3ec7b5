"""Tests for risk history, backtesting and concept drift on synthetic monthly extracts."""

from datetime import date

import numpy as np
import pytest

from holdfast.plans import history
from holdfast.plans.evaluation import calibration_error
from holdfast.plans.extracts import read_quarantined_lines
from holdfast.plans.history import concept_drift, monthly_backtest, risk_history
from tests.builders import CSV_HEADER, make_csv_line, make_customer, make_extract_lines
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    compute_reference_probabilities,
    get_published_path,
    read_csv,
    collect_records,
)

JANUARY, FEBRUARY, APRIL = (date(2025, month, 1) for month in (1, 2, 4))
HIGH_RISK_ATTRIBUTES = {
    "internet_service": "Fiber optic",
    "payment_method": "Electronic check",
    "tenure": 1,
}


def make_delivery(file_name, month, delivered=None, **customers):
    lines = [
        make_csv_line(customer_id=customer_id.strip("_"), **overrides)
        for customer_id, overrides in customers.items()
    ]
    return make_extract_lines(file_name, [CSV_HEADER, *lines], month, delivered)


@pytest.fixture(scope="module")
def deliveries():
    churned = {"churn": "Yes"}
    unlabeled = {"churn": ""}
    return {
        "jan": make_delivery(
            "jan",
            1,
            stays={},
            leaves=HIGH_RISK_ATTRIBUTES,
            refused={},
            absent={},
            unknown={},
        ),
        "feb": make_delivery(
            "feb",
            2,
            stays={},
            leaves=churned,
            refused={"tenure": -1},
            unknown=unlabeled,
        ),
        "apr": make_delivery(
            "apr", 4, stays={}, absent=churned, _={}, cut={"tenure": "x"}
        ),
        "feb-corrected": make_delivery(
            "feb-corrected", 2, 6, stays=HIGH_RISK_ATTRIBUTES
        ),
    }


@pytest.fixture
def with_model(spark, data, small_dir):
    return data.copy(small_dir, "model_inputs", "model_units")


@pytest.fixture(scope="module")
def chances(small_dir):
    base_prob, high_prob = compute_reference_probabilities(
        small_dir, [make_customer(), make_customer(**HIGH_RISK_ATTRIBUTES)]
    )
    assert base_prob < high_prob
    return base_prob, high_prob


def test_new_extracts_rewrite_only_affected_month_partitions(
    spark, with_model, deliveries, chances, output, monkeypatch
):
    (base_prob, high_prob), band_limits = chances, (0, np.mean(chances))

    def update_history(*file_names):
        with_model.add(
            "extract_lines", [line for name in file_names for line in deliveries[name]]
        )
        return risk_history(spark, with_model.path, output, band_limits=band_limits)

    rows_before = collect_records(update_history("feb-corrected", "jan"))
    (band_transition,) = read_csv(get_published_path(spark, output) / "report")
    assert list(band_transition.values()) == ["2025-02-01", "High", "Medium", "1"]
    version_path = get_published_path(spark, output)
    assert_same_rows(collect_records(update_history()), rows_before)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(history, "write_report", lambda *_: 1 / 0)
        update_history("feb", "apr")
    assert get_published_path(spark, output) == version_path

    actual = collect_by_key(update_history(), "month_start", "customer_id")
    rewritten_partitions = sorted(
        path.name
        for path in (get_published_path(spark, output) / "scores").glob("month=*")
    )
    assert rewritten_partitions == ["month=2025-02-01", "month=2025-04-01"]
    no_prior_month = pytest.approx((base_prob, "Medium", None, None))
    assert {key: row[2:] for key, row in actual.items()} == {
        **{
            (JANUARY, customer_id): no_prior_month
            for customer_id in ("stays", "refused", "absent", "unknown")
        },
        (JANUARY, "leaves"): pytest.approx((high_prob, "High", None, None)),
        (FEBRUARY, "stays"): pytest.approx((high_prob, "High", base_prob, "Medium")),
        (FEBRUARY, "unknown"): pytest.approx(
            (base_prob, "Medium", base_prob, "Medium")
        ),
        (APRIL, "stays"): no_prior_month,
    }
    reasons = sorted(
        row.reason for row in read_quarantined_lines(spark, output).collect()
    )
    assert reasons == ["bad_tenure", "no_customer_id"]
    rejected_df = spark.read.parquet(str(get_published_path(spark, output) / "refused"))
    assert rejected_df.select("customer_id", "reasons").collect() == [
        ("refused", ["tenure_range"])
    ]


def test_backtest_evaluates_scores_against_next_month_labels(
    spark, with_model, deliveries, chances, output
):
    base_prob, high_prob = chances
    with_model.add("extract_lines", sum(deliveries.values(), []))
    settings = {
        "false_negative_cost": 100,
        "false_positive_cost": 1,
        "campaign_percentage": 34,
    }
    settings |= {
        "band_limits": (0, np.mean(chances)),
        "counts": [2],
        "percentages": [],
        "bins": 1,
    }
    (actual,) = monthly_backtest(spark, with_model.path, output, **settings).collect()

    assert actual[:5] == (JANUARY, 5, 3, 1, 1.0)
    assert actual.brier_score == pytest.approx(
        (2 * base_prob**2 + (1 - high_prob) ** 2) / 3
    )
    assert actual.ece == pytest.approx(abs(1 - high_prob - 2 * base_prob) / 3)
    assert actual[7:] == (100 * (high_prob <= 0.5) + 2 * (base_prob > 0.5), 1, 1)
    table_names = ("campaigns", "risk_bands", "calibration", "thresholds")
    published_dfs = [
        spark.read.parquet(str(get_published_path(spark, output) / name))
        for name in table_names
    ]
    assert [df.count() for df in published_dfs] == [2, 3, 1, 1]
    assert calibration_error(spark, output).first().brier_score == pytest.approx(
        actual.brier_score
    )


def test_concept_drift_association_strength_matches_hand_computed_values(spark, data):
    def make_monthly_extract(month, contracts, labels):
        values = enumerate(zip(contracts, labels.split(), strict=True))
        customers = {
            f"c{n}": {"tenure": n, "contract": c, "churn": label}
            for n, (c, label) in values
        }
        return make_delivery(f"month-{month}", month, **customers)

    lines = make_monthly_extract(1, "aabb", "No No Yes Yes") + make_monthly_extract(
        2, "aabbb", "No Yes No Yes Maybe"
    )
    data.add("extract_lines", lines + make_monthly_extract(4, "ab", "No No"))
    actual = collect_by_key(concept_drift(spark, data.path), "month_start", "feature")
    assert len(actual) == 3 * 19
    assert actual[JANUARY, "tenure"][2:] == pytest.approx(
        (4, 0.5, 0.8**0.5, None, None)
    )
    assert actual[FEBRUARY, "tenure"].strength == pytest.approx(0.2**0.5)
    assert actual[FEBRUARY, "contract"][2:] == (4, 0.5, 0.0, 0.5, 1.0)
    assert actual[FEBRUARY, "gender"][4:] == (None, 0.5, None)
    assert actual[APRIL, "contract"][2:] == (2, 0.0, None, None, None)
