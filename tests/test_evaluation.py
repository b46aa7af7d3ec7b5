"""Tests for model evaluation: hand-computed metrics, edge cases and approximation tolerances."""

import math

import numpy as np
import pytest

from holdfast.functions.times import utc_day
from holdfast.operators.evaluation import filter_valid_scores
from holdfast.operators.ranking import compute_auc_metrics
from holdfast.plans import evaluation
from holdfast.sources.tables import read_table
from tests.builders import scores
from tests.comparing import collect_by_key, get_published_path, read_csv


@pytest.fixture
def worked(spark, data):
    return data.add(
        "holdout_scores", scores([0, 1, 0, 1, 1, 0], [0.1, 0.9, 0.4, 0.4, 0.8, 0.7])
    )


def test_binary_metrics_match_hand_computed_values(spark, worked):
    actual = evaluation.binary_metrics(spark, worked.path).first()
    assert (actual.tn, actual.fp, actual.fn, actual.tp) == (2, 1, 1, 2)
    assert actual.f1_score == pytest.approx(2 / 3)
    assert actual.roc_auc == pytest.approx(7.5 / 9)
    assert actual.pr_auc == pytest.approx((1 + 1 + 3 / 5) / 3)
    assert actual.brier_score == pytest.approx(
        (0.01 + 0.01 + 0.16 + 0.36 + 0.04 + 0.49) / 6
    )


def test_cost_analysis_accepts_custom_costs(spark, worked):
    actual = evaluation.cost_analysis(spark, worked.path, 3, 2).first()
    assert (
        actual.total_cost,
        actual.savings_vs_no_action,
        actual.cost_false_positives,
    ) == (5, 6, 2)
    assert actual.normalized_cost == pytest.approx(5 / 6)


def test_threshold_sweep_writes_thresholds_in_input_order(spark, worked, output):
    evaluation.threshold_sweep(spark, worked.path, output, [0.7, 0.3, 0.95], 10, 1)
    rows = read_csv(get_published_path(spark, output) / "sweeps" / "model=mlp")
    actual = [(row["threshold"], row["total_cost"]) for row in rows]
    assert actual == [("0.7", "11"), ("0.3", "2"), ("0.95", "30")]


def test_model_comparison_writes_one_column_per_model(spark, worked, output):
    evaluation.model_comparison_table(spark, worked.path, output, ["mlp", "absent.v2"])
    rows = read_csv(get_published_path(spark, output) / "comparison")
    assert len(rows) == 15
    assert {"metric_name": "total_cost", "mlp": "550.0", "absent.v2": ""} in rows


@pytest.mark.parametrize(
    ("neural", "advice"),
    [
        ([0.1, 0.2, 0.8, 0.9], "mlp"),
        ([0.1, 0.6, 0.4, 0.9], "logistic"),
        ([0.1, 0.2, 0.3, 0.4], "case_by_case"),
        ([0.1, 0.2, None, None], "insufficient"),
    ],
)
def test_recommends_mlp_only_if_better_on_ranking_and_cost(spark, data, neural, advice):
    labels = [0, 0, 1, 1]
    rows = scores(labels, neural) + scores(labels, [0.1, 0.6, 0.4, 0.9], "logistic")
    data.add("holdout_scores", rows)
    assert (
        evaluation.model_recommendation(spark, data.path).first().recommendation
        == advice
    )


def assert_estimates_are_close(spark, data_dir):
    keys = ["model_name", "score_date"]
    valid_df = filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))
    exact = collect_by_key(
        compute_auc_metrics(
            valid_df.withColumn("score_date", utc_day("scored_at")), keys
        ),
        *keys
    )
    estimates = collect_by_key(
        evaluation.ranking_metrics_approx(spark, data_dir), *keys
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert (row.row_count, row.churners) == (
            exact[key].row_count,
            exact[key].churners,
        )
        assert row.roc_auc == pytest.approx(exact[key].roc_auc or 0, abs=0.002)
        assert row.pr_auc == pytest.approx(exact[key].pr_auc or 0, abs=0.01)


def test_approximate_auc_is_within_tolerance(spark, sample_dir):
    assert_estimates_are_close(spark, sample_dir)


def test_approximate_auc_is_within_tolerance_with_all_scores_in_one_bin(spark, data):
    rng = np.random.default_rng(4)
    probabilities = rng.random(3000)
    labels = (rng.random(3000) < probabilities).astype(int).tolist()
    rows = scores(labels, 0.3 + probabilities * 1e-6, "crowded") + scores(
        labels, probabilities, "spread"
    )
    assert_estimates_are_close(spark, data.add("holdout_scores", rows).path)
