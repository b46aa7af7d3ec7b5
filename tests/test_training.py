"""End-to-end tests for training jobs: holdout performance, run tracking and model recovery."""

import json
import math

import numpy as np
import pytest

from holdfast.errors import DataError, MissingInputError
from holdfast.operators.evaluation import compute_binary_metrics
from holdfast.plans import experiments, training
from holdfast.plans.challengers import train_challengers
from holdfast.plans.scoring import score_subscribers
from holdfast.plans.training_suite import train_all_models
from holdfast.sources.models import load_model
from holdfast.sources.registry import read_registry, load_run_model
from holdfast.sources.tables import read_table
from tests.builders import make_customer
from tests.comparing import (
    collect_by_key,
    get_published_path,
    run_concurrently,
)

CARD_SECTIONS = {
    "primary_metrics",
    "calibration",
    "confusion_matrix",
    "cost_analysis",
    "risk_bands",
    "top_k",
}


def test_class_balancing_increases_mean_churn_probability(spark, small_dir):
    def compute_mean_probability(session, balance):
        scores_df = training.publish_plain_logistic(
            session, small_dir, balance=balance, neighbors=2
        )
        return scores_df.selectExpr("avg(churn_probability)").first()[0]

    futures = run_concurrently(spark, compute_mean_probability, [False, True])
    assert futures[True].result() > futures[False].result() + 0.05


def test_restart_resumes_from_failed_stage(spark, small_dir, output, monkeypatch):
    def get_run_statuses():
        runs = read_registry(spark, f"{output}/registry").runs.collect()
        return sorted((run.run_name.partition("_")[0], run.run_status) for run in runs)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(training.assessment, "fit_networks", lambda *_: 1 / 0)
        train_all_models(spark, small_dir, output)
    statuses_after_failure = [("dummy", "FINISHED")] * 3 + [("mlp", "FAILED")]
    assert get_run_statuses() == statuses_after_failure

    for _ in range(2):
        rows_by_model = collect_by_key(
            train_all_models(spark, small_dir, output), "model_name"
        )
    assert get_run_statuses() == sorted(
        [*statuses_after_failure, ("mlp", "FINISHED"), ("logistic", "FINISHED")]
    )
    assert [
        rows_by_model[name].stage_no for name in ("dummy_uniform", "mlp", "logistic")
    ] == [1, 2, 3]
    (version,) = {row.dataset_version for row in rows_by_model.values()}
    assert (
        get_published_path(spark, f"{output}/comparison/{version}") / "report.json"
    ).exists()
    registry_path = f"{output}/registry"
    restored_path = f"{output}/restored"
    experiments.recover_latest_runs(
        spark, registry_path, training.MLP_EXPERIMENT, output=restored_path
    )
    assert len(load_model(spark, restored_path).layers) == 4


def test_single_class_training_raises_and_saves_no_model(spark, data, output):
    with pytest.raises(DataError, match="both churn classes"):
        training.train_mlp(
            spark, data.add("subscribers", [make_customer()] * 20).path, output
        )
    with pytest.raises(MissingInputError, match="FAILED"):
        load_run_model(spark, f"{output}/registry", training.MLP_EXPERIMENT)
