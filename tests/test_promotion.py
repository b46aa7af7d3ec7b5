"""Tests for monthly retraining: promotion criteria, publishing and rollback."""

import json
import math
import random

import numpy as np
import pytest

from holdfast.errors import MissingInputError
from holdfast.execution import create_small_dataframe
from holdfast.operators.drift import compute_max_split_psi
from holdfast.plans import promotion
from holdfast.plans.experiments import run_details
from holdfast.plans.promotion import (
    retrain_and_promote,
    retrain_overfit_check,
    roll_back,
)
from holdfast.sources.baselines import load_baseline
from holdfast.sources.models import load_model
from holdfast.sources.versions import Versions
from tests.builders import CSV_HEADER, make_csv_line, make_extract_lines
from tests.comparing import collect_by_key, get_published_path


@pytest.fixture
def changed_market(spark, data, small_dir):
    """Simulate concept drift: long contracts churn, the opposite of what the stored model learned."""
    rng = random.Random(6)

    def make_line():
        contract, label = rng.choice([("Two year", "Yes"), ("Month-to-month", "No")])
        return make_csv_line(contract=contract, churn=label, tenure=rng.randrange(10))

    data.add(
        "extract_lines",
        make_extract_lines("too-old", [CSV_HEADER, make_line()], month=1),
    )
    data.add(
        "extract_lines",
        make_extract_lines("oldest", [CSV_HEADER, make_line()], month=2),
    )
    data.add(
        "extract_lines",
        make_extract_lines(
            "newest", [CSV_HEADER, *[make_line() for _ in range(1999)]], month=4
        ),
    )
    data.add(
        "extract_lines",
        make_extract_lines("nothing sound", [CSV_HEADER, "cut"], month=9),
    )
    return data.copy(small_dir, "model_inputs", "model_units", "drift_baseline")


def test_better_model_is_promoted_and_can_be_rolled_back(spark, changed_market, output):
    decision = retrain_and_promote(spark, changed_market.path, output).first()
    assert (decision.labelled_rows, decision.test_rows, decision.promoted) == (
        2000,
        400,
        True,
    )
    assert decision.new_roc_auc > 0.99 > decision.stored_roc_auc
    current_dir = f"{output}/current"
    assert load_model(spark, current_dir).encoder.names[4:] == ["contract_Two year"]
    assert load_baseline(spark, current_dir).ranges["tenure"] == (0, 9)

    roll_back(spark, output)
    assert (
        load_model(spark, current_dir).encoder
        == load_model(spark, changed_market.path).encoder
    )
    assert load_baseline(spark, current_dir) == load_baseline(
        spark, changed_market.path
    )


def test_publish_failure_preserves_previous_model(
    spark, changed_market, output, monkeypatch
):
    monkeypatch.setattr(promotion, "publish_baseline", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        retrain_and_promote(spark, changed_market.path, output)
    current_model = load_model(spark, f"{output}/current")
    assert current_model.encoder == load_model(spark, changed_market.path).encoder


def test_high_split_psi_blocks_promotion(spark, small_dir, output):
    decision = retrain_and_promote(spark, small_dir, output).first()
    assert decision.split_psi >= 0.1
    assert not decision.promoted
    assert Versions(spark, f"{output}/current").folder() is None
    with pytest.raises(MissingInputError, match="no earlier model"):
        roll_back(spark, output)


def test_overfitting_is_recorded_with_the_decision(spark, small_dir, output):
    metrics_by_split = collect_by_key(
        retrain_overfit_check(spark, small_dir, output), "split_name"
    )
    train = metrics_by_split["train"]
    test = metrics_by_split["test"]
    assert (
        test.row_count
        == math.ceil((train.row_count + test.row_count) / 5)
        == sum(test[2:6])
    )
    assert train[-3:-1] == (
        train.roc_auc - test.roc_auc,
        test.log_loss - train.log_loss,
    )
    assert (test.diagnosis == "suspected") == (
        test.auc_gap > 0.02 or test.loss_gap > 0.1
    )
    decision = json.loads(
        (
            get_published_path(spark, f"{output}/candidates") / "decision.json"
        ).read_text()
    )
    assert (decision["new_roc_auc"], decision["diagnosis"]) == (
        test.roc_auc,
        train.diagnosis,
    )
    entries = collect_by_key(run_details(spark, f"{output}/registry"), "entry_name")
    assert entries["train_log_loss"].metric_value == train.log_loss
    assert {"diagnosis", "promoted", "workers", "validation_share"} <= entries.keys()


def test_split_psi_is_maximum_across_numeric_features(spark):
    def make_split_df(totals):
        schema = "tenure bigint, monthly_charges double, total_charges double"
        return create_small_dataframe(
            spark, [(1, 1.0, total) for total in totals], schema
        )

    train = [0.0, 1.0, 5.0, 10.0]
    test = [0.5, 10.0, 10.0, 11.0]
    proportions = [
        np.histogram(split, 10, (0, 10))[0].clip(min=4e-6) / 4
        for split in (test, train)
    ]
    expected = sum((a - e) * math.log(a / e) for a, e in zip(*proportions, strict=True))
    assert compute_max_split_psi(
        make_split_df(train), make_split_df(test)
    ) == pytest.approx(expected)
