"""Tests for scoring with the stored model against a unit-by-unit reference forward pass."""

import json
import math

import numpy as np
import pytest

from holdfast.errors import DataError, MissingInputError
from holdfast.functions.times import DAY
from holdfast.operators.cleaning import filter_clean_complete_customers
from holdfast.plans.drift import drift_prediction_impact
from holdfast.plans.scoring import retention_targets, score_subscribers, validate_model
from holdfast.plans.service import shadow_scoring
from holdfast.session import temporary_settings
from holdfast.sources.models import load_model, save_model
from holdfast.sources.tables import read_table
from holdfast.streaming.scoring import read_quarantine, score_requests_stream
from tests.builders import (
    make_arrow_table,
    body,
    make_api_call,
    make_customer,
    request,
    read_stored_rows,
)
from tests.comparing import (
    collect_by_key,
    compute_reference_probabilities,
    get_published_path,
    collect_records,
)

MODEL_TABLES = ("model_inputs", "model_units")


@pytest.fixture
def with_model(spark, data, small_dir):
    return data.copy(small_dir, *MODEL_TABLES)


@pytest.fixture(scope="module")
def trusted(spark, sample_dir):
    rows = collect_records(
        filter_clean_complete_customers(read_table(spark, sample_dir, "subscribers"))
    )
    return rows, compute_reference_probabilities(sample_dir, rows)


def test_scoring_imputes_total_charges_and_rejects_invalid_rows(
    spark, with_model, output
):
    accepted = [
        (make_customer(total_charges=" 1.2e3 ", churn="Pending"), 1200.0),
        (make_customer(total_charges=None, contract="Forever", gender=None), 300.0),
        (make_customer(total_charges=None, tenure=0), 0.0),
        (make_customer(total_charges="n/a", tenure=1, customer_id=None), 0.0),
    ]
    rejected = [
        make_customer(customer_id="blank total", total_charges=" "),
        make_customer(
            customer_id="gaps", tenure=None, monthly_charges=math.nan, partner="yes"
        ),
    ]
    with_model.add("subscribers", [row for row, _ in accepted] + rejected)
    for _ in range(2):
        scores = collect_by_key(
            score_subscribers(spark, with_model.path, output), "customer_id"
        )

    imputed_rows = [row | {"total_charges": total} for row, total in accepted]
    assert len(scores) == len(imputed_rows)
    for row, probability in zip(
        imputed_rows,
        compute_reference_probabilities(with_model.path, imputed_rows),
        strict=True,
    ):
        scored_row = scores[row["customer_id"]]
        assert scored_row.total_used == row["total_charges"]
        assert scored_row.churn_probability == pytest.approx(probability, rel=1e-12)
    rejected_by_id = collect_by_key(
        spark.read.parquet(str(get_published_path(spark, output) / "refused")),
        "customer_id",
    )
    assert rejected_by_id["blank total"].reasons == ["total_below_monthly"]
    assert rejected_by_id["gaps"].reasons == [
        "tenure_missing",
        "monthly_charges_missing",
        "partner_yes_no",
    ]


def test_scores_are_independent_of_arrow_batch_size(spark, small_dir):
    def collect_scores():
        return sorted(
            score_subscribers(spark, small_dir).select("churn_probability").collect()
        )

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        small_batch_scores = collect_scores()
    assert small_batch_scores == collect_scores()


def test_units_without_batch_norm_round_trip_through_save_and_load(
    spark, data, small_dir, output
):
    units = read_stored_rows(small_dir, "model_units")[::-1]
    units[100]["batch_norm"] = None
    data.copy(small_dir, "model_inputs").add("model_units", units).add(
        "subscribers", [make_customer()]
    )
    save_model(spark, load_model(spark, data.path), output)
    actual = (
        score_subscribers(spark, data.path, model_dir=output).first().churn_probability
    )
    assert [actual] == pytest.approx(
        compute_reference_probabilities(data.path, [make_customer()]), rel=1e-12
    )


def test_missing_model_or_shape_mismatch_raises_clear_error(spark, data, small_dir):
    with pytest.raises(MissingInputError, match="model_inputs"):
        score_requests_stream(spark, data.path)
    data.copy(small_dir, "model_units")
    data.add("model_inputs", read_stored_rows(small_dir, "model_inputs")[:-1])
    with pytest.raises(DataError, match="30 weights for 29 inputs"):
        score_subscribers(spark, data.path)


def test_validation_metrics_match_pairwise_reference(
    spark, sample_dir, trusted, output
):
    rows, probabilities = trusted
    churned = np.array([row["churn"] == "Yes" for row in rows])
    signs = np.sign(probabilities[churned][:, None] - probabilities[~churned])
    precisions = [churned[probabilities >= p].mean() for p in probabilities[churned]]

    metrics = validate_model(spark, sample_dir, output).first()
    assert (metrics.scored_rows, metrics.severity) == (len(rows), "OK")
    assert metrics.roc_auc == pytest.approx((signs.mean() + 1) / 2, rel=1e-12)
    assert metrics.pr_auc == pytest.approx(np.mean(precisions), rel=1e-12)
    assert metrics.accuracy == pytest.approx(((probabilities >= 0.5) == churned).mean())
    report = json.loads(
        (get_published_path(spark, output) / "validation.json").read_text()
    )
    assert report["metrics"]["roc_auc"] == round(metrics.roc_auc, 4)
    assert (report["status"], report["dataset_rows"]) == ("OK", metrics.dataset_rows)


def test_validation_without_labels_reports_an_error(spark, with_model, output):
    with_model.add_arrow(
        "subscribers", make_arrow_table("subscribers", []).drop_columns("churn")
    )
    assert validate_model(spark, with_model.path, output).first().severity == "ERROR"
    report = json.loads(
        (get_published_path(spark, output) / "validation.json").read_text()
    )
    assert report["status"] == "ERROR"
    assert "churn" in report["error"]


def test_stream_processes_each_request_exactly_once_across_restarts(
    spark, with_model, output
):
    requests = {
        "stated": request('{"gender":{"a":1,"a":2},' + body(total_charges=450)[1:]),
        "estimated": request(body(["total_charges"], contract="Forever")),
        "refused": request(body(monthly_charges=-1.0, total_charges=None)),
        "invalid": request(body(tenure="10")),
    }
    for batch in (["stated", "invalid"], [], ["estimated", "refused"]):
        with_model.add("scoring_requests", [requests[name] for name in batch])
        responses = collect_by_key(
            score_requests_stream(spark, with_model.path, output), "request_no"
        )
    actual = {name: responses[row["request_no"]] for name, row in requests.items()}

    imputed_rows = [
        make_customer(total_charges=450),
        make_customer(total_charges=300, contract="Forever"),
    ]
    scores = [actual[name].churn_probability for name in ("stated", "estimated")]
    assert scores == pytest.approx(
        compute_reference_probabilities(with_model.path, imputed_rows), rel=1e-12
    )
    assert (actual["refused"].outcome, *actual["refused"][3:]) == (
        "refused",
        -10.0,
        None,
        None,
    )
    assert actual["invalid"][1:] == ("invalid", None, None, None, None)
    quarantine = collect_by_key(read_quarantine(spark, output), "outcome")
    assert quarantine["invalid"].reasons == ["tenure: wrong_type"]
    assert quarantine["refused"].request_body == requests["refused"]["request_body"]


def test_drift_impact_compares_drifted_and_unaffected_predictions(
    spark, with_model, small_dir, output
):
    drifted = {"contract": "Forever", "customer_id": "twice"}
    requests = [
        request(body(**drifted)),
        request(body(**drifted, gender="?")),
        request(body(**drifted), DAY),
    ]
    # The imputed total is outside the baseline range; the next request is rejected and the last is invalid.
    high_charges = {"tenure": 72, "monthly_charges": 1e4, "total_charges": None}
    requests += [request(body()), request(body(**high_charges), DAY)]
    requests += [
        request(body(tenure=5, monthly_charges=-1.0)),
        request(body(**drifted, tenure="10")),
    ]
    with_model.copy(small_dir, "drift_baseline").add("scoring_requests", requests)
    overrides = [drifted, drifted | {"gender": "?"}, {}]
    contract_score, contract_gender_score, unaffected_score = (
        compute_reference_probabilities(
            small_dir, [make_customer(**values) for values in overrides]
        )
    )

    impact_df = drift_prediction_impact(spark, with_model.path, output)
    sorted_df = impact_df.orderBy("request_date", "feature")
    metrics = sorted_df.drop(
        "request_date", "positive_rate", "unaffected_positive_rate"
    ).collect()
    assert [tuple(row) for row in metrics[:3]] == [
        pytest.approx(
            (
                "contract",
                2,
                1,
                (contract_score + contract_gender_score) / 2,
                1,
                unaffected_score,
            )
        ),
        pytest.approx(("gender", 1, 1, contract_gender_score, 1, unaffected_score)),
        pytest.approx(("contract", 1, 1, contract_score, 0, None)),
    ]
    assert [row.feature for row in metrics[3:]] == ["monthly_charges"]
    assert (
        spark.read.parquet(str(get_published_path(spark, output) / "affected")).count()
        == 4
    )


def test_shadow_scoring_compares_against_served_predictions(
    spark, with_model, small_dir, output
):
    high_risk = {
        "internet_service": "Fiber optic",
        "payment_method": "Electronic check",
        "tenure": 1,
    }
    low_risk = {"contract": "Two year"}
    rows = [
        make_customer(customer_id="left", **values)
        for values in (high_risk, low_risk | {"churn": "Yes"})
    ]
    rows += [
        make_customer(customer_id="stayed", **low_risk),
        make_customer(customer_id="refused", tenure=None),
    ]
    high_score, low_score = compute_reference_probabilities(small_dir, rows[:2])
    served_scores = [
        ("left", 0.25),
        ("stayed", 0.75),
        ("refused", 0.9),
        (None, 0.9),
        ("left", math.nan),
    ]
    log = [
        make_api_call(customer_id=customer_id, churn_probability=score)
        for customer_id, score in served_scores
    ]
    log += [log[0], make_api_call(DAY, customer_id="stranger", churn_probability=0.5)]
    with_model.add("subscribers", [*rows, make_customer(customer_id=None)]).add(
        "access_log", log
    )

    first_day, second_day = (
        shadow_scoring(spark, with_model.path, output).orderBy("log_date").collect()
    )
    mean_abs_diff = pytest.approx((high_score - 0.25 + 0.75 - low_score) / 2)
    assert first_day[1:] == (4, 2, 2, 1, 1, mean_abs_diff, 0.0, 1.0, 0.0, 1.0, True)
    assert second_day[1:] == (1, 0, 0, 0, 0, None, 0.0, 0.0, 0.0, 0.0, False)
    disagreements_df = spark.read.parquet(
        str(get_published_path(spark, output) / "disagreements")
    )
    actual = dict(
        disagreements_df.select("served_probability", "shadow_probability").collect()
    )
    assert actual == pytest.approx({0.25: high_score, 0.75: low_score})
