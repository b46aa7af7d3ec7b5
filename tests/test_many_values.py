"""Tests that results stay correct with high-cardinality categories, buckets and parameter names."""

import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from holdfast.execution import stage
from holdfast.learning.model import sigmoid
from holdfast.operators import encoding, joins
from holdfast.operators.correlation import select_notable_correlations
from holdfast.plans import drift, experiments, exploration, features, training
from holdfast.schema import NUMERIC_FEATURES
from holdfast.sources.baselines import BASELINE_FILE_NAME
from holdfast.sources.run_exports import read_run_export
from holdfast.sources.tables import read_table
from holdfast.streaming.drift import drift_rates_stream
from tests.builders import DataFolder, body, make_customer, metric, param, request, run
from tests.comparing import (
    assert_all_match_sql,
    collect_by_key,
    get_published_path,
    read_csv,
)

NUM_CATEGORIES = 5000


@pytest.fixture(scope="module")
def rows():
    """Return customer records with mostly unique payment methods."""
    rng = random.Random(1)
    methods = [f"note {i}" for i in range(NUM_CATEGORIES - 2)]
    methods += methods[:300] + ["Cash", "Mailed check"] * 150
    return [
        make_customer(
            payment_method=method,
            contract=rng.choice(["One year", "Two year"]),
            tenure=(months := rng.randrange(60)),
            monthly_charges=rng.uniform(20, 99),
            churn="Yes" if rng.random() < 0.6 - months / 100 else "No",
        )
        for method in methods
    ]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    return (
        DataFolder(tmp_path_factory.mktemp("many") / "data")
        .add("subscribers", rows)
        .path
    )


@pytest.fixture(scope="module")
def inputs(rows):
    """Return the unscaled feature matrix, indexed by customer ID."""
    pdf = pd.DataFrame(rows).set_index("customer_id")
    one_hot = pd.get_dummies(
        pdf[["contract", "payment_method"]], drop_first=True, dtype=np.int8
    )
    return pdf[list(NUMERIC_FEATURES)].astype(float).join(one_hot)


def standardize(pdf, by):
    return (pdf - by.mean()) / by.std(ddof=0).replace(0, 1)


def test_encodings_match_sql_with_broadcast_disabled(spark, data_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(encoding, "MODEL_BYTES", 0)
    assert_all_match_sql(
        spark, [features.one_hot_encode, features.impute_encode_scale], data_dir
    )


def test_prepared_features_include_all_one_hot_columns(spark, data_dir, inputs):
    prepared_df = features.prepare_features(spark, data_dir)
    train_ids = (
        prepared_df.where("split_name = 'train'")
        .select("customer_id")
        .toPandas()
        .customer_id
    )
    sample_pdf = prepared_df.where("hash(customer_id) % 200 = 0").toPandas()
    expected = standardize(inputs.loc[sample_pdf.customer_id], by=inputs.loc[train_ids])
    assert np.allclose(np.stack(sample_pdf.features), expected)


def test_knn_and_smote_use_all_one_hot_columns(spark, data_dir, rows, inputs):
    numeric_pdf = inputs[list(NUMERIC_FEATURES)]
    minority_pdf = inputs.assign(**standardize(numeric_pdf, by=numeric_pdf))[
        [r["churn"] == "Yes" for r in rows]
    ]
    vectors = minority_pdf.to_numpy()
    get_indices = minority_pdf.index.get_indexer
    sq_norms = np.square(vectors).sum(axis=1)
    sq_distances = sq_norms[:, None] + sq_norms - 2 * vectors @ vectors.T
    kth_sq_distances = np.sort(sq_distances, axis=1)[:, 5]

    neighbors_pdf = features.minority_neighbors(spark, data_dir).toPandas()
    exact_sq_distances = sq_distances[
        get_indices(neighbors_pdf.customer_id), get_indices(neighbors_pdf.neighbor_id)
    ]
    assert np.allclose(neighbors_pdf.distance**2, exact_sq_distances)
    assert (
        np.mean(
            exact_sq_distances
            <= kth_sq_distances[get_indices(neighbors_pdf.customer_id)] + 1e-9
        )
        >= 0.9
    )

    synthetic_pdf = (
        features.smote_balance(spark, data_dir)
        .where("hash(gap) % 100 = 0")
        .dropna()
        .toPandas()
    )
    start = vectors[get_indices(synthetic_pdf.base_id)]
    end = vectors[get_indices(synthetic_pdf.neighbor_id)]
    assert np.allclose(
        np.stack(synthetic_pdf.features),
        start + synthetic_pdf[["gap"]].to_numpy() * (end - start),
    )


def test_gradient_is_zero_at_logistic_optimum(spark, data_dir, rows, inputs):
    coefficients_pdf = (
        training.logistic_coefficients(spark, data_dir)
        .toPandas()
        .set_index("input_name")
    )
    weights = coefficients_pdf.coefficient[inputs.columns]
    scaled_pdf = standardize(inputs, by=inputs)
    probabilities = sigmoid(
        scaled_pdf @ weights + coefficients_pdf.coefficient["intercept"]
    )
    residuals = probabilities - np.array([row["churn"] == "Yes" for row in rows])
    assert len(coefficients_pdf) == len(inputs.columns) + 1
    assert max(abs(residuals.sum()), *abs(residuals @ scaled_pdf + weights)) < 1e-4


def test_correlation_matrix_covers_all_variable_pairs(spark, data_dir, inputs):
    corr_df = stage(exploration.correlation_matrix(spark, data_dir))
    num_variables = corr_df.where("'tenure' IN (variable_a, variable_b)").count() + 1
    assert corr_df.count() == math.comb(num_variables, 2) > math.comb(NUM_CATEGORIES, 2)
    names = [
        "contract_Two year",
        "tenure",
        *(f"payment_method_note {n}" for n in (7, 299, 4000)),
    ]
    pairs = corr_df.where(
        corr_df.variable_a.isin(names) & corr_df.variable_b.isin(names)
    ).collect()
    assert len(pairs) == 10
    for variable_a, variable_b, correlation in pairs:
        assert correlation == pytest.approx(inputs[variable_a].corr(inputs[variable_b]))
    assert (
        select_notable_correlations(corr_df).where("finding != 'collinear'").count()
        == 20
    )


def test_drift_baseline_supports_over_100_000_buckets(spark, data, output, monkeypatch):
    base_customer = make_customer()
    methods = [f'note "{i}"' for i in range(100_001)] + ["Cash"] * 3
    data.add(
        "subscribers",
        [base_customer | {"payment_method": method} for method in methods],
    )
    baseline_df = drift.build_drift_baseline(spark, data.path, output)
    assert baseline_df.where("feature = 'payment_method'").count() == 100_002
    baseline_json = json.loads(
        (get_published_path(spark, output) / BASELINE_FILE_NAME).read_text()
    )
    (categories,) = (
        entry["categories"]
        for entry in baseline_json["features"]
        if "payment" in entry["feature"]
    )
    assert [entry["category"] for entry in categories] == [
        "Cash",
        *sorted(methods[:-3]),
    ]

    request_values = ["Cash", 'note "99999"', "never seen", None]
    data.add(
        "scoring_requests",
        [request(body(payment_method=method)) for method in request_values],
    )
    report_df = drift.request_drift_report(
        spark, data.path, baseline_dir=output
    ).orderBy("request_no")
    assert [row.drift_score for row in report_df.collect()] == [0, 0, 1, 0]

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    (unseen,) = drift.unseen_categories(spark, data.path, output).collect()
    assert unseen.category == "never seen"
    chi2_results = collect_by_key(drift.chi2_drift(spark, data.path, output), "feature")
    assert chi2_results["payment_method"].degrees_freedom == 100_002
    rates = (
        drift_rates_stream(spark, data.path, baseline_dir=output)
        .where("has_drift")
        .collect()
    )
    assert {row[1:4] for row in rates} == {("payment_method", 3, 1)}


def test_run_export_supports_over_10_000_param_names(spark, data, output):
    params = [param("ab"[i % 2], f"p{i}", str(i)) for i in range(10_001)]
    data.add("experiment_runs", [run("a"), run("b"), run("bare")]).add(
        "run_params", params
    )
    data.add("run_metrics", [metric("b", "recall", 0.5)])
    exported_runs = collect_by_key(
        experiments.export_runs(spark, data.path, output), "run_id"
    )
    assert [exported_runs[run_id].param_count for run_id in ("a", "b", "bare")] == [
        5001,
        5000,
        0,
    ]

    csv_rows = {
        row["run_id"]: row for row in read_csv(get_published_path(spark, output))
    }
    assert {len(row) for row in csv_rows.values()} == {4 + 10_002}
    cells = [
        [row["param.p9998"], row["metric.recall"]]
        for _, row in sorted(csv_rows.items())
    ]
    assert cells == [["9998", ""], ["", "0.5"], ["", ""]]
    loaded_params = read_run_export(
        spark, str(get_published_path(spark, output))
    ).params.collect()
    assert sorted(loaded_params) == sorted(tuple(row.values()) for row in params)
