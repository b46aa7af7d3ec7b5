"""Tests for training numerics: gradients, convergence, Spark job counts and the logistic optimum."""

import logging
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from holdfast.learning import logistic
from holdfast.learning.logistic import fit_imputed_logistic, fit_logistic
from holdfast.learning.model import sigmoid
from holdfast.operators.cleaning import churn_flag, filter_clean_complete_customers
from holdfast.operators.encoding import fit_standardizing_encoders
from holdfast.operators.splitting import split_for_training
from holdfast.plans.training import logistic_coefficients
from holdfast.schema import NUMERIC_FEATURES, STRING_FEATURES
from holdfast.sources.tables import read_table
from tests.comparing import collect_by_key


@pytest.fixture(scope="module")
def customers(spark, small_dir):
    return filter_clean_complete_customers(read_table(spark, small_dir, "subscribers"))


@pytest.fixture
def checkerboard():
    inputs = np.random.default_rng(5).normal(size=(64, 2))
    return inputs, (inputs.prod(axis=1) > 0).astype(float)


def test_gradient_is_zero_at_fitted_coefficients(spark, sample_dir):
    pdf = filter_clean_complete_customers(
        read_table(spark, sample_dir, "subscribers")
    ).toPandas()
    columns = {name: pdf[name].to_numpy(float) for name in NUMERIC_FEATURES}
    for name in STRING_FEATURES:
        categories = sorted(set(pdf[name]))[1:]
        columns |= {
            f"{name}_{value}": (pdf[name] == value).to_numpy(float)
            for value in categories
        }
    inputs = np.column_stack([(x - x.mean()) / x.std() for x in columns.values()])

    coefficients = collect_by_key(
        logistic_coefficients(spark, sample_dir), "input_name"
    )
    intercept = coefficients.pop("intercept")
    weights = np.array([coefficients[name].coefficient for name in columns])
    residuals = (
        sigmoid(inputs @ weights + intercept.coefficient)
        - (pdf.churn == "Yes").to_numpy()
    )
    assert coefficients.keys() == columns.keys()
    assert [residuals.sum(), *(residuals @ inputs + weights)] == pytest.approx(
        [0] * (len(weights) + 1), abs=1e-7
    )
    by_rank = sorted(coefficients.values(), key=lambda row: row.importance_rank)
    assert [abs(row.coefficient) for row in by_rank] == sorted(
        abs(weights), reverse=True
    )


def test_newton_solver_matches_spark_ml(customers):
    train_df = customers.withColumns({name: F.lit("") for name in STRING_FEATURES[2:]})
    (encoder,) = fit_standardizing_encoders(train_df)
    encoded_df = encoder.with_features(train_df).select(
        array_to_vector(F.col("features")), churn_flag()
    )
    estimator = LogisticRegression(
        regParam=1 / train_df.count(), standardization=False, tol=1e-10
    )
    expected = estimator.fit(encoded_df.toDF("features", "label"))
    (layer,) = fit_logistic(train_df, encoder).layers
    assert layer.weights[:, 0] == pytest.approx(
        expected.coefficients.toArray(), abs=1e-4
    )


def test_warns_when_max_iterations_is_reached(customers, caplog):
    with caplog.at_level(logging.WARNING):
        fit_logistic(
            customers, *fit_standardizing_encoders(customers), max_iterations=1
        )
    assert "did not converge" in caplog.text


def test_folds_share_spark_jobs_without_data_leakage(spark, customers):
    def fit_and_count_jobs(df, subsets):
        spark.sparkContext.setJobGroup(job_group := f"{len(subsets)} subsets", "")
        models = fit_imputed_logistic(df, subsets, neighbors=5)
        return models[0], len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )

    train_df = split_for_training(customers).train
    train_filters = [f"row_no % 5 != {n}" for n in range(5)]
    for name, outlier in (("gender", "'A'"), ("monthly_charges", "1e6")):
        train_df = train_df.withColumn(
            name, F.expr(f"if({train_filters[0]}, {name}, {outlier})")
        )
    standalone_model, jobs_for_one = fit_and_count_jobs(
        train_df.where(train_filters[0]), ["true"]
    )
    batched_model, jobs_for_five = fit_and_count_jobs(train_df, train_filters)
    assert batched_model.encoder.names == standalone_model.encoder.names
    assert batched_model.layers[0].weights == pytest.approx(
        standalone_model.layers[0].weights, abs=1e-9
    )
    assert 0 < jobs_for_five <= jobs_for_one + 3


def test_derivatives_on_interpolated_points_match_dense_reference_with_bounded_memory():
    rng = np.random.default_rng(2)
    num_rows = 5000
    num_categorical = len(STRING_FEATURES)
    base_codes = rng.integers(0, 3, (num_rows, num_categorical)) + 3 * np.arange(
        num_categorical
    )
    neighbor_codes = np.where(
        rng.random(base_codes.shape) < 0.1, rng.permutation(base_codes), base_codes
    )
    base_codes[::7, 0] = -1
    labels = rng.integers(0, 2, num_rows)
    gaps = rng.random((num_rows, 1))
    numeric_values = rng.normal(size=(num_rows, len(NUMERIC_FEATURES)))
    indicator_codes = np.flatnonzero(np.arange(3 * num_categorical) % 3)
    base_one_hot, neighbor_one_hot = (
        (codes[:, :, None] == indicator_codes).sum(axis=1)
        for codes in (base_codes, neighbor_codes)
    )
    dense = np.column_stack(
        [
            numeric_values,
            base_one_hot + gaps * (neighbor_one_hot - base_one_hot),
            np.ones(num_rows),
        ]
    )
    code_to_index = np.full(3 * num_categorical + 1, -1)
    num_weights = dense.shape[1]
    code_to_index[indicator_codes] = len(NUMERIC_FEATURES) + np.arange(
        len(indicator_codes)
    )
    weights = rng.normal(size=num_weights) / 4
    exact_indices = np.delete(np.arange(num_weights), [5, 9, 20])
    points = np.column_stack([labels, gaps, numeric_values, base_codes, neighbor_codes])

    tracemalloc.start()
    actual = logistic._compute_derivatives(
        logistic._TrialWeights(weights, code_to_index, exact_indices), points
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    probabilities = sigmoid(dense @ weights)
    hessian = dense.T * (probabilities * (1 - probabilities)) @ dense
    loss = -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()
    expected = (
        (probabilities - labels) @ dense,
        hessian.diagonal(),
        hessian[exact_indices][:, exact_indices].ravel(),
    )
    assert peak_bytes < 4 * points.nbytes
    assert actual == pytest.approx(np.concatenate([[loss], *expected]), rel=1e-9)
