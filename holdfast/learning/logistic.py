"""L2-regularised logistic regression using Newton's method.

Customer features are strongly collinear. Quasi-Newton solvers, including Spark ML's, need a few
hundred passes over such data to converge, while the exact Hessian needs about eight. Rows stay
sparse, and the exact Hessian is computed for numeric features and common categories. Rare
categories use a diagonal approximation, corrected from recent steps as in L-BFGS. Multiple models,
such as one per cross-validation fold, share each pass over the data.
"""

import logging
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import create_small_dataframe
from holdfast.learning.model import (
    ChurnModel,
    Layer,
    validate_model_size,
    sigmoid,
    summed_log_loss,
)
from holdfast.learning.passes import PackedRows
from holdfast.operators.balancing import as_original_samples, oversample
from holdfast.operators.cleaning import churn_flag
from holdfast.operators.encoding import FittedEncoder, fit_imputing_encoding, sql_vector
from holdfast.operators.vocabulary import ALL_ROWS
from holdfast.policy import SEED
from holdfast.schema import NUMERIC_FEATURES, STRING_FEATURES

MAX_ITERATIONS = 1000

# The fit has converged once a full step would reduce the loss by less than this fraction.
_TOLERANCE = 1e-15
_ROUNDING_TOLERANCE = 1e-12
_LBFGS_HISTORY_SIZE = 12

logger = logging.getLogger(__name__)


def fit_logistic(
    customers: DataFrame, encoder: FittedEncoder, max_iterations: int = MAX_ITERATIONS
) -> ChurnModel:
    """Minimise the summed log loss plus half the squared weights; the intercept is unpenalised."""
    point_columns = {"set_no": F.lit(0), "numbers": F.expr(sql_vector(encoder.numbers))}
    points = as_original_samples(
        encoder.vocabulary.with_codes(customers).withColumns(point_columns)
    )
    (model,) = _fit_encoded_points(points, [encoder], max_iterations)
    return model


def fit_imputed_logistic(
    customers: DataFrame,
    subsets: Sequence[str] = (ALL_ROWS,),
    neighbors: int | None = None,
    seed: int = SEED,
) -> list[ChurnModel]:
    """Fit one model per subset, with imputation, scaling and encoding fitted on that subset.

    If ``neighbors`` is set, classes are first balanced by oversampling, which requires rows that
    have already been through fold assignment.
    """
    encoding = fit_imputing_encoding(customers, subsets)
    encoders = encoding.encoders()
    if neighbors is None:
        points = as_original_samples(encoding.points(customers, "customer_id", "churn"))
    else:
        points = oversample(customers, encoding, seed, neighbors)
    return _fit_encoded_points(points, encoders, MAX_ITERATIONS)


def _fit_encoded_points(
    points: DataFrame, encoders: Sequence[FittedEncoder], max_iterations: int
) -> list[ChurnModel]:
    solvers = list(map(_LogisticSolver, encoders))
    metadata = F.array("set_no", churn_flag(), F.coalesce("gap", F.lit(0.0)))
    packed = PackedRows(
        points.select(F.concat(metadata, "numbers", "codes", "neighbor_codes"))
    )
    active = dict(enumerate(solvers))
    for _ in range(max_iterations):
        trials = {subset_id: solver.trial() for subset_id, solver in active.items()}
        for solver, totals in zip(
            active.values(), packed.total(partial(_aggregate_derivatives, trials))
        ):
            solver.advance(totals)
        if not (
            active := {i: solver for i, solver in active.items() if not solver.is_done}
        ):
            break
    else:
        logger.warning(
            "The logistic model did not converge in %d iterations.", max_iterations
        )
    return [solver.model() for solver in solvers]


class _TrialWeights(NamedTuple):
    """Candidate ``weights``, each category code's weight index, and the exact-Hessian indices."""

    weights: np.ndarray
    places: np.ndarray
    exact: np.ndarray


class _LogisticSolver:
    """Optimiser state for one model. The intercept is the last weight, and indicators are 0 or 1.

    Standardising an indicator only changes the penalty on its weight and shifts the intercept.
    """

    def __init__(self, encoder: FittedEncoder):
        validate_model_size(encoder)
        numeric_idx = np.arange(len(NUMERIC_FEATURES))
        num_inputs = len(encoder.inputs)
        self._encoder, (self._means, self._scales) = encoder, map(
            np.copy, encoder.scaling
        )
        self._means[numeric_idx], self._scales[numeric_idx] = 0, 1
        self._penalty = np.append(self._scales**2, 0)
        common_idx = encoder.places[encoder.vocabulary.common_codes]
        self._exact = np.concatenate(
            [numeric_idx, common_idx[common_idx >= 0], [num_inputs]]
        )
        self._history = deque(
            maxlen=0 if len(self._exact) > num_inputs else _LBFGS_HISTORY_SIZE
        )
        self._weights, self._step = np.zeros((2, num_inputs + 1))
        self._gradient = None
        self._lowest_loss = np.inf
        self.is_done = False

    def trial(self) -> _TrialWeights:
        return _TrialWeights(self._weights, self._encoder.places, self._exact)

    def advance(self, totals: np.ndarray) -> None:
        """Take the next step, or backtrack by halving the last one if it increased the loss."""
        size, exact_idx = len(self._weights), self._exact
        (loss,), gradient, diagonal, hessian = np.split(
            totals, [1, 1 + size, 1 + 2 * size]
        )
        loss += self._penalty @ self._weights**2 / 2
        if loss > self._lowest_loss * (1 + _ROUNDING_TOLERANCE):
            self._step = self._step / 2
            self._weights = self._weights + self._step
            return
        gradient += self._penalty * self._weights
        if (
            self._gradient is not None
            and self._step @ (grad_diff := self._gradient - gradient) > 0
        ):
            self._history.append((self._step, grad_diff))
        hessian = hessian.reshape(len(exact_idx), -1) + np.diag(
            self._penalty[exact_idx]
        )
        self._step = self._direction(gradient, diagonal + self._penalty, hessian)
        self._weights = self._weights - self._step
        self._gradient, self._lowest_loss = gradient, loss
        self.is_done = gradient @ self._step <= _TOLERANCE * loss

    def _direction(
        self, gradient: np.ndarray, diagonal: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Apply the approximate inverse Hessian to the gradient (L-BFGS two-loop recursion)."""
        residual, alphas = gradient.copy(), []
        for step, grad_diff in reversed(self._history):
            alphas.append(step @ residual / (step @ grad_diff))
            residual -= alphas[-1] * grad_diff
        direction = residual / diagonal
        direction[self._exact] = np.linalg.solve(hessian, residual[self._exact])
        for (step, grad_diff), alpha in zip(
            self._history, reversed(alphas), strict=True
        ):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
        return direction

    def model(self) -> ChurnModel:
        weights = self._weights[:-1]
        intercept = self._weights[-1:]
        layer = Layer.plain(
            (weights * self._scales)[:, None], intercept + weights @ self._means
        )
        return ChurnModel(self._encoder, (layer,))


def _aggregate_derivatives(
    trials: Mapping[int, _TrialWeights], blocks: Iterator[np.ndarray]
) -> list[np.ndarray]:
    """Return one vector per model: loss, gradient, Hessian diagonal and exact Hessian block."""
    totals = [
        np.zeros(1 + 2 * len(t.weights) + len(t.exact) ** 2) for t in trials.values()
    ]
    for block in blocks:
        for total, (subset_id, trial) in zip(totals, trials.items(), strict=True):
            total += _compute_derivatives(trial, block[block[:, 0] == subset_id, 1:])
    return totals


def _compute_derivatives(trial: _TrialWeights, rows: np.ndarray) -> np.ndarray:
    labels, size = rows[:, 0], len(trial.weights)
    matrix, (row_idx, weight_idx, values) = _build_design_matrix(trial, rows[:, 1:])
    logits = matrix @ trial.weights[trial.exact]
    logits += np.bincount(row_idx, trial.weights[weight_idx] * values, len(rows))
    probabilities = sigmoid(logits)
    errors = probabilities - labels
    stddevs = np.sqrt(probabilities * (1 - probabilities))

    gradient, diagonal = np.zeros((2, size))
    gradient += np.bincount(weight_idx, values * errors[row_idx], size)
    diagonal += np.bincount(weight_idx, np.square(values * stddevs[row_idx]), size)
    gradient[trial.exact] = errors @ matrix
    matrix *= stddevs[:, None]
    hessian = matrix.T @ matrix
    diagonal[trial.exact] = hessian.diagonal()
    loss = summed_log_loss(logits, labels)
    return np.concatenate([[loss], gradient, diagonal, hessian.ravel()])


def _build_design_matrix(
    trial: _TrialWeights, points: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the exact-Hessian inputs as a matrix, and the rest as (row, weight index, value).

    Neighbours share most categories, so indicators are interpolated only where the two differ.
    """
    num_numeric = len(NUMERIC_FEATURES)
    num_exact = len(trial.exact)
    codes, neighbor_codes = (
        half.astype(np.intp) for half in np.hsplit(points[:, 1 + num_numeric :], 2)
    )
    mismatch_idx = np.flatnonzero(codes != neighbor_codes)
    row_idx = mismatch_idx // len(STRING_FEATURES)
    neighbor_codes = neighbor_codes.ravel()[mismatch_idx]
    neighbor_values = points[row_idx, 0]
    values = np.ones(codes.shape)
    values.ravel()[mismatch_idx] -= neighbor_values

    # Codes outside the exact Hessian block map to a scratch column that is dropped on return.
    weight_to_column = np.full(len(trial.weights) + 1, num_exact)
    weight_to_column[trial.exact] = np.arange(num_exact)
    offsets = weight_to_column[trial.places] * len(points)
    columns = np.zeros((num_exact + 1, len(points)))
    columns[:num_numeric], columns[num_exact - 1] = points[:, 1 : 1 + num_numeric].T, 1
    columns.ravel()[offsets[codes] + np.arange(len(points))[:, None]] = values
    columns.ravel()[offsets[neighbor_codes] + row_idx] = neighbor_values

    is_rare = (trial.places >= 0) & (weight_to_column[trial.places] == num_exact)
    rare_idx = np.flatnonzero(is_rare[codes])
    is_rare_neighbor = is_rare[neighbor_codes]
    sparse_entries = [
        np.append(rare_idx // len(STRING_FEATURES), row_idx[is_rare_neighbor]),
        trial.places[
            np.append(codes.ravel()[rare_idx], neighbor_codes[is_rare_neighbor])
        ],
        np.append(values.ravel()[rare_idx], neighbor_values[is_rare_neighbor]),
    ]
    return columns[:num_exact].T, sparse_entries


def coefficient_table(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return a logistic model's coefficients by descending magnitude, followed by its intercept."""
    (layer,) = model.layers
    weights = zip(model.encoder.names, layer.weights[:, 0].tolist(), strict=True)
    ranked = sorted(weights, key=lambda pair: -abs(pair[1]))
    rows = [(name, weight, rank) for rank, (name, weight) in enumerate(ranked, start=1)]
    rows.append(("intercept", float(layer.bias[0]), None))
    return create_small_dataframe(
        spark, rows, "input_name string, coefficient double, importance_rank int"
    )
