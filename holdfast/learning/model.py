"""The fitted churn model and its scoring logic."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_double
from holdfast.operators.encoding import Encoder, require_model_fits, sql_vector
from holdfast.operators.vocabulary import MAX_COMMON_CATEGORIES
from holdfast.vectors import to_matrix, to_vectors

BATCH_NORM_EPSILON = 1e-5
BATCH_NORM_FIELDS = ("running_mean", "running_var", "gain", "shift")
WEIGHT_BYTES = 8
# Size of a unit excluding its weights: the bias and batch normalisation parameters.
UNIT_BYTES = WEIGHT_BYTES * (1 + len(BATCH_NORM_FIELDS))

_TILE_ROWS = 256


def validate_model_size(encoder: Encoder, hidden_dims: Sequence[int] = ()) -> None:
    """Fail before training if the model would be too large to reload."""
    layer_shapes = pairwise((len(encoder.inputs), *hidden_dims, 1))
    layer_bytes = sum(
        units * (fan_in * WEIGHT_BYTES + UNIT_BYTES) for fan_in, units in layer_shapes
    )
    require_model_fits(encoder.size_in_bytes + layer_bytes)


class Layer(NamedTuple):
    """A dense layer, with one column per unit in each array.

    ``batch_norm`` has a row for each of ``BATCH_NORM_FIELDS``, and NaN for unnormalised units.
    """

    weights: np.ndarray
    bias: np.ndarray
    batch_norm: np.ndarray

    @classmethod
    def plain(cls, weights: np.ndarray, bias: np.ndarray) -> "Layer":
        """Create a layer without batch normalisation."""
        return cls(weights, bias, np.full((len(BATCH_NORM_FIELDS), len(bias)), np.nan))

    def affine(self) -> tuple[np.ndarray, np.ndarray]:
        """Return weights and bias fused with batch normalisation, which is fixed after training."""
        mean, variance, gain, shift = self.batch_norm
        no_batch_norm = np.isnan(mean)
        factor = np.where(
            no_batch_norm, 1.0, gain / np.sqrt(variance + BATCH_NORM_EPSILON)
        )
        bias = np.where(no_batch_norm, self.bias, (self.bias - mean) * factor + shift)
        return self.weights * factor, bias


def compute_logits(
    layers: Sequence[tuple[np.ndarray, np.ndarray]], inputs: np.ndarray
) -> np.ndarray:
    """Compute one logit per input row from :meth:`Layer.affine` layers with ReLU between them.

    The first layer may have a per-row bias.
    """
    *hidden_layers, (weights, bias) = layers
    for hidden_weights, hidden_bias in hidden_layers:
        inputs = inputs @ hidden_weights
        inputs += hidden_bias
        np.maximum(inputs, 0, out=inputs)
    return (inputs * weights.T).sum(axis=1) + bias[..., 0]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def summed_log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the total log loss of logits against 0/1 labels."""
    return float((np.logaddexp(0, logits) - labels * logits).sum())


@dataclass(frozen=True)
class ChurnModel:
    """A feature encoder followed by dense layers. With one layer, this is logistic regression."""

    encoder: Encoder
    layers: tuple[Layer, ...]

    def probability(self) -> Column:
        """Return the churn probability expression for a typed customer row."""
        if len(self.layers) > 1 or _get_lookup_indices(self.encoder):
            return predict_probabilities([self])[0]
        weights, bias = self.layers[0].affine()
        terms = [
            f"{sql_double(weight)} * ({spec.sql(scaled=True)})"
            for weight, spec in zip(weights[:, 0], self.encoder.inputs, strict=True)
        ]
        return F.expr(
            f"1 / (1 + exp(-{_sql_balanced_sum([sql_double(bias[0]), *terms])}))"
        )


def _sql_balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, since a long chain of additions is too deep for Spark."""
    mid = len(terms) // 2
    return (
        f"({_sql_balanced_sum(terms[:mid])} + {_sql_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )


def _get_lookup_indices(encoder: Encoder) -> dict[str, dict[str, int]]:
    """Return the input indices of indicators not computed in SQL, per high-cardinality feature."""
    counts, indices = Counter(), defaultdict(dict)
    for index, spec in enumerate(encoder.inputs):
        counts[spec.feature] += 1
        if (
            spec.is_indicator
            and not spec.fill
            and counts[spec.feature] > MAX_COMMON_CATEGORIES
        ):
            indices[spec.feature].setdefault(spec.category, index)
    return indices


class _BatchScorer:
    """Executor-side scorer for one model.

    At most one of a feature's lookup indicators is active per row, so its weights are looked up
    and added to the first layer's bias.
    """

    def __init__(
        self, model: ChurnModel, dense_idx: list[int], lookups: Mapping[str, Mapping]
    ):
        means, scales = model.encoder.scaling
        (weights, self._bias), *self._later_layers = (
            layer.affine() for layer in model.layers
        )
        self._means, self._scales, self._weights = (
            arr[dense_idx] for arr in (means, scales, weights)
        )
        self._effects = []
        for indices in (list(lookup.values()) for lookup in lookups.values()):
            effects = weights[indices] / scales[indices, None]
            self._bias = self._bias - means[indices] @ effects
            self._effects.append(np.pad(effects, ((0, 1), (0, 0))))

    def __call__(
        self, dense_inputs: np.ndarray, codes: Sequence[np.ndarray]
    ) -> np.ndarray:
        bias = sum(
            (effects[idx] for effects, idx in zip(self._effects, codes)),
            start=self._bias,
        )
        layers = [(self._weights, bias), *self._later_layers]
        return compute_logits(layers, (dense_inputs - self._means) / self._scales)


def predict_probabilities(models: Sequence[ChurnModel]) -> Column:
    """Return an array of each model's churn probability. Only their scaling and layers may differ.

    Rows are multiplied in fixed-shape tiles. Summation order in linear algebra libraries varies
    with matrix shape, which would otherwise make a row's score depend on its batch.
    """
    inputs = models[0].encoder.inputs
    lookups = _get_lookup_indices(models[0].encoder)
    lookup_idx = {index for lookup in lookups.values() for index in lookup.values()}
    dense_idx = [index for index in range(len(inputs)) if index not in lookup_idx]
    scorers = [_BatchScorer(model, dense_idx, lookups) for model in models]
    categories = [pa.array(list(lookup)) for lookup in lookups.values()]

    @F.arrow_udf("array<double>")
    def score(rows: pa.Array) -> pa.Array:
        padded_idx = np.resize(
            np.arange(len(rows)), len(rows) + -len(rows) % _TILE_ROWS
        )
        vectors, *strings = rows.take(padded_idx).flatten()
        codes = [
            pc.index_in(*pair).fill_null(-1).to_numpy()
            for pair in zip(strings, categories)
        ]
        tiles = zip(
            *(
                np.split(arr, len(arr) // _TILE_ROWS)
                for arr in (to_matrix(vectors), *codes)
            )
        )
        logits = [
            [scorer(tile, tile_codes) for scorer in scorers]
            for tile, *tile_codes in tiles
        ]
        return to_vectors(sigmoid(np.hstack(logits).T)[: len(rows)])

    vector = F.expr(sql_vector([inputs[index] for index in dense_idx], scaled=False))
    return score(
        F.struct(vector, *(F.col(feature).cast("string") for feature in lookups))
    )
