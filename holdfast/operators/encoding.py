"""Feature encoding for customer records: imputation, one-hot encoding and scaling.

An :class:`Encoding` is fitted with a few aggregations and keeps its categories in a DataFrame. An
:class:`Encoder` holds the same inputs in memory and is shipped to every task with the model.
Spark ML's stages are not used because they drop the last category instead of the first, scale by
the sample standard deviation and only approximate medians.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.execution import create_small_dataframe, run_concurrently
from holdfast.functions.literals import sql_double, sql_double_array, sql_text
from holdfast.operators.quantiles import MEDIAN, compute_exact_quantiles
from holdfast.operators.reshaping import unpivot_non_null_features
from holdfast.operators.vocabulary import ALL_ROWS, NO_CODE, Vocabulary
from holdfast.schema import NUMERIC_FEATURES, STRING_FEATURES

MISSING_CATEGORY = "missing"

# Maximum model size, since every task gets a copy. Checked before training and again on load.
MODEL_BYTES = 512 * 1024 * 1024
# Memory overhead per input, excluding its category string.
INPUT_BYTES = 256

INPUT_SCHEMA = """
    input_name string, input_no bigint, feature string, category string, input_mean double,
    input_scale double, input_fill double"""


def require_model_fits(size: int) -> None:
    """Raise ``DataError`` if a model of ``size`` bytes is too large to ship to tasks."""
    if size > MODEL_BYTES:
        raise DataError(
            f"The model needs {size:,} bytes, and a task can hold {MODEL_BYTES:,}."
        )


@dataclass(frozen=True)
class ModelInput:
    """One element of a feature vector: ``(x - mean) / scale``.

    ``x`` is a numeric feature's value or, if ``category`` is set, the one-hot indicator for that
    category. If the feature is null, ``x`` is imputed with ``fill``.
    """

    feature: str
    category: str | None = None
    mean: float = 0.0
    scale: float = 1.0
    fill: float = 0.0

    @property
    def name(self) -> str:
        return (
            self.feature if self.category is None else f"{self.feature}_{self.category}"
        )

    @property
    def is_indicator(self) -> bool:
        return self.category is not None

    def sql_is_set(self) -> str:
        """Return a null-safe SQL predicate that is true when the indicator is 1."""
        matches = f"{self.feature} <=> {sql_text(self.category)}"
        return f"({matches} OR {self.feature} IS NULL)" if self.fill else matches

    def sql(self, *, scaled: bool) -> str:
        """Return SQL for the scaled value, or for the unscaled ``x`` if ``scaled`` is false."""
        if self.is_indicator:
            x = f"double({self.sql_is_set()})"
        else:
            x = f"coalesce(try_cast({self.feature} AS double), {sql_double(self.fill)})"
        if not scaled or (self.mean, self.scale) == (0.0, 1.0):
            return x
        return f"({x} - {sql_double(self.mean)}) / {sql_double(self.scale)}"

    def record(self, input_no: int) -> tuple:
        """Return the input as a row matching ``INPUT_SCHEMA``."""
        return (
            self.name,
            input_no,
            self.feature,
            self.category,
            self.mean,
            self.scale,
            self.fill,
        )


@dataclass(frozen=True)
class Encoder:
    """The ordered inputs of a model."""

    inputs: tuple[ModelInput, ...]

    @property
    def names(self) -> list[str]:
        return [spec.name for spec in self.inputs]

    @property
    def size_in_bytes(self) -> int:
        return sum(
            INPUT_BYTES + len((spec.category or "").encode()) for spec in self.inputs
        )

    @cached_property
    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """The inputs' means and scales."""
        return tuple(
            np.array([(spec.mean, spec.scale) for spec in self.inputs]).T.copy()
        )


@dataclass(frozen=True)
class FittedEncoder(Encoder):
    """Numeric inputs followed by indicators, with the vocabulary used to encode training rows.

    ``places`` maps each category code to its input index, or to -1 for ``NO_CODE`` and for codes
    that have no input.
    """

    vocabulary: Vocabulary = field(compare=False)
    places: np.ndarray = field(compare=False)

    @property
    def numbers(self) -> tuple[ModelInput, ...]:
        return self.inputs[: len(NUMERIC_FEATURES)]

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Add the full feature vector as ``features``. Every indicator must be an encoder input."""
        means, scales = (
            F.expr(sql_double_array(values[self.places])) for values in self.scaling
        )
        encoded_df = self.vocabulary.with_codes(rows).withColumns(
            {"means": means, "scales": scales}
        )
        indicators = self.vocabulary.indicators(
            lambda feature_index, code: f"(double(codes[{feature_index}] = {code}) - means[{code}]) / scales[{code}]"
        )
        vector = F.concat(F.expr(sql_vector(self.numbers)), indicators)
        return encoded_df.select(*rows.columns, vector.alias("features"))


def sql_vector(inputs: Sequence[ModelInput], *, scaled: bool = True) -> str:
    """Return SQL for the inputs' values as an array of doubles. Intended for short input lists."""
    return f"array({', '.join(spec.sql(scaled=scaled) for spec in inputs)})"


@dataclass(frozen=True)
class Encoding:
    """Scaled numeric inputs (``numbers``) and unscaled indicators, fitted on each of ``subsets``.

    Each subset one-hot encodes the categories it contains, dropping the first of each feature.
    """

    subsets: Sequence[str]
    numbers: Sequence[Sequence[ModelInput]]
    vocabulary: Vocabulary

    @property
    def indicator_count(self) -> int:
        return sum(
            len(feature_vocab.codes[1:])
            for feature_vocab in self.vocabulary.features.values()
        )

    def points(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Encode each row once per subset it belongs to, as ``set_no``, ``numbers`` and ``codes``.

        Categories with no indicator in that subset map to ``NO_CODE``. Fitted parameters are
        looked up by ``set_no``, so the generated code stays short enough for the JVM to compile.
        """
        subset_indices = range(len(self.subsets))
        first_codes = self._first_codes()
        numeric_exprs, code_exprs = [], []
        for specs in zip(*self.numbers, strict=True):
            fitted_params = zip(*((spec.fill, spec.mean, spec.scale) for spec in specs))
            fill, mean, scale = (
                f"{sql_double_array(values)}[set_no]" for values in fitted_params
            )
            x = f"coalesce(try_cast({specs[0].feature} AS double), {fill})"
            numeric_exprs.append(f"({x} - {mean}) / {scale}")
        for feature_index, name in enumerate(STRING_FEATURES):
            first_codes_sql = ", ".join(
                str(first_codes.get((set_no, name), NO_CODE))
                for set_no in subset_indices
            )
            code = f"get(codes, {feature_index})"
            code_exprs.append(
                f"if({code} = get(array({first_codes_sql}), set_no), {NO_CODE}, {code})"
            )
        membership_expr = (
            f"posexplode(array({', '.join(self.subsets)})) AS (set_no, is_member)"
        )
        subset_rows_df = (
            self.vocabulary.with_codes(rows)
            .selectExpr("*", membership_expr)
            .filter("is_member")
        )
        feature_exprs = (
            f"array({', '.join(numeric_exprs)}) AS numbers",
            f"array({', '.join(code_exprs)}) AS codes",
        )
        return subset_rows_df.selectExpr(*passthrough_cols, "set_no", *feature_exprs)

    def inputs(self) -> DataFrame:
        """Return the inputs as an ``INPUT_SCHEMA`` DataFrame. Requires a single fit on all rows."""
        (numeric_inputs,), vocabulary_df = self.numbers, self.vocabulary.table
        first_codes = [
            feature_vocab.codes.start
            for feature_vocab in self.vocabulary.features.values()
            if feature_vocab.codes
        ]
        dropped_count = F.array_size(
            F.filter(F.lit(first_codes), lambda first_code: first_code < F.col("code"))
        )
        indicators_df = vocabulary_df.filter(~F.col("code").isin(first_codes)).select(
            F.concat_ws("_", "feature", "category"),
            (len(numeric_inputs) + F.col("code") - dropped_count).cast("bigint"),
            "feature",
            "category",
            F.lit(0.0),
            F.lit(1.0),
            F.col("category").eqNullSafe(self.vocabulary.null_as).cast("double"),
        )
        records = (
            spec.record(input_no) for input_no, spec in enumerate(numeric_inputs)
        )
        return create_small_dataframe(
            vocabulary_df.sparkSession, records, INPUT_SCHEMA
        ).union(indicators_df)

    def encoders(self) -> list[FittedEncoder]:
        """Build an in-memory encoder for each subset, for use in a model."""
        categories = _collect_categories(self.vocabulary)
        null_as = self.vocabulary.null_as
        encoders = []
        for set_no, numeric_inputs in enumerate(self.numbers):
            indicators = {
                row.code: ModelInput(
                    row.feature, row.category, fill=float(row.category == null_as)
                )
                for row in _drop_first_categories(
                    [row for row in categories if row.uses[set_no]]
                )
            }
            encoders.append(
                _build_fitted_encoder(numeric_inputs, indicators, self.vocabulary)
            )
        return encoders

    def _first_codes(self) -> dict[tuple[int, str], int]:
        counts_df = self.vocabulary.table.selectExpr(
            "*", "posexplode(uses) AS (set_no, used)"
        )
        first_codes = (
            counts_df.filter("used > 0")
            .groupBy("set_no", "feature")
            .min("code")
            .collect()
        )
        return {(set_no, feature): code for set_no, feature, code in first_codes}


def _collect_categories(vocabulary: Vocabulary) -> list[Row]:
    """Collect all categories in code order, raising if they would exceed the model size limit."""
    if not all(feature_vocab.are_few for feature_vocab in vocabulary.features.values()):
        size = F.sum(F.octet_length("category") + INPUT_BYTES)
        require_model_fits(vocabulary.table.agg(size).first()[0])
    return sorted(vocabulary.table.collect(), key=itemgetter("code"))


def _drop_first_categories(categories: Sequence[Row]) -> list[Row]:
    return [
        row
        for _, group in groupby(categories, itemgetter("feature"))
        for row in list(group)[1:]
    ]


def _build_fitted_encoder(
    numbers: Sequence[ModelInput],
    indicators: dict[int, ModelInput],
    vocabulary: Vocabulary,
) -> FittedEncoder:
    code_to_index = np.full(vocabulary.size + 1, -1)
    code_to_index[list(indicators)] = len(numbers) + np.arange(len(indicators))
    return FittedEncoder((*numbers, *indicators.values()), vocabulary, code_to_index)


def _fit_numeric_scalers(
    rows: DataFrame, subsets: Sequence[str], inputs: Sequence[Sequence[ModelInput]]
) -> list[tuple[int, list[ModelInput]]]:
    """Return each subset's row count and its numeric ``inputs`` standardized over that subset."""

    def sql_moments(spec: ModelInput, subset: str) -> str:
        x = f"if({subset}, {spec.sql(scaled=False)}, NULL)"
        # Use min() for a constant column so floating-point error in the sum cannot affect its mean.
        return f"struct(if(stddev_pop({x}) > 0, avg({x}), min({x})), stddev_pop({x}))"

    def standardize(spec: ModelInput, moments: Row) -> ModelInput:
        mean, scale = moments[0] or 0.0, moments[1] or 1.0
        if not math.isfinite(mean + scale):
            raise DataError(
                f"The values of {spec.feature} are too large to standardise."
            )
        return replace(spec, mean=mean, scale=scale)

    agg_exprs = [
        f"struct(count_if({subset}), {', '.join(sql_moments(spec, subset) for spec in specs)})"
        for subset, specs in zip(subsets, inputs, strict=True)
    ]
    subset_stats = zip(inputs, rows.selectExpr(*agg_exprs).first(), strict=True)
    return [
        (size, list(map(standardize, specs, moments)))
        for specs, (size, *moments) in subset_stats
    ]


def fit_one_hot_encoding(customers_df: DataFrame) -> Encoding:
    """Fit an encoding with unscaled numeric features followed by one-hot indicators."""
    numeric_inputs = list(map(ModelInput, NUMERIC_FEATURES))
    return Encoding(
        [ALL_ROWS], [numeric_inputs], Vocabulary.count(customers_df, STRING_FEATURES)
    )


def fit_standardizing_encoders(
    customers_df: DataFrame, subsets: Sequence[str] = (ALL_ROWS,)
) -> list[FittedEncoder]:
    """Fit one encoder per subset, scaling each input to zero mean and unit population variance.

    Subsets are SQL predicates, such as the training rows of each fold, and are all fitted in the
    same pass. The encoders share the vocabulary of all of ``customers_df``. Constant inputs keep a
    scale of 1.
    """
    unscaled_inputs = [list(map(ModelInput, NUMERIC_FEATURES))] * len(subsets)
    vocabulary, fitted_scalers = run_concurrently(
        customers_df.sparkSession,
        lambda: Vocabulary.count(customers_df, STRING_FEATURES, subsets),
        lambda: _fit_numeric_scalers(customers_df, subsets, unscaled_inputs),
    )
    categories = _drop_first_categories(_collect_categories(vocabulary))
    encoders = []
    for set_no, (row_count, numeric_inputs) in enumerate(fitted_scalers):
        indicators = {}
        for row in categories:
            frequency = row.uses[set_no] / max(row_count, 1)
            scale = math.sqrt(frequency * (1 - frequency)) or 1.0
            indicators[row.code] = ModelInput(
                row.feature, row.category, frequency, scale
            )
        encoders.append(_build_fitted_encoder(numeric_inputs, indicators, vocabulary))
    return encoders


def fit_imputing_encoding(
    customers_df: DataFrame, subsets: Sequence[str] = (ALL_ROWS,)
) -> Encoding:
    """Fit an encoding that median-imputes and scales numerics and maps null strings to ``missing``.

    All subsets share each pass over the data, but each is fitted on its own rows only.
    """

    def fit_numeric_inputs() -> list[list[ModelInput]]:
        membership_expr = F.expr(
            f"posexplode(array({', '.join(subsets)})) AS (set_no, is_member)"
        )
        subset_rows_df = customers_df.select(*NUMERIC_FEATURES, membership_expr).filter(
            "is_member"
        )
        values_df = unpivot_non_null_features(
            subset_rows_df, NUMERIC_FEATURES, "double", ["set_no"]
        )
        median_rows = compute_exact_quantiles(
            values_df, ["set_no", "feature"], MEDIAN
        ).collect()
        medians = {(set_no, name): median for set_no, name, median in median_rows}
        imputed_inputs = [
            [
                ModelInput(name, fill=medians.get((set_no, name), 0.0))
                for name in NUMERIC_FEATURES
            ]
            for set_no in range(len(subsets))
        ]
        return [
            scaled_inputs
            for _, scaled_inputs in _fit_numeric_scalers(
                customers_df, subsets, imputed_inputs
            )
        ]

    def fit_vocabulary() -> Vocabulary:
        return Vocabulary.count(
            customers_df, STRING_FEATURES, subsets, MISSING_CATEGORY
        )

    return Encoding(
        subsets,
        *run_concurrently(
            customers_df.sparkSession, fit_numeric_inputs, fit_vocabulary
        ),
    )


def apply_imputing_encoding(customers_df: DataFrame, inputs_df: DataFrame) -> DataFrame:
    """Return each customer's scaled numerics and ``active_indicators`` using the stored inputs."""
    numeric_rows = inputs_df.filter(
        f"category IS NULL AND feature IN {NUMERIC_FEATURES}"
    ).collect()
    numeric_inputs = [
        ModelInput(*row[2:]) for row in sorted(numeric_rows, key=itemgetter("input_no"))
    ]
    categories_df = inputs_df.dropna(subset="category").selectExpr(
        "feature", "category", "array(0) AS uses"
    )
    vocabulary = Vocabulary.of(categories_df, STRING_FEATURES, MISSING_CATEGORY)
    return vocabulary.with_codes(customers_df).select(
        "customer_id",
        *[
            F.expr(f"{spec.sql(scaled=True)} AS {spec.name}_scaled")
            for spec in numeric_inputs
        ],
        vocabulary.names(skip_first=False).alias("active_indicators"),
    )
