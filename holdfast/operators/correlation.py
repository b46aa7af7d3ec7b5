"""Pearson correlations between numeric features, one-hot categories, segments and churn."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.execution import materialize, create_small_dataframe
from holdfast.functions.literals import sql_double
from holdfast.functions.nested import explode_structs, record
from holdfast.operators.ordering import numbered
from holdfast.operators.segments import SEGMENT_COLUMNS, with_senior_as_text
from holdfast.operators.vocabulary import NO_CODE, Vocabulary
from holdfast.schema import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES
from holdfast.session import get_shuffle_partitions
from holdfast.vectors import to_matrix

TARGET = "churn_flag"
TOP_CORRELATES = 10
COLLINEARITY_THRESHOLD = 0.7

# Correlations of identical columns can differ by floating-point error, so round before comparing.
_COMPARISON_DECIMALS = 6

# Variable index layout: a constant 1 (its cross products are the column sums), then these numeric
# columns, then the categories in code order.
_NUMERIC_COLUMNS = (*CONTINUOUS_FEATURES, "service_count", TARGET)
_FIRST_CATEGORY_INDEX = 1 + len(_NUMERIC_COLUMNS)
# Per batch, this many of the most frequent variables use a dense matrix product; the rest are sparse.
_DENSE_VARIABLES = 128


def compute_correlations(segmented_df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations, returning null where either variable is constant.

    Each task pre-aggregates the cross products of the variables that co-occur in its rows, so only
    partial sums are shuffled. Category pairs that never co-occur are skipped. Numeric columns are
    shifted by an arbitrary row for numerical stability, which also makes a constant column's sums
    exactly zero.
    """
    spark = segmented_df.sparkSession
    df = with_senior_as_text(segmented_df)
    vocabulary = Vocabulary.count(df, [*CATEGORICAL_FEATURES, *SEGMENT_COLUMNS])
    shifts = zip(
        _NUMERIC_COLUMNS,
        df.select(*_NUMERIC_COLUMNS).first() or [0] * len(_NUMERIC_COLUMNS),
        strict=True,
    )
    shifted_sql = ", ".join(f"{name} - {sql_double(shift)}" for name, shift in shifts)
    cross_products_df = materialize(
        vocabulary.with_codes(df)
        .selectExpr(f"array(1D, {shifted_sql}) AS numbers", "codes")
        .mapInArrow(_sum_products, "a bigint, b bigint, product double")
        .groupBy("a", "b")
        .agg(F.sum("product").alias("product"))
    )
    (row_count,) = cross_products_df.filter("b = 0").select("product").first() or [1.0]

    categories_df = vocabulary.table.select(
        F.col("code") + _FIRST_CATEGORY_INDEX, F.concat_ws("_", "feature", "category")
    )
    names_df = create_small_dataframe(
        spark, enumerate(_NUMERIC_COLUMNS, 1), "b bigint, name string"
    ).union(categories_df)
    sum_sql = "sum(if(a = 0, product, 0D))"
    sum_squares_sql = "sum(if(a = b, product, 0D))"
    norm_sql = f"sqrt(greatest({sum_squares_sql} - {sum_sql} * ({sum_sql} / {sql_double(row_count)}), 0D))"
    moments_df = (
        cross_products_df.filter("a IN (0, b)")
        .groupBy("b")
        .agg(F.expr(sum_sql), F.expr(norm_sql))
    )
    variables_df = materialize(names_df.join(moments_df, "b", "left"))

    max_index = len(_NUMERIC_COLUMNS) + vocabulary.size
    correlation_sql = (
        f"(coalesce(product, 0D) - total_a * total_b / {sql_double(row_count)}) / norms"
    )
    return (
        variables_df.toDF("a", "name_a", "total_a", "norm_a")
        .filter(f"a < {max_index}")
        .repartition(get_shuffle_partitions(spark))
        .withColumn("b", F.expr(f"explode(sequence(a + 1, {max_index}))"))
        .join(variables_df.toDF("b", "name_b", "total_b", "norm_b"), "b")
        .join(cross_products_df, ["a", "b"], "left")
        .withColumn("norms", F.expr("norm_a * norm_b"))
        .selectExpr(
            "least(name_a, name_b) AS variable_a",
            "greatest(name_a, name_b) AS variable_b",
            f"if(norms > 0, least(greatest({correlation_sql}, -1D), 1D), NULL) AS correlation",
        )
    )


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numeric_values = to_matrix(batch["numbers"])
        codes = to_matrix(batch["codes"])
        numeric_ids = np.broadcast_to(
            np.arange(_FIRST_CATEGORY_INDEX), numeric_values.shape
        )
        variable_ids = np.hstack([numeric_ids, codes + _FIRST_CATEGORY_INDEX])
        values = np.hstack([numeric_values, codes != NO_CODE])
        for a, b, product in _iter_cross_product_terms(variable_ids, values):
            nonzero_upper_mask = (a <= b) & (product != 0)
            yield pa.record_batch({"a": a, "b": b, "product": product}).filter(
                nonzero_upper_mask
            )


def _iter_cross_product_terms(
    variable_ids: np.ndarray, values: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield partial cross products as ``[a, b, product]`` arrays, to be summed per variable pair."""
    encoded = pa.array(variable_ids.ravel()).dictionary_encode()
    unique_ids = encoded.dictionary.to_numpy()
    inverse_indices = encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(inverse_indices), kind="stable")
    frequency_ranks = np.argsort(frequency_order)[inverse_indices].reshape(
        variable_ids.shape
    )
    dense_ids = unique_ids[frequency_order[:_DENSE_VARIABLES]]
    is_dense = frequency_ranks < _DENSE_VARIABLES

    flat_indices = frequency_ranks + np.arange(len(values))[:, None] * len(dense_ids)
    matrix = np.bincount(
        flat_indices[is_dense], values[is_dense], len(values) * len(dense_ids)
    )
    matrix = matrix.reshape(len(values), len(dense_ids))
    yield list(
        map(
            np.ravel,
            np.broadcast_arrays(dense_ids[:, None], dense_ids, matrix.T @ matrix),
        )
    )

    rows, cols = np.nonzero(~is_dense)
    sparse_ids = variable_ids[rows, cols, None]
    products = values[rows, cols, None] * values[rows]
    yield list(
        map(np.ravel, np.broadcast_arrays(sparse_ids, variable_ids[rows], products))
    )
    yield list(
        map(
            np.ravel,
            np.broadcast_arrays(
                variable_ids[rows], sparse_ids, products * is_dense[rows]
            ),
        )
    )


def select_notable_correlations(correlations_df: DataFrame) -> DataFrame:
    """Return the top positive and negative correlations with churn, plus collinear feature pairs."""
    rounded_corr = F.round("correlation", _COMPARISON_DECIMALS)
    is_target_pair = F.expr(f"'{TARGET}' IN (variable_a, variable_b)")
    is_collinear = ~is_target_pair & (F.abs(rounded_corr) > COLLINEARITY_THRESHOLD)
    findings = [
        record(finding="top_positive", applies=is_target_pair, weakness=-rounded_corr),
        record(finding="top_negative", applies=is_target_pair, weakness=rounded_corr),
        record(finding="collinear", applies=is_collinear, weakness=-rounded_corr),
    ]
    candidates_df = correlations_df.filter("correlation IS NOT NULL").select(
        explode_structs(findings),
        F.expr(f"if(variable_a = '{TARGET}', variable_b, variable_a) AS variable_a"),
        F.expr(f"if(variable_a = '{TARGET}', variable_a, variable_b) AS variable_b"),
        "correlation",
    )
    return (
        numbered(
            candidates_df.filter("applies"),
            ["finding"],
            ["weakness", "variable_a", "variable_b"],
        )
        .filter(f"finding = 'collinear' OR position <= {TOP_CORRELATES}")
        .selectExpr("finding", "int(position) AS rank_no", *correlations_df.columns)
    )
