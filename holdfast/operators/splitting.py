"""Deterministic stratified splits and folds with exact sizes.

Rows are ordered by a hash of their values, so the result depends only on the seed and the table's
content, never on row order, file layout or task retries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.execution import Stage, stage
from holdfast.functions.draws import sql_row_hash
from holdfast.operators.cleaning import churn_flag
from holdfast.operators.ordering import numbered
from holdfast.policy import CV_FOLDS, SEED, TEST_FRACTION
from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.session import get_shuffle_partitions

CLASSES = ("No", "Yes")
IS_TRAINING_ROW = "split_name = 'train'"
COPIES_PER_CHUNK = 10_000

_RANDOM_KEY_COLUMNS = ("draw", "second_draw")


def count_rows_by_class(labelled_df: DataFrame) -> dict[str, int]:
    """Return the row count of each class."""
    count_exprs = [f"count_if(churn = '{label}') AS `{label}`" for label in CLASSES]
    return labelled_df.selectExpr(*count_exprs).first().asDict()


def require_both_classes(class_sizes: Mapping[str, int]) -> None:
    """Raise ``DataError`` unless both classes have at least one row."""
    if not any(class_sizes.values()):
        raise DataError("There are no usable labelled rows to train on.")
    if not all(class_sizes.values()):
        raise DataError(
            f"Training needs both churn classes, but the rows hold {dict(class_sizes)}."
        )


def compute_test_sizes(
    class_sizes: Mapping[str, int], test_fraction: float
) -> dict[str, int]:
    """Allocate test rows to classes by the largest remainder method. The total is rounded up."""
    if not 0 <= test_fraction < 1:
        raise DataError(
            f"The test fraction must be from 0 to below 1, not {test_fraction}."
        )
    total_rows = sum(class_sizes.values())
    test_rows = math.ceil(Fraction(str(test_fraction)) * total_rows)
    quotas = {
        label: Fraction(size * test_rows, total_rows or 1)
        for label, size in class_sizes.items()
    }
    test_sizes = {label: math.floor(quota) for label, quota in quotas.items()}
    by_remainder = sorted(quotas, key=lambda label: (-(quotas[label] % 1), label))
    for label in by_remainder[: test_rows - sum(test_sizes.values())]:
        test_sizes[label] += 1
    return test_sizes


def _with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add a ``copy_no`` index so that duplicate rows get independent random keys.

    Duplicates are counted and then exploded again, with very large groups spread across tasks.
    """
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    chunks_df = counts_df.withColumn(
        "chunk", F.expr(f"explode(sequence(0L, copies - 1, {COPIES_PER_CHUNK}))")
    )
    extra_chunks_df = chunks_df.filter("chunk > 0").repartition(
        get_shuffle_partitions(df.sparkSession)
    )
    copy_no = f"explode(sequence(chunk, least(chunk + {COPIES_PER_CHUNK}, copies) - 1)) AS copy_no"
    return (
        chunks_df.filter("chunk = 0")
        .unionByName(extra_chunks_df)
        .selectExpr(*df.columns, copy_no)
    )


def _with_random_keys(
    labelled_df: DataFrame, seed: int, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and add two hash keys that sort each class in pseudorandom order."""
    row_hash = sql_row_hash(labelled_df.columns, seed)
    return _with_duplicate_index(
        labelled_df.selectExpr(*columns, f"{row_hash} AS content")
    ).selectExpr(
        *columns,
        "xxhash64(content, copy_no) AS draw",
        "hash(customer_id, copy_no) AS second_draw",
    )


def assign_stratified_split(
    labelled_df: DataFrame,
    class_sizes: Mapping[str, int],
    test_fraction: float,
    seed: int,
    columns: Sequence[str] = CUSTOMER_COLUMNS,
) -> DataFrame:
    """Return ``columns`` plus ``class_rows``, ``class_test_rows``, ``split_name`` and ``row_no``.

    Rows are numbered from 0 by split (training first), then by class, then in random order.
    Round-robin assignment by ``row_no`` therefore balances both sizes and class proportions.
    ``columns`` must include ``customer_id`` and ``churn``; selecting others does not affect the split.
    """
    test_sizes = compute_test_sizes(class_sizes, test_fraction)
    train_negatives, train_positives = (
        class_sizes[label] - test_sizes[label] for label in CLASSES
    )

    def sql_by_class(if_no: int, if_yes: int) -> str:
        return f"if(churn = 'Yes', {if_yes}L, {if_no}L)"

    is_train = f"position <= {sql_by_class(train_negatives, train_positives)}"
    offset = f"if({is_train}, {sql_by_class(0, train_negatives)}, {sql_by_class(train_positives, class_sizes['No'])})"
    return numbered(
        _with_random_keys(labelled_df, seed, columns), ["churn"], _RANDOM_KEY_COLUMNS
    ).selectExpr(
        *columns,
        f"{sql_by_class(class_sizes['No'], class_sizes['Yes'])} AS class_rows",
        f"{sql_by_class(test_sizes['No'], test_sizes['Yes'])} AS class_test_rows",
        f"if({is_train}, 'train', 'test') AS split_name",
        f"{offset} + position - 1 AS row_no",
    )


def sql_fold_number(num_folds: int = CV_FOLDS) -> str:
    """Return SQL for the stratified fold of a row numbered by :func:`assign_stratified_split`."""
    return f"int(row_no % {num_folds})"


@dataclass(frozen=True)
class Split:
    """A train/test split of customers with ``true_churn``, stored once for reuse in training."""

    rows: DataFrame
    train_sizes: Mapping[str, int]
    test_sizes: Mapping[str, int]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(IS_TRAINING_ROW)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split_name = 'test'")

    @property
    def train_rows(self) -> int:
        return sum(self.train_sizes.values())

    @property
    def test_rows(self) -> int:
        return sum(self.test_sizes.values())


def _compute_split_sizes(
    labelled_df: DataFrame, test_fraction: float
) -> list[dict[str, int]]:
    """Return the total, training and test row counts per class."""
    class_sizes = count_rows_by_class(labelled_df)
    require_both_classes(class_sizes)
    test_sizes = compute_test_sizes(class_sizes, test_fraction)
    train_sizes = {label: class_sizes[label] - test_sizes[label] for label in CLASSES}
    require_both_classes(train_sizes)
    return [class_sizes, train_sizes, test_sizes]


def split_for_training(
    labelled_df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    store: Stage = stage,
) -> Split:
    """Build a stratified split of both classes. A ``test_fraction`` of 0 puts all rows in training."""
    class_sizes, *split_sizes = _compute_split_sizes(labelled_df, test_fraction)
    split_df = assign_stratified_split(
        labelled_df, class_sizes, test_fraction, seed
    ).drop("class_rows", "class_test_rows")
    return Split(store(split_df.withColumn("true_churn", churn_flag())), *split_sizes)


def split_for_holdout(
    labelled_df: DataFrame, test_fraction: float, seed: int, store: Stage = stage
) -> Split:
    """Build the same split as :func:`split_for_training`, without ``row_no``.

    Only the random keys are ranked, to find the last training row of each class. Its keys are then
    used as the cutoff for assigning the full rows.
    """
    _, train_sizes, test_sizes = _compute_split_sizes(labelled_df, test_fraction)
    keyed_df = store(_with_random_keys(labelled_df, seed, CUSTOMER_COLUMNS))
    ranked_df = numbered(
        keyed_df.select("churn", *_RANDOM_KEY_COLUMNS), ["churn"], _RANDOM_KEY_COLUMNS
    )
    cutoffs_df = ranked_df.filter(
        f"position = if(churn = 'Yes', {train_sizes['Yes']}, {train_sizes['No']})"
    )
    is_train = " OR ".join(
        f"churn = '{label}' AND (draw < {sort_key} OR draw = {sort_key} AND second_draw <= {tiebreaker})"
        for label, sort_key, tiebreaker in cutoffs_df.select(
            "churn", *_RANDOM_KEY_COLUMNS
        ).collect()
    )
    new_columns = {
        "split_name": F.expr(f"if({is_train}, 'train', 'test')"),
        "true_churn": churn_flag(),
    }
    return Split(
        keyed_df.withColumns(new_columns).drop(*_RANDOM_KEY_COLUMNS),
        train_sizes,
        test_sizes,
    )
