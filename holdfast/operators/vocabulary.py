"""A DataFrame-backed vocabulary for categorical features of any cardinality.

Every category has a *code*: its index when sorted by feature, in the given order, and then by
category, in code point order. A row is encoded as one code per feature, regardless of cardinality.
Only each feature's most common categories are collected to the driver.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.execution import (
    materialize,
    create_small_dataframe,
    with_columns_evaluated_once,
)
from holdfast.functions.literals import sql_isin, sql_text
from holdfast.functions.nested import non_empty_strings
from holdfast.operators.joins import join_dimension
from holdfast.operators.ordering import numbered
from holdfast.operators.reshaping import unpivot_non_null_features

ALL_ROWS = "true"
NO_CODE = -1

# Features with at most this many categories are encoded with a map literal, the rest with a join.
MAX_COMMON_CATEGORIES = 15
# Categories longer than this many bytes are never treated as common.
_MAX_COMMON_CATEGORY_LENGTH = 8192


class Categories(NamedTuple):
    """One feature's range of ``codes`` and a mapping of its ``common`` categories to their codes."""

    codes: range
    common: Mapping[str, int]

    @property
    def are_few(self) -> bool:
        return len(self.common) == len(self.codes)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A lookup ``table`` of ``feature``, ``category``, ``code`` and per-subset counts (``uses``).

    Nulls are treated as the category ``null_as``, if it is set.
    """

    table: DataFrame
    features: Mapping[str, Categories]
    null_as: str | None

    @classmethod
    def count(
        cls,
        df: DataFrame,
        features: Sequence[str],
        subsets: Sequence[str] = (ALL_ROWS,),
        null_as: str | None = None,
    ) -> Self:
        """Build a vocabulary from all rows, counting categories per SQL condition in one pass."""
        flags = {f"in_{i}": F.expr(subset) for i, subset in enumerate(subsets)}
        filled_df = df if null_as is None else df.fillna(null_as, list(features))
        values_df = unpivot_non_null_features(
            filled_df.withColumns(flags), features, "string", list(flags)
        )
        subset_counts = F.array(*map(F.count_if, flags)).alias("uses")
        counts_df = values_df.groupBy("feature", F.col("value").alias("category")).agg(
            subset_counts
        )
        return cls.of(counts_df, features, null_as)

    @classmethod
    def of(
        cls, categories_df: DataFrame, features: Sequence[str], null_as: str | None
    ) -> Self:
        """Assign codes to distinct rows of ``feature``, ``category`` and ``uses``."""
        categories_df = materialize(categories_df)
        common_rows, is_complete = _collect_common_categories(categories_df)
        if is_complete:
            indexed_df = _index_categories_in_memory(
                categories_df.sparkSession, common_rows
            )
        else:
            indexed_df = numbered(categories_df, ["feature"], ["category"])
        is_common = " OR ".join(
            f"feature = '{name}' AND {sql_isin('category', (row.category for row in feature_rows))}"
            for name, feature_rows in groupby(common_rows, itemgetter("feature"))
        )
        indexed_common_rows = sorted(indexed_df.filter(is_common or "false").collect())

        by_feature, offset = {}, 0
        for feature in features:
            feature_rows = [
                row for row in indexed_common_rows if row.feature == feature
            ]
            codes = range(
                offset, offset + (feature_rows[0].group_rows if feature_rows else 0)
            )
            categories = Categories(
                codes, {row.category: codes[row.position - 1] for row in feature_rows}
            )
            by_feature[feature], offset = categories, codes.stop
        offset_cases = " ".join(
            f"WHEN '{name}' THEN {entry.codes.start}"
            for name, entry in by_feature.items()
        )
        code_expr = f"int(CASE feature {offset_cases} END + position - 1) AS code"
        return cls(
            indexed_df.selectExpr("feature", "category", code_expr, "uses"),
            by_feature,
            null_as,
        )

    @property
    def size(self) -> int:
        return sum(len(categories.codes) for categories in self.features.values())

    @property
    def common_codes(self) -> list[int]:
        return [
            code
            for categories in self.features.values()
            for code in categories.common.values()
        ]

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add a ``codes`` array with one code per feature, using ``NO_CODE`` for unseen values."""
        columns, code_exprs = df.columns, []
        for feature, categories in self.features.items():
            value_expr = self._sql_value(feature)
            code_expr = f"_{feature}_code"
            if categories.are_few:
                # A branch per category would generate a method too long for the JVM to compile.
                map_entries = ", ".join(
                    f"{sql_text(category)}, {code}"
                    for category, code in categories.common.items()
                )
                code_expr = (
                    f"try_element_at(map({map_entries}), string({value_expr}))"
                    if categories.codes
                    else "NULL"
                )
            else:
                lookup_df = self.table.filter(F.col("feature") == feature).select(
                    "category", "code"
                )
                keyed_df = df.withColumn("_value", F.expr(value_expr))
                df = join_dimension(
                    keyed_df,
                    lookup_df.toDF("_value", code_expr),
                    "_value",
                    F.struct(*columns),
                )
            code_exprs.append(f"coalesce({code_expr}, {NO_CODE})")
        encoded_df = with_columns_evaluated_once(
            df, codes=F.expr(f"array({', '.join(code_exprs)})")
        )
        return encoded_df.select(*columns, "codes")

    def indicators(self, sql_element: Callable[[int, int | str], str]) -> Column:
        """Build an array with one element per category, dropping each feature's first category.

        ``sql_element`` takes a feature index and a category code and returns the element's SQL.
        """
        array_exprs = ["array()"]
        for index, categories in enumerate(self.features.values()):
            if not (codes := categories.codes[1:]):
                continue
            if categories.are_few:
                array_exprs.append(
                    f"array({', '.join(sql_element(index, code) for code in codes)})"
                )
            else:
                lambda_expr = f"code -> {sql_element(index, 'code')}"
                array_exprs.append(
                    f"transform(sequence({codes[0]}, {codes[-1]}), {lambda_expr})"
                )
        return F.expr(f"concat({', '.join(array_exprs)})")

    def names(self, *, skip_first: bool) -> Column:
        """Return the ``FEATURE_VALUE`` names of an encoded row's known categories, in order."""
        return non_empty_strings(
            f"if(codes[{index}] >= {categories.codes.start + skip_first}, "
            f"concat('{feature}_', {self._sql_value(feature)}), '')"
            for index, (feature, categories) in enumerate(self.features.items())
        )

    def _sql_value(self, feature: str) -> str:
        return (
            feature
            if self.null_as is None
            else f"coalesce({feature}, {sql_text(self.null_as)})"
        )


def _collect_common_categories(categories_df: DataFrame) -> tuple[list[Row], bool]:
    """Return each feature's common categories, sorted, and whether they cover the vocabulary."""
    frequency_window = Window.partitionBy("feature").orderBy(
        F.array_max("uses").desc(), "category"
    )
    is_common = f"rank <= {MAX_COMMON_CATEGORIES} AND octet_length(category) <= {_MAX_COMMON_CATEGORY_LENGTH}"
    top_rows = (
        categories_df.withColumn("rank", F.row_number().over(frequency_window))
        .filter(f"rank <= {MAX_COMMON_CATEGORIES + 1}")
        .selectExpr("feature", f"if({is_common}, category, NULL) AS category", "uses")
        .collect()
    )
    common_rows = sorted(row for row in top_rows if row.category is not None)
    return common_rows, len(common_rows) == len(top_rows)


def _index_categories_in_memory(
    spark: SparkSession, categories: Sequence[Row]
) -> DataFrame:
    """Index a few sorted categories like :func:`numbered`, but on the driver to avoid a Spark job."""
    feature_groups = (
        list(group) for _, group in groupby(categories, itemgetter("feature"))
    )
    rows = [
        (*row, position, len(group))
        for group in feature_groups
        for position, row in enumerate(group, 1)
    ]
    schema = "feature string, category string, uses array<long>, position long, group_rows long"
    return create_small_dataframe(spark, rows, schema)
