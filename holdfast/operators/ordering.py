"""Row numbering, running totals and deduplication for groups of any size.

A window partitioned by group sorts each entire group in a single task. To avoid that, rows are
range-partitioned by group and sort key, using sampled boundaries to keep the ranges similar in
size. Windows then run within each range, starting from the total of the preceding ranges. The
boundaries balance the load, for one huge group or many small ones, and never affect the results.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.execution import materialize
from holdfast.policy import SEED
from holdfast.session import get_shuffle_partitions

# Target range size. Once every shuffle partition has a range, they grow to _MAX_ROWS_PER_RANGE.
ROWS_PER_RANGE = 100_000
_MAX_ROWS_PER_RANGE = 10_000_000
_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 400_000

_GROUP_COLUMN = "_group"
_RANGE_COLUMN = "_range"
_IS_CARRY_COLUMN = "_is_carry"


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``NAME_before`` and ``NAME_total`` for each column in ``value_columns``.

    ``NAME_before`` aggregates the group's preceding rows (null if there are none) and
    ``NAME_total`` aggregates the whole group. The ``order`` columns are sorted ascending, must
    hold non-null numbers or strings, and together must be unique within a group.
    """
    rows = materialize(rows.withColumn(_RANGE_COLUMN, F.lit(0)))
    keyed = rows.withColumn(_GROUP_COLUMN, F.xxhash64(F.lit(SEED), *by))
    sort_key = [_GROUP_COLUMN, *order]
    if boundaries := _sample_range_boundaries(keyed.select(*sort_key)):
        partitioned = _with_range_numbers(keyed, sort_key, boundaries).drop(
            _GROUP_COLUMN
        )
        carry_rows = _build_carry_rows(partitioned, by, value_columns, agg_func)
        partitioned = partitioned.unionByName(carry_rows, allowMissingColumns=True)
        partitioned = partitioned.repartitionById(len(boundaries) + 1, _RANGE_COLUMN)
        window = Window.partitionBy(*by, _RANGE_COLUMN).orderBy(
            F.desc(_IS_CARRY_COLUMN), *order
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            f"{name}_total": F.first(f"{name}_total").over(running_window)
            for name in value_columns
        }
    else:
        partitioned = rows.withColumn(_IS_CARRY_COLUMN, F.lit(None))
        window = Window.partitionBy(*by, _RANGE_COLUMN).orderBy(*order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            f"{name}_total": agg_func(name).over(full_window) for name in value_columns
        }
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_aggs = {
        f"{name}_before": agg_func(name).over(preceding_window)
        for name in value_columns
    }
    return (
        partitioned.withColumns(running_aggs | totals)
        .filter(F.isnull(_IS_CARRY_COLUMN))
        .drop(_RANGE_COLUMN, _IS_CARRY_COLUMN)
    )


def plan_ranges(spark: SparkSession, row_count: int) -> tuple[int, int]:
    """Return the number of ranges for ``row_count`` rows and the boundary sample size."""
    target_ranges = min(
        math.ceil(row_count / ROWS_PER_RANGE), get_shuffle_partitions(spark)
    )
    num_ranges = min(max(target_ranges, row_count // _MAX_ROWS_PER_RANGE), _MAX_RANGES)
    return num_ranges, min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES, row_count)


def _sample_range_boundaries(sort_keys: DataFrame) -> list[dict]:
    """Sample boundaries for evenly sized ranges; return no boundaries if one task is enough."""
    row_count = sort_keys.count()
    num_ranges, sample_size = plan_ranges(sort_keys.sparkSession, row_count)
    if num_ranges <= 1:
        return []
    sample = sorted(
        sort_keys.sample(fraction=sample_size / row_count, seed=SEED).collect()
    )
    return [
        sample[len(sample) * i // num_ranges].asDict() for i in range(1, num_ranges)
    ]


def _with_range_numbers(
    rows: DataFrame, order: Sequence[str], boundaries: list[dict]
) -> DataFrame:
    """Add each row's range number: the count of boundaries at or below its sort key.

    Uses a binary search with one step per bit. The steps run in a loop because unrolling even a
    few of them generates a method too large for the JVM to compile.
    """
    boundary_array = F.from_json(
        F.lit(json.dumps(boundaries)), ArrayType(rows.select(*order).schema)
    )
    steps = F.lit([2**bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at(boundary_array, index + step) <= F.struct(*order)
        return F.when(can_advance, index + step).otherwise(index)

    return rows.withColumn(_RANGE_COLUMN, F.aggregate(steps, F.lit(0), advance_index))


def _build_carry_rows(
    partitioned: DataFrame,
    by: Sequence[str],
    value_columns: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Build one leading row per group and range, with the preceding-range and group totals."""
    totals = [agg_func(name).alias(name) for name in value_columns]
    range_totals = partitioned.groupBy(*by, _RANGE_COLUMN).agg(
        *totals, (F.count("*") > 0).alias(_IS_CARRY_COLUMN)
    )
    window = Window.partitionBy(*by, _IS_CARRY_COLUMN).orderBy(_RANGE_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return range_totals.select(
        *by,
        _RANGE_COLUMN,
        _IS_CARRY_COLUMN,
        *[agg_func(name).over(preceding_window).alias(name) for name in value_columns],
        *[
            agg_func(name).over(full_window).alias(f"{name}_total")
            for name in value_columns
        ],
    )


def numbered(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the group size, ``group_rows``."""
    counted = with_running_aggregates(
        rows.withColumn("_rows", F.lit(1)), by, order, ["_rows"]
    )
    return counted.select(
        *rows.columns,
        F.expr("coalesce(_rows_before, 0) + 1 AS position"),
        F.expr("_rows_total AS group_rows"),
    )


def compute_running_counts(
    rows: DataFrame, by: Sequence[str], value: str, **counts: Column
) -> DataFrame:
    """Aggregate ``counts`` per group and distinct ``value``, and add their running totals.

    ``NAME_through`` is the cumulative count up to and including this value, and ``NAME_total`` is
    the group total. Equal values are combined map-side, so heavy ties add no shuffle cost.
    """
    value_counts = rows.groupBy(*by, value).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    cumulative = {
        f"{name}_through": F.expr(f"coalesce({name}_before, 0) + {name}")
        for name in counts
    }
    return with_running_aggregates(value_counts, by, [value], list(counts)).withColumns(
        cumulative
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each key's last row by ``order``, using map-side aggregation to reduce skew."""
    return _deduplicate_by_key(rows, key, order, F.max_by)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each key's first row by ``order``, using map-side aggregation to reduce skew."""
    return _deduplicate_by_key(rows, key, order, F.min_by)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*[name for name in rows.columns if name not in key])
    deduplicated = rows.groupBy(*key).agg(
        agg_func(payload, F.struct(*order)).alias("picked")
    )
    return deduplicated.select(*key, "picked.*").select(*rows.columns)
