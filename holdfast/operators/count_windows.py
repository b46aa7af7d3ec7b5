"""The service's drift monitor: population stability index (PSI) over 200-value windows per replica.

Each replica buffers the last 200 readings of each continuous feature. After every 50th request, a
full buffer closes a window and resets. Features can be null, so a window boundary depends on all
earlier requests. A parallel prefix scan avoids processing a whole replica in a single task:

1. Requests are numbered and grouped into *steps* of 50.
2. A buffer's state is a single number, its *level*: 200 per closed window plus the number of
   buffered readings. A step adds its reading count, capped at the next multiple of 200.
3. The level increase over a chunk of steps depends only on the initial buffer size, so it fits in
   a 200-entry lookup table. The tables are built in parallel, and the chunks are recursively
   treated as steps until the sequence is short enough to scan sequentially. The levels are then
   propagated back down to the original steps.
4. A step's starting level determines its window number.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import materialize
from holdfast.functions.grades import drift_status
from holdfast.functions.statistics import sql_array_psi
from holdfast.operators.baseline import Baseline
from holdfast.operators.ordering import numbered
from holdfast.operators.reshaping import unpivot_features
from holdfast.schema import CONTINUOUS_FEATURES
from holdfast.session import get_shuffle_partitions

WINDOW_SIZE = 200
REQUESTS_PER_STEP = 50
STEPS_PER_CHUNK = 512

BUFFER_KEY = ("replica_name", "feature")
_STEP_KEY = [*BUFFER_KEY, "step_no"]

# Buffer state is restored by prepending two synthetic steps: the first advances the level past the
# closed windows, and the second replays the buffered readings.
_CLOSED_STEP, _HELD_STEP = -1, 0


class WindowUpdate(NamedTuple):
    """The windows closed by a batch of requests, and the state to carry into the next batch.

    ``waiting`` holds the requests after each replica's last complete step. ``buffers`` holds, per
    replica and feature, the number of ``closed_windows`` and the ``readings`` of the open window.
    """

    windows: DataFrame
    waiting: DataFrame
    buffers: DataFrame


def closed_windows(readings_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Replay stored requests in arrival order and return the PSI of each closed window."""
    timestamped_df = readings_df.withColumn("arrival", F.unix_micros("received_at"))
    return _compute_window_psi(
        _build_windows(_group_into_steps(timestamped_df)), baseline
    )


def update_count_windows(
    readings_df: DataFrame, baseline: Baseline, buffers_df: DataFrame | None
) -> WindowUpdate:
    """Process requests ordered by ``arrival`` and ``request_no``, resuming from ``buffers_df``.

    The previous update's ``waiting`` requests must be included in ``readings_df`` and sort first.
    """
    steps_df = _group_into_steps(readings_df)
    windows_df = materialize(_build_windows(steps_df, buffers_df))
    is_open = f"size(readings) < {WINDOW_SIZE}"
    return WindowUpdate(
        windows=_compute_window_psi(windows_df, baseline),
        waiting=steps_df.filter(f"size(requests) < {REQUESTS_PER_STEP}").select(
            "replica_name", F.inline("requests")
        ),
        buffers=windows_df.groupBy(*BUFFER_KEY).agg(
            F.expr(f"max(window_no - int({is_open})) AS closed_windows"),
            F.expr(
                f"flatten(collect_list(readings) FILTER (WHERE {is_open})) AS readings"
            ),
        ),
    )


def _group_into_steps(readings_df: DataFrame) -> DataFrame:
    """Return one row per replica and 1-based ``step_no``, with the step's ``requests`` in order."""
    order_cols = ["arrival", "request_no"]
    request_cols = [*order_cols, "received_at", *CONTINUOUS_FEATURES]
    step_no = F.expr(f"(position - 1) div {REQUESTS_PER_STEP} + 1 AS step_no")
    return materialize(
        numbered(
            readings_df.select("replica_name", *request_cols),
            ["replica_name"],
            order_cols,
        )
        .groupBy("replica_name", step_no)
        .agg(F.sort_array(F.collect_list(F.struct(*request_cols))).alias("requests"))
    )


def _build_windows(
    steps_df: DataFrame, buffers_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per open or closed window, with all ``readings`` since the previous close."""
    complete_steps_df = steps_df.filter(
        f"size(requests) = {REQUESTS_PER_STEP}"
    ).selectExpr(
        "replica_name",
        "step_no",
        "element_at(requests, -1).received_at AS ended_at",
        *[f"array_compact(requests.{name}) AS {name}" for name in CONTINUOUS_FEATURES],
    )
    values_df = unpivot_features(
        complete_steps_df,
        CONTINUOUS_FEATURES,
        "array<double>",
        ["replica_name", "step_no", "ended_at"],
    )
    values_df = values_df.filter("size(value) > 0")
    if buffers_df is not None:
        restored_df = buffers_df.selectExpr(
            *BUFFER_KEY, f"{_HELD_STEP} AS step_no", "readings AS value"
        )
        values_df = values_df.unionByName(restored_df, allowMissingColumns=True)

    increments_df = values_df.selectExpr(*_STEP_KEY, "size(value) AS move")
    if buffers_df is not None:
        closed_step_exprs = (
            f"{_CLOSED_STEP} AS step_no",
            f"closed_windows * {WINDOW_SIZE} AS move",
        )
        increments_df = increments_df.unionByName(
            buffers_df.selectExpr(*BUFFER_KEY, *closed_step_exprs)
        )

    max_step_no = steps_df.agg(F.max("step_no")).first()[0] or 0
    return (
        values_df.join(
            _compute_starting_levels(
                increments_df, _advance_level_by_count, max_step_no
            ),
            _STEP_KEY,
        )
        .groupBy(*BUFFER_KEY, F.expr(f"level div {WINDOW_SIZE} + 1 AS window_no"))
        .agg(
            F.max_by("ended_at", "step_no").alias("closed_at"),
            F.expr(
                "flatten(sort_array(collect_list(struct(step_no, value))).value) AS readings"
            ),
        )
    )


def _advance_level_by_count(level: Column, step: Column) -> Column:
    """Return the level after a step whose ``move`` is a reading count."""
    uncapped_level = level + step["move"]
    next_boundary = level - level % WINDOW_SIZE + WINDOW_SIZE
    return F.when(step["step_no"] == _CLOSED_STEP, uncapped_level).otherwise(
        F.least(uncapped_level, next_boundary)
    )


def _advance_level_by_lookup(level: Column, step: Column) -> Column:
    """Return the level after a chunk whose ``move`` holds increments indexed by buffer size."""
    return level + F.get(step["move"], level % WINDOW_SIZE)


def _compute_starting_levels(
    increments_df: DataFrame,
    advance_level: Callable[[Column, Column], Column],
    max_step_no: int,
) -> DataFrame:
    """Compute each step's starting ``level`` as an exclusive prefix scan with ``advance_level``."""
    chunks_df = (
        increments_df.groupBy(
            *BUFFER_KEY, F.expr(f"step_no div {STEPS_PER_CHUNK} AS stretch_no")
        )
        .agg(F.expr("sort_array(collect_list(struct(step_no, move))) AS steps"))
        .withColumnRenamed("stretch_no", "step_no")
    )
    if max_step_no < STEPS_PER_CHUNK:
        chunks_df = chunks_df.withColumn("level", F.expr("0L"))
    else:
        # Chunks are small but CPU-heavy, so use an explicit partition count, not a size-based one.
        num_partitions = get_shuffle_partitions(increments_df.sparkSession)
        chunks_df = materialize(chunks_df.repartition(num_partitions, *_STEP_KEY))
        buffer_sizes = F.expr(f"sequence(0L, {WINDOW_SIZE - 1}L)")
        chunk_increments = F.transform(
            buffer_sizes, lambda size: F.aggregate("steps", size, advance_level) - size
        )
        lookup_df = chunks_df.select(*_STEP_KEY, chunk_increments.alias("move"))
        levels_df = _compute_starting_levels(
            lookup_df, _advance_level_by_lookup, max_step_no // STEPS_PER_CHUNK
        )
        chunks_df = chunks_df.join(levels_df, _STEP_KEY)

    starting_levels = F.aggregate(
        F.expr("slice(steps, 1, size(steps) - 1)"),
        F.array("level"),
        lambda acc, step: F.array_append(
            acc, advance_level(F.element_at(acc, -1), step)
        ),
    )
    step_levels = F.inline(F.arrays_zip("steps.step_no", starting_levels)).alias(
        "step_no", "level"
    )
    return chunks_df.select(*BUFFER_KEY, step_levels)


def _compute_window_psi(windows_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Compute the PSI of each closed window over its last 200 readings."""
    psi_cases = " ".join(
        f"WHEN '{name}' THEN {sql_array_psi('readings', baseline.bins.get(name, ()))}"
        for name in CONTINUOUS_FEATURES
    )
    return (
        windows_df.filter(f"size(readings) >= {WINDOW_SIZE}")
        .withColumn("readings", F.slice("readings", -WINDOW_SIZE, WINDOW_SIZE))
        .selectExpr(
            *BUFFER_KEY,
            "window_no",
            "closed_at",
            f"CASE feature {psi_cases} END AS psi",
        )
        .withColumn("drift_status", drift_status())
    )
