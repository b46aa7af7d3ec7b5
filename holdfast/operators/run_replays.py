"""Replay sequential decisions: early stopping and model promotion.

Each decision depends on the previous one, so a sequence must be processed in order. Sequences
are processed in parallel, one bounded page at a time, and only unresolved work carries over to
the next page. One page is nearly always enough, and no task holds more than one, regardless of
sequence length.
"""

from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import materialize
from holdfast.functions.nested import record
from holdfast.operators.joins import salted_left_join
from holdfast.operators.ordering import with_running_aggregates, numbered

PAGE_ROWS = 100_000

_INITIAL_STOPPING_STATE = """struct(
    0L AS steps, double('inf') AS mark, 0 AS stale, bigint(NULL) AS last_step,
    double('inf') AS best_loss, bigint(NULL) AS best_step)"""


def replay_early_stopping(
    curves: DataFrame, patience: int, min_delta: float
) -> DataFrame:
    """Find the step where each run would have stopped early, and its best step up to that point.

    A step is an improvement if its loss is more than ``min_delta`` below that of the last
    improvement (``mark``). Training stops after ``patience`` consecutive steps without one.
    """

    def update_state(state: Column, step: Column) -> Column:
        loss = step["metric_value"]
        step_no = step["step_no"]
        has_improved = loss < state["mark"] - min_delta
        is_best = loss < state["best_loss"]
        next_state = record(
            steps=state["steps"] + 1,
            mark=F.when(has_improved, loss).otherwise(state["mark"]),
            stale=F.when(has_improved, 0).otherwise(state["stale"] + 1),
            last_step=step_no,
            best_loss=F.when(is_best, loss).otherwise(state["best_loss"]),
            best_step=F.when(is_best, step_no).otherwise(state["best_step"]),
        )
        return F.when(state["stale"] < patience, next_state).otherwise(state)

    state_after_page = F.aggregate("page", "walk", update_state).alias("walk")
    should_continue = f"walk.stale < {patience} AND walk.steps < group_rows"

    steps = numbered(curves, ["run_id"], ["step_no"])
    completed_dfs, pending_df = [], None
    for page_no in count():
        pages = (
            steps.filter(f"(position - 1) div {PAGE_ROWS} = {page_no}")
            .groupBy("run_id", "group_rows")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(step_no, metric_value))) AS page"
                )
            )
        )
        if pending_df is None:
            pages = pages.withColumn("walk", F.expr(_INITIAL_STOPPING_STATE))
        else:
            pages = pages.join(pending_df, ["run_id", "group_rows"])
        state_df = materialize(pages.select("run_id", "group_rows", state_after_page))
        completed_dfs.append(state_df.filter(f"NOT ({should_continue})"))
        pending_df = state_df.filter(should_continue)
        if pending_df.isEmpty():
            break
    return reduce(DataFrame.unionByName, completed_dfs).selectExpr(
        "run_id",
        "group_rows AS logged_steps",
        f"if(walk.stale >= {patience}, walk.last_step, NULL) AS stop_step",
        "group_rows - walk.steps AS saved_steps",
        "walk.best_step",
        "if(walk.best_step IS NULL, NULL, walk.best_loss) AS best_val_loss",
    )


def replay_promotions(candidates: DataFrame) -> DataFrame:
    """Return whether each run would have been promoted, and its experiment's champion at the time.

    Runs are evaluated in start-time order. A run is promoted if both its ``test_roc_auc`` and
    its ``test_f1_score`` are at least those of the current champion.
    """
    group_cols = ["experiment_name"]
    order_cols = ["is_dated", "started", "run_id"]
    output_cols = ["run_id", "experiment_name", "test_roc_auc", "test_f1_score"]
    pending_df = candidates.selectExpr(
        *output_cols,
        "int(start_ms IS NOT NULL) AS is_dated",
        "coalesce(start_ms, 0) AS started",
    )
    pending_cols = pending_df.columns
    decision_dfs = []
    while True:
        ranked_df = numbered(pending_df, group_cols, order_cols)
        page_groups = ranked_df.filter(f"position <= {PAGE_ROWS}").groupBy(*group_cols)
        output_schema = f"{ranked_df.schema.toDDL()}, promoted boolean"
        page = materialize(
            page_groups.applyInArrow(_apply_promotion_gate, output_schema)
        )
        decision_dfs.append(page)
        if page.filter(f"group_rows > {PAGE_ROWS}").isEmpty():
            break
        # Promotion thresholds never decrease, so later runs already below them can be rejected now.
        thresholds = page.filter("promoted").groupBy(*group_cols)
        thresholds = thresholds.agg(
            F.max("test_roc_auc").alias("area"), F.max("test_f1_score").alias("f1")
        )
        remaining_df = ranked_df.filter(f"position > {PAGE_ROWS}")
        remaining_df = materialize(
            salted_left_join(
                remaining_df, thresholds, "experiment_name", spread_by="run_id"
            )
        )
        meets_thresholds = "test_roc_auc >= area AND test_f1_score >= f1"
        rejected_df = remaining_df.filter(f"NOT ({meets_thresholds})")
        decision_dfs.append(
            rejected_df.selectExpr(*ranked_df.columns, "false AS promoted")
        )
        pending_df = remaining_df.filter(meets_thresholds).select(*pending_cols)

    history = reduce(DataFrame.unionByName, decision_dfs)
    history = history.withColumn(
        "reign", F.when(F.col("promoted"), F.struct(*order_cols))
    )
    return with_running_aggregates(
        history, group_cols, order_cols, ["reign"], F.max
    ).selectExpr(*output_cols, "reign_before.run_id AS current_run_id", "promoted")


def _apply_promotion_gate(page: pa.Table) -> pa.Table:
    page = page.sort_by("position")
    auc_scores = page["test_roc_auc"].to_pylist()
    f1_scores = page["test_f1_score"].to_pylist()
    champion_auc = champion_f1 = float("-inf")
    promoted = []
    for auc, f1 in zip(auc_scores, f1_scores, strict=True):
        promoted.append(auc >= champion_auc and f1 >= champion_f1)
        if promoted[-1]:
            champion_auc, champion_f1 = auc, f1
    return page.append_column("promoted", [promoted])
