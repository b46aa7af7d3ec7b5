"""Backtesting of alert rules against historical metrics to find when they fired."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.nested import explode_structs, record
from holdfast.functions.times import DAY, MINUTE, ceil_seconds
from holdfast.policy import LATENCY_OBJECTIVE_MS, PSI_MODERATE, PSI_SIGNIFICANT

TICK_SECONDS = 15


class AlertRule(NamedTuple):
    """A rule that fires once the ``signal`` column has exceeded ``limit`` for ``hold_seconds``."""

    name: str
    signal: str
    limit: float
    hold_seconds: int
    severity: str


# Alert rules for the prediction service.
ERROR_RULES = (
    AlertRule("HighErrorRate5xx", "share_5xx", 0.01, 2 * MINUTE, "critical"),
    AlertRule("HighErrorRate4xx", "share_4xx", 0.01, 5 * MINUTE, "warning"),
)
LATENCY_RULES = (
    AlertRule("HighLatencyP95", "p95_ms", LATENCY_OBJECTIVE_MS, 5 * MINUTE, "warning"),
    AlertRule("HighLatencyP99", "p99_ms", 2000.0, 5 * MINUTE, "critical"),
)
DRIFT_RULES = (AlertRule("DriftDetected", "drift_share", 0.05, 10 * MINUTE, "warning"),)
STABILITY_RULES = (
    AlertRule("SignificantPSI", "psi", PSI_SIGNIFICANT, 1 * MINUTE, "critical"),
    AlertRule("ModeratePSI", "psi", PSI_MODERATE, 5 * MINUTE, "warning"),
)


def forward_fill_gauge(
    updates: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    order_col: str,
    signal_col: str,
    end_tick: Column,
) -> DataFrame:
    """Forward-fill a gauge as tick spans, each lasting until the next update or ``end_tick``.

    Only the latest update per tick is kept, so a series' length is bounded by its time range.
    """
    latest_updates = (
        updates.groupBy(*group_cols, ceil_seconds(time_col, TICK_SECONDS).alias("tick"))
        .agg(F.max_by(signal_col, order_col).alias(signal_col))
        .withColumn("final_tick", end_tick)
        .filter("tick <= final_tick")
    )
    next_update_tick = F.lead("tick").over(
        Window.partitionBy(*group_cols).orderBy("tick")
    )
    last_tick = F.coalesce(next_update_tick - TICK_SECONDS, "final_tick")
    return latest_updates.select(
        *group_cols, "tick", last_tick.alias("last_tick"), signal_col
    )


def find_firing_periods(
    series: DataFrame, rules: Sequence[AlertRule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find each continuous period in which a rule was true for at least its ``hold_seconds``.

    ``series`` holds the rules' signals at each ``tick``, or from ``tick`` through ``last_tick`` if
    that column is present. All rules evaluate to false at missing ticks.
    """
    last_tick = F.col("last_tick" if "last_tick" in series.columns else "tick").alias(
        "last_tick"
    )
    checks = explode_structs(
        record(
            alert_name=rule.name,
            severity=rule.severity,
            hold=rule.hold_seconds,
            peak_value=F.col(rule.signal),
            is_true=F.col(rule.signal) > rule.limit,
        )
        for rule in rules
    )
    alert_keys = ["alert_name", "severity", "hold", *group_cols]
    active_spans = series.select(*group_cols, "tick", last_tick, checks).filter(
        "is_true"
    )
    daily_spans = _merge_adjacent_spans(
        active_spans.withColumn("day", F.expr(f"tick div {DAY}")), [*alert_keys, "day"]
    )
    return (
        _merge_adjacent_spans(daily_spans, alert_keys)
        .filter("last_tick - tick >= hold")
        .selectExpr(
            "alert_name",
            *group_cols,
            "timestamp_seconds(tick) AS active_from",
            "timestamp_seconds(tick + hold) AS firing_from",
            "timestamp_seconds(last_tick) AS last_active",
            "peak_value",
            "severity",
        )
    )


def _merge_adjacent_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge spans within each group wherever one starts on the tick after another ends."""
    window = Window.partitionBy(*group_cols).orderBy("tick")
    follows_gap = F.col("tick") > F.lag("last_tick").over(window) + TICK_SECONDS
    return (
        spans.withColumn("gaps_before", F.count_if(follows_gap).over(window))
        .groupBy(*group_cols, "gaps_before")
        .agg(
            F.min("tick").alias("tick"),
            F.max("last_tick").alias("last_tick"),
            F.max("peak_value").alias("peak_value"),
        )
    )
