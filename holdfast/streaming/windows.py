"""Event-time windows for streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from holdfast.operators.telemetry import RATE_WINDOW_SECONDS


def with_event_time(
    events: DataFrame, time_col: str, max_delay: str | None
) -> DataFrame:
    """Add the ``event_time`` column used by :func:`group_by_trailing_window`.

    Spark windows are ``[start, end)`` but rates are reported over ``(start, end]``, so the event
    time is ``time_col`` minus one microsecond. A ``max_delay`` such as ``"3 days"`` sets a
    watermark that evicts older state and drops rows arriving later. Without it, no row is dropped.
    """
    df = events.withColumn(
        "event_time", F.expr(f"timestamp_micros(unix_micros({time_col}) - 1)")
    )
    return df.withWatermark("event_time", max_delay) if max_delay else df


def group_by_trailing_window(events: DataFrame) -> GroupedData:
    """Group events by a five-minute sliding ``window`` that ends on each minute boundary."""
    return events.groupBy(
        F.window("event_time", f"{RATE_WINDOW_SECONDS} seconds", "1 minute")
    )
