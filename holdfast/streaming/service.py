"""Streaming request metrics from the prediction service's access log."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.telemetry import (
    COUNTER_LABELS,
    HAS_RESPONSE,
    STATUS_CLASSES,
    count_requests,
    status_share,
)
from holdfast.sources.tables import stream_table
from holdfast.sources.versions import resolve_output_location
from holdfast.streaming.runner import upsert_stream_results
from holdfast.streaming.windows import group_by_trailing_window, with_event_time


def _deduplicate_answered_calls(
    log: DataFrame, columns: Sequence[str], max_delay: str | None
) -> DataFrame:
    """Return deduplicated log records for requests that received a response.

    Seen IDs stay in state for ``max_delay``, or indefinitely if it is unset. Stateful deduplication
    has no map-side combine, so each Arrow batch is deduplicated first to reduce shuffle volume.
    """
    completed = log.filter(HAS_RESPONSE).select("log_id", "requested_at", *columns)
    batch_deduped = completed.mapInArrow(_deduplicate_within_batches, completed.schema)
    events = with_event_time(batch_deduped, "requested_at", max_delay)
    return events.dropDuplicates(["log_id", "event_time"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["log_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def request_counters_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    max_delay: str | None = None,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain running request counts by method, path and status."""
    log = stream_table(spark, data_dir, "access_log", max_batch_bytes)
    counters = count_requests(
        _deduplicate_answered_calls(log, COUNTER_LABELS, max_delay)
    )
    location = resolve_output_location(spark, output, "request_counters")
    return upsert_stream_results(counters, COUNTER_LABELS, location, interval)


def status_ratios_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    max_delay: str | None = None,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain success, client error and server error ratios over five-minute sliding windows."""
    log = stream_table(spark, data_dir, "access_log", max_batch_bytes)
    ratios = (
        group_by_trailing_window(
            _deduplicate_answered_calls(log, ["status_code"], max_delay)
        )
        .agg(F.count("*").alias("request_count"), *map(status_share, STATUS_CLASSES))
        .selectExpr("window.end AS window_end", "* EXCEPT (window)")
    )
    location = resolve_output_location(spark, output, "status_ratios")
    return upsert_stream_results(ratios, ["window_end"], location, interval)
