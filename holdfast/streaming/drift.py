"""Streaming feature drift monitoring for prediction requests."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import materialize
from holdfast.functions.times import utc_day
from holdfast.operators.baseline import Baseline
from holdfast.operators.count_windows import BUFFER_KEY, update_count_windows
from holdfast.operators.drift import aggregate_feature_checks, compute_psi_by_group
from holdfast.operators.ordering import last_per_key
from holdfast.operators.requests import parse_request_features
from holdfast.operators.telemetry import RATE_WINDOW_SECONDS
from holdfast.schema import CONTINUOUS_FEATURES
from holdfast.sources.baselines import load_baseline
from holdfast.sources.tables import stream_table
from holdfast.sources.versions import BatchStore, resolve_output_location
from holdfast.streaming.runner import upsert_stream_results, run_stream
from holdfast.streaming.windows import group_by_trailing_window, with_event_time

_WINDOWS_SCHEMA = """
    replica_name string, feature string, window_no bigint, closed_at timestamp, psi double,
    drift_status string"""


def drift_rates_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline_dir: str | None = None,
    interval: str | None = None,
    max_delay: str | None = None,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain per-feature counts and rates of drifted values over five-minute sliding windows."""
    baseline = load_baseline(spark, baseline_dir or data_dir)
    requests = stream_table(spark, data_dir, "scoring_requests", max_batch_bytes)
    features = baseline.marked(parse_request_features(requests))
    rates = (
        group_by_trailing_window(with_event_time(features, "received_at", max_delay))
        .agg(aggregate_feature_checks(baseline).alias("features"))
        .selectExpr("window.end AS window_end", "inline(features)")
        .filter("checks > 0")
        .selectExpr(
            "*",
            "detections / checks AS drift_share",
            f"detections / {RATE_WINDOW_SECONDS} AS detections_per_second",
            "detections > 0 AS has_drift",
        )
    )
    location = resolve_output_location(spark, output, "drift_rates")
    return upsert_stream_results(rates, ["window_end", "feature"], location, interval)


def psi_daily_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline_dir: str | None = None,
    interval: str | None = None,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain the daily population stability index (PSI) per continuous feature across replicas.

    The state is one row of bin counts per day, so no watermark is needed for late requests.
    """
    baseline = load_baseline(spark, baseline_dir or data_dir)
    requests = stream_table(spark, data_dir, "scoring_requests", max_batch_bytes)
    features = parse_request_features(requests, CONTINUOUS_FEATURES)
    dated_features = features.withColumn("request_date", utc_day("received_at"))
    daily_psi = compute_psi_by_group(dated_features, baseline, ["request_date"])
    location = resolve_output_location(spark, output, "daily_psi")
    return upsert_stream_results(
        daily_psi, ["request_date", "feature"], location, interval
    )


def psi_count_windows_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline_dir: str | None = None,
    interval: str | None = None,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Compute PSI per replica over 200-value count windows, in request arrival order.

    Each micro-batch publishes the closed ``windows``, the ``latest`` window per replica and
    feature, and the open buffers under ``output/monitor``. Storing this state in tables, rather
    than per key in a state store, lets multiple tasks process a high-traffic replica in parallel.
    """
    baseline = load_baseline(spark, baseline_dir or data_dir)
    requests = stream_table(spark, data_dir, "scoring_requests", max_batch_bytes)
    features = parse_request_features(requests, CONTINUOUS_FEATURES)
    location = resolve_output_location(spark, output, "psi_windows")
    monitor = BatchStore(spark, f"{location}/monitor")
    writer = features.writeStream.foreachBatch(
        partial(_process_monitor_batch, monitor, baseline)
    )
    run_stream(spark, writer, location, interval)
    return read_closed_windows(spark, location)


def read_closed_windows(
    spark: SparkSession, output: str, latest: bool = False
) -> DataFrame:
    """Read a monitor's closed windows, or only the most recent per buffer if ``latest`` is set.

    Safe to call while the stream is running.
    """
    monitor = BatchStore(spark, f"{output}/monitor")
    if (latest_batch_no := monitor.newest()) is None:
        return _stored(monitor, [], "windows")
    if latest:
        return _stored(monitor, [latest_batch_no], "latest")
    return _stored(monitor, get_covering_batches(latest_batch_no), "windows")


def get_covering_batches(last_batch_no: int) -> list[int]:
    """Return the batch numbers whose ``windows`` cover all batches through ``last_batch_no``.

    Compaction follows a binary counter: every second batch includes the previous batch's windows,
    every fourth includes those of the previous three, and so on. For a year of one-minute batches,
    a read touches at most 19 directories and each window is written at most 20 times.
    """
    count = last_batch_no + 1
    return [
        (count >> bit << bit) - 1
        for bit in range(count.bit_length())
        if count >> bit & 1
    ]


def _stored(
    monitor: BatchStore, batch_nos: Iterable[int], table_name: str
) -> DataFrame:
    paths = (f"{monitor[batch_no].folder()}/{table_name}" for batch_no in batch_nos)
    return monitor.spark.read.schema(_WINDOWS_SCHEMA).parquet(*paths)


def _process_monitor_batch(
    monitor: BatchStore, baseline: Baseline, batch: DataFrame, batch_no: int
) -> None:
    features = batch.withColumn("arrival", F.lit(batch_no).cast("bigint"))
    buffers = None
    if batch_no:
        prev_dir = monitor[batch_no - 1].folder()
        pending, buffers = (
            batch.sparkSession.read.parquet(f"{prev_dir}/{name}")
            for name in ("waiting", "buffers")
        )
        features = pending.unionByName(features.select(*pending.columns))
    state = update_count_windows(features, baseline, buffers)
    closed = materialize(state.windows)
    to_compact = set(get_covering_batches(batch_no - 1)) - set(
        get_covering_batches(batch_no)
    )
    candidates = closed.unionByName(
        _stored(monitor, [batch_no - 1] if batch_no else [], "latest")
    )
    with monitor[batch_no].publish() as path:
        closed.unionByName(_stored(monitor, to_compact, "windows")).write.parquet(
            f"{path}/windows"
        )
        last_per_key(candidates, BUFFER_KEY, ["window_no"]).write.parquet(
            f"{path}/latest"
        )
        state.waiting.write.parquet(f"{path}/waiting")
        state.buffers.write.parquet(f"{path}/buffers")
