"""Test that streaming matches batch results despite batching, late data, duplicates or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.functions.times import DAY
from holdfast.operators.telemetry import COUNTER_LABELS
from holdfast.sources.versions import BatchStore
from holdfast.streaming import runner
from holdfast.streaming.drift import drift_rates_stream, psi_daily_stream
from holdfast.streaming.service import request_counters_stream, status_ratios_stream
from tests.builders import make_api_call


def test_max_delay_drops_late_rows(spark, data, output):
    for batch in (
        [make_api_call(0), make_api_call(5 * DAY)],
        [make_api_call(1), make_api_call(5 * DAY - 60)],
    ):
        data.add("access_log", batch)
        counters_df = request_counters_stream(
            spark, data.path, output, max_delay="1 day"
        )
    assert counters_df.first().request_count == 3


def test_max_batch_bytes_splits_backlog_into_micro_batches(spark, data, output):
    data.add("access_log", [make_api_call()]).add("access_log", [make_api_call()])
    counters_df = request_counters_stream(spark, data.path, output, max_batch_bytes=1)
    assert (
        counters_df.first().request_count,
        BatchStore(spark, f"{output}/result").newest(),
    ) == (2, 1)


def test_result_table_is_readable_while_stream_is_running(spark, data, output):
    data.add("access_log", [make_api_call()])
    table = runner.ResultTable(spark, output, COUNTER_LABELS)
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            request_counters_stream, spark, data.path, output, interval="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for expected in (1, 2):
                query.processAllAvailable()
                assert table.read().first().request_count == expected
                data.add("access_log", [make_api_call()])
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().first().request_count == 3
