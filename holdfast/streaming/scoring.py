"""Streaming model scoring for prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.scoring import score_requests
from holdfast.sources.models import load_model
from holdfast.sources.tables import stream_table
from holdfast.sources.versions import resolve_output_location
from holdfast.streaming.runner import run_stream


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Validate, impute and score each request, appending the responses to ``output/answers``.

    The table is partitioned by outcome. The invalid and refused partitions serve as the quarantine
    and retain request bodies and rejection reasons, so a request's response and quarantine record
    are written in a single commit.
    """
    probability = load_model(spark, model_dir or data_dir).probability()
    requests = stream_table(spark, data_dir, "scoring_requests", max_batch_bytes)
    responses = score_requests(requests, probability)
    location = resolve_output_location(spark, output, "answers")
    writer = responses.writeStream.format("parquet").partitionBy("outcome")
    run_stream(spark, writer.option("path", f"{location}/answers"), location, interval)
    result = spark.read.schema(responses.schema).parquet(f"{location}/answers")
    return result.select(*responses.drop("reasons", "request_body").columns)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the requests that could not be scored, with their bodies and rejection reasons."""
    schema = (
        "request_no bigint, reasons array<string>, request_body string, outcome string"
    )
    return (
        spark.read.schema(schema)
        .parquet(f"{output}/answers")
        .filter("outcome != 'scored'")
    )
