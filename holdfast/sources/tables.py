"""Schemas, readers and writers for the tables in a data folder."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.execution import create_small_dataframe
from holdfast.functions.numbers import NUMBER_PARSERS
from holdfast.operators.encoding import INPUT_SCHEMA
from holdfast.schema import CUSTOMER_TYPES
from holdfast.sources.versions import resolve_current_folder

SCHEMAS = {
    "subscribers": ", ".join(
        f"{name} {dtype}" for name, dtype in CUSTOMER_TYPES.items()
    ),
    "extract_lines": """
        line_id bigint, file_name string, extract_date date, delivered_at timestamp,
        line_no bigint, line_text string""",
    "holdout_scores": """
        score_id bigint, model_name string, customer_id string, scored_at timestamp,
        proba_churn double, true_churn int""",
    "scoring_requests": """
        request_no bigint, replica_name string, received_at timestamp, collected_at timestamp,
        request_body string""",
    "access_log": """
        log_id bigint, request_id string, replica_name string, requested_at timestamp,
        collected_at timestamp, http_method string, url_path string, status_code string,
        latency_ms double, customer_id string, churn_probability double""",
    "experiment_runs": """
        run_id string, experiment_name string, run_name string, run_status string,
        start_ms bigint, end_ms bigint, parent_run_id string""",
    "run_params": "run_id string, param_name string, param_value string",
    "run_metrics": """
        run_id string, metric_name string, step_no bigint, metric_value double, logged_ms bigint""",
    "model_inputs": INPUT_SCHEMA,
    "model_units": """
        unit_name string, layer_no bigint, unit_no bigint, weights array<double>, bias double,
        batch_norm struct<
            running_mean: double, running_var: double, gain: double, shift: double>""",
    "drift_baseline": """
        feature string, feature_type string, min_value double, max_value double,
        mean_value double, std_value double,
        bins array<struct<
            lower_edge: double, upper_edge: double, row_count: bigint, proportion: double>>,
        categories array<struct<category: string, row_count: bigint, proportion: double>>""",
}

_RAW_TEXT_TABLES = ("extract_lines", "scoring_requests")
# Below this size per task slot, a table has too few row groups to keep every slot busy.
_SPLIT_BYTES = 4 * 1024 * 1024
# Below this size, shuffling a table takes longer than parsing it.
_TINY_TABLE_BYTES = 256 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path in ``data_dir``, falling back to its latest published version."""
    if not files.exists(spark, get_table_path(data_dir, name)):
        data_dir = resolve_current_folder(spark, data_dir)
    return files.require_path(
        spark, get_table_path(data_dir, name), f"the table {name}"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if csv_path := _find_customer_csv(spark, data_dir, name):
        return read_customer_csv(spark, csv_path)
    path = resolve_table_path(spark, data_dir, name)
    return _repartition_if_raw_text(
        spark.read.schema(SCHEMAS[name]).parquet(path), name, path
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for schema validation jobs."""
    if csv_path := _find_customer_csv(spark, data_dir, name):
        return read_customer_csv(spark, csv_path)
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def _find_customer_csv(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """The path of ``subscribers.csv``, if that stands in for the Parquet table."""
    if name != "subscribers" or files.exists(spark, get_table_path(data_dir, name)):
        return None
    path = f"{data_dir}/{name}.csv"
    return path if files.exists(spark, path) else None


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a customer CSV export and parse its numeric columns; invalid numbers become null.

    Header matching ignores case and underscores, so ``TotalCharges`` maps to ``total_charges``.
    """
    column_mapping = {name.replace("_", ""): name for name in CUSTOMER_TYPES}
    df = spark.read.csv(
        files.require_path(spark, path, "the customer CSV"), header=True, escape='"'
    )
    df = df.toDF(
        *[
            column_mapping.get(name.replace("_", "").lower(), name)
            for name in df.columns
        ]
    )
    numeric_columns = [
        name for name in df.columns if CUSTOMER_TYPES.get(name) in NUMBER_PARSERS
    ]
    return df.withColumns(
        {c: NUMBER_PARSERS[CUSTOMER_TYPES[c]](F.col(c)) for c in numeric_columns}
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table in micro-batches of up to ``max_batch_bytes``, but at least one file each."""
    path = resolve_table_path(spark, data_dir, name)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = re.sub(r"([*?\[\]{}\\])", r"\\\1", path[:-1]) + f"[{path[-1]}]"
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    return _repartition_if_raw_text(reader.parquet(pattern), name, path)


def _repartition_if_raw_text(df: DataFrame, name: str, path: str) -> DataFrame:
    return repartition_small_table(df, path) if name in _RAW_TEXT_TABLES else df


def repartition_small_table(df: DataFrame, path: str) -> DataFrame:
    """Repartition raw text that has too few input splits, so slow parsing uses all task slots."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = files.size_in_bytes(df.sparkSession, path)
    return (
        df.repartition(parallelism)
        if _TINY_TABLE_BYTES < size_bytes < parallelism * _SPLIT_BYTES
        else df
    )


def append_records(
    spark: SparkSession, data_dir: str, name: str, records: Iterable[tuple]
) -> None:
    """Atomically append a small batch of records to a table as a single file."""
    df = create_small_dataframe(spark, records, SCHEMAS[name])
    df.coalesce(1).write.parquet(get_table_path(data_dir, name), mode="append")
