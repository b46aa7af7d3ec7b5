"""Helpers for order-independent result comparison and for reading published job output."""

import csv
import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import duckdb
import numpy as np

from holdfast.sources.tables import SCHEMAS
from holdfast.sources.versions import Versions
from holdfast.sql_definitions import build_job_sql
from tests.builders import read_stored_rows


def run_concurrently(spark, func, items):
    """Call ``func(session, item)`` for each item concurrently, since small jobs are mostly idle.

    Return a completed future per item, so a failure is raised in the test that reads its result.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {item: pool.submit(func, spark.newSession(), item) for item in items}


def collect_records(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df, *key):
    """Collect rows into a dictionary indexed by a unique key, using tuples for composite keys."""
    rows = df.collect()
    by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows):
    """Sort rows by non-float values first, to limit the effect of rounding error on the order."""

    def sort_key(row):
        exact = [repr(value) for value in row.values() if not isinstance(value, float)]
        return exact, [
            float(f"{value:.9g}") for value in row.values() if isinstance(value, float)
        ]

    return sorted(
        ({name: _normalize_value(row[name]) for name in sorted(row)} for row in rows),
        key=sort_key,
    )


def _alike(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_alike, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(_sort_rows(actual), _sort_rows(expected), strict=True):
        assert list(left) == list(
            right
        ), f"columns {list(left)} instead of {list(right)}"
        assert all(
            map(_alike, left.values(), right.values())
        ), f"\n{left} instead of\n{right}"


def run_job_sql(job, data_dir):
    """Run a job's SQL definition in DuckDB against the tables in ``data_dir``."""
    return run_duckdb_query(build_job_sql(job), data_dir, SCHEMAS)


def run_duckdb_query(query, data_dir, table_names):
    with duckdb.connect() as connection:
        for name in table_names:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                # Load into a table, because predicate pushdown on Parquet statistics misses NaN.
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_matches_sql(spark, job, data_dir, **options):
    assert_same_rows(
        collect_records(job(spark, data_dir, **options)), run_job_sql(job, data_dir)
    )


def assert_all_match_sql(spark, jobs, data_dir):
    futures = run_concurrently(
        spark, partial(assert_matches_sql, data_dir=data_dir), jobs
    )
    errors = {job.__name__: future.exception() for job, future in futures.items()}
    assert errors == dict.fromkeys(errors)


def get_published_path(spark, location) -> Path:
    return Path(Versions(spark, str(location)).folder())


def read_csv(directory):
    rows = []
    for path in sorted(Path(directory).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_lines(directory):
    paths = sorted(Path(directory).glob("*.json"))
    return [
        json.loads(line) for path in paths for line in path.read_text().splitlines()
    ]


def compute_reference_probabilities(data_dir, customers):
    """Compute each customer's churn probability with a NumPy forward pass over the model tables."""
    outputs = []
    for spec in sorted(
        read_stored_rows(data_dir, "model_inputs"), key=lambda row: row["input_no"]
    ):
        values = [row[spec["feature"]] for row in customers]
        if spec["category"] is not None:
            values = [value == spec["category"] for value in values]
        outputs.append(
            (np.array(values, float) - spec["input_mean"]) / spec["input_scale"]
        )
    units = sorted(
        read_stored_rows(data_dir, "model_units"), key=lambda row: row["unit_no"]
    )
    for layer_no in sorted({unit["layer_no"] for unit in units}):
        pre_activations = []
        for unit in (unit for unit in units if unit["layer_no"] == layer_no):
            z = unit["bias"] + sum(
                w * x for w, x in zip(unit["weights"], outputs, strict=True)
            )
            if norm := unit["batch_norm"]:
                z = (z - norm["running_mean"]) / math.sqrt(
                    norm["running_var"] + 0.00001
                )
                z = z * norm["gain"] + norm["shift"]
            pre_activations.append(z)
        outputs = np.maximum(pre_activations, 0)
    return 1 / (1 + np.exp(-pre_activations[0]))
