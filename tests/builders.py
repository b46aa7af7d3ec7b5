"""Builders for small test tables. All customers, requests and runs are synthetic."""

import json
import shutil
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
CSV_HEADER = ",".join(CUSTOMER_COLUMNS)

_id_counter = count(1)


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark, name, rows):
    """Create a DataFrame from ``rows`` using the schema of table ``name``."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


class DataFolder:
    """A test data directory where each ``add`` call appends one Parquet file to a table."""

    def __init__(self, root: Path):
        self.root, self.path = root, str(root)
        root.mkdir()

    def add(self, name, rows):
        return self.add_arrow(name, make_arrow_table(name, rows))

    def add_arrow(self, name, table):
        table_dir = self.root / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        # Write to a temporary path and rename, so a running stream never reads a partial file.
        pq.write_table(table, self.root / "arriving")
        (self.root / "arriving").rename(
            table_dir / f"part-{next(_id_counter):08d}.parquet"
        )
        return self

    def copy(self, source_dir, *names):
        for name in names:
            shutil.copyfile(
                Path(source_dir) / f"{name}.parquet", self.root / f"{name}.parquet"
            )
        return self


def read_stored_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def make_customer(**changes):
    """Build a valid, fully populated customer record with a unique ID."""
    return {
        "customer_id": f"C-{next(_id_counter)}",
        "gender": "Female",
        "senior_citizen": 0,
        "partner": "Yes",
        "dependents": "No",
        "tenure": 10,
        "phone_service": "Yes",
        "multiple_lines": "No",
        "internet_service": "DSL",
        "online_security": "No",
        "online_backup": "Yes",
        "device_protection": "No",
        "tech_support": "No",
        "streaming_tv": "No",
        "streaming_movies": "No",
        "contract": "Month-to-month",
        "paperless_billing": "Yes",
        "payment_method": "Mailed check",
        "monthly_charges": 30.0,
        "total_charges": "300.0",
        "churn": "No",
    } | changes


def make_csv_line(columns=CUSTOMER_COLUMNS, **changes):
    customer = make_customer(**changes)
    return ",".join(str(customer[name]) for name in columns)


def make_extract_lines(file_name, lines, month=1, delivery_month=None):
    """Build line records for a 2025 monthly extract, delivered the following month by default."""
    return [
        {
            "line_id": next(_id_counter),
            "file_name": file_name,
            "extract_date": date(2025, month, 28),
            "delivered_at": datetime(2025, delivery_month or month + 1, 1, tzinfo=UTC),
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def body(without=(), **changes):
    """Build a JSON request body that is valid by default; fields can be omitted or overridden."""
    payload = make_customer(total_charges=300.0) | changes
    return json.dumps(
        {k: v for k, v in payload.items() if k not in ("churn", *without)}
    )


def request(text, seconds=0, replica="a"):
    timestamp = START_TIME + timedelta(seconds=seconds)
    return {
        "request_no": next(_id_counter),
        "replica_name": replica,
        "received_at": timestamp,
        "collected_at": timestamp,
        "request_body": text,
    }


def make_api_call(seconds=0, **changes):
    timestamp = START_TIME + timedelta(seconds=seconds)
    return {
        "log_id": next(_id_counter),
        "request_id": "r",
        "replica_name": "a",
        "requested_at": timestamp,
        "collected_at": timestamp,
        "http_method": "POST",
        "url_path": "/predict",
        "status_code": "200",
        "latency_ms": 20.0,
    } | changes


def scores(labels, probabilities, model_name="mlp", **changes):
    return [
        {
            "score_id": next(_id_counter),
            "model_name": model_name,
            "scored_at": START_TIME,
            "proba_churn": probability,
            "true_churn": label,
        }
        | changes
        for label, probability in zip(labels, probabilities, strict=True)
    ]


def run(run_id, experiment="churn-mlp", **changes):
    return {
        "run_id": run_id,
        "experiment_name": experiment,
        "run_name": run_id,
        "run_status": "FINISHED",
        "start_ms": next(_id_counter),
    } | changes


def param(run_id, name, value):
    return {"run_id": run_id, "param_name": name, "param_value": value}


def metric(run_id, name, value, step_no=0, logged_ms=0):
    return {
        "run_id": run_id,
        "metric_name": name,
        "step_no": step_no,
        "metric_value": value,
        "logged_ms": logged_ms,
    }
