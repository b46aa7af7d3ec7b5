"""Record training runs in the three registry tables and load their models."""

import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.errors import DataError, MissingInputError
from holdfast.execution import map_concurrently, create_small_dataframe
from holdfast.learning.dummy import DummyModel
from holdfast.learning.model import ChurnModel
from holdfast.operators.runs import RunTables, get_latest_runs
from holdfast.sources.models import load_model
from holdfast.sources.tables import SCHEMAS, append_records, read_table, get_table_path

_TABLES = ("experiment_runs", "run_params", "run_metrics")
_MODEL_PARAMS = ("model_path", "strategy", "churn_rate", "random_seed")


def _now_ms() -> int:
    return time.time_ns() // 1_000_000


@dataclass
class Run:
    """A training run in progress. Nothing is persisted until the run ends."""

    experiment: str
    name: str
    params: dict[str, object] = field(default_factory=dict)
    parent_run_id: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_ms: int = field(default_factory=_now_ms)
    metrics: list[tuple] = field(default_factory=list)

    def log(self, metrics: Mapping[str, float | None], step_no: int = 0) -> None:
        """Log non-null metric values. For learning curves, ``step_no`` is the epoch."""
        self.metrics += [
            (self.run_id, name, step_no, float(value), _now_ms())
            for name, value in metrics.items()
            if value is not None
        ]


def _build_run_records(runs: Sequence[Run], status: str) -> dict[str, list[tuple]]:
    end_ms = _now_ms()
    return {
        "experiment_runs": [
            (
                run.run_id,
                run.experiment,
                run.name,
                status,
                run.start_ms,
                end_ms,
                run.parent_run_id,
            )
            for run in runs
        ],
        "run_params": [
            (run.run_id, name, str(value))
            for run in runs
            for name, value in run.params.items()
        ],
        "run_metrics": [metric for run in runs for metric in run.metrics],
    }


def build_finished_run_tables(spark: SparkSession, runs: Sequence[Run]) -> RunTables:
    """Build registry tables for ``runs`` with status FINISHED, without persisting them."""
    records = _build_run_records(runs, "FINISHED")
    return RunTables(
        *(
            create_small_dataframe(spark, records[name], SCHEMAS[name])
            for name in _TABLES
        )
    )


@contextmanager
def recording(
    spark: SparkSession, registry_dir: str, runs: Sequence[Run]
) -> Iterator[None]:
    """Persist ``runs`` on exit as FINISHED, or as FAILED if the block raises.

    The ``experiment_runs`` rows are written last in one atomic append, so readers never see a run
    without its params and metrics, or only some of a job's runs.
    """
    status = "FAILED"
    try:
        yield
        status = "FINISHED"
    finally:
        records = _build_run_records(runs, status)

        def append_to_table(name: str) -> None:
            append_records(spark, registry_dir, name, records[name])

        map_concurrently(spark, append_to_table, ["run_params", "run_metrics"])
        append_to_table("experiment_runs")


def has_registry(spark: SparkSession, registry_dir: str) -> bool:
    """Return whether any run has been recorded in ``registry_dir``."""
    return files.exists(spark, get_table_path(registry_dir, "experiment_runs"))


def read_registry(spark: SparkSession, registry_dir: str) -> RunTables:
    """Read the registry's run, param and metric tables."""
    return RunTables(*(read_table(spark, registry_dir, name) for name in _TABLES))


def find_run(
    runs: DataFrame, experiment: str | None, strategy: str | None, run_id: str | None
) -> DataFrame:
    """Find a run by ID, or the latest run of an experiment or one of its dummy strategies."""
    if run_id is not None:
        runs = runs.filter(F.col("run_id") == run_id)
        selector = "latest"
        criteria = f"with the id {run_id!r}"
    elif experiment is not None:
        runs = runs.filter(F.col("experiment_name") == experiment)
        selector = strategy or "latest"
        criteria = f"for {selector!r} in the experiment {experiment!r}"
    else:
        raise DataError("Name an experiment or a run id.")
    matched_df = get_latest_runs(runs).filter(F.col("selector") == selector)
    if matched_df.isEmpty():
        raise MissingInputError(f"There is no run {criteria}.")
    return (
        matched_df
        if run_id is None
        else matched_df.withColumn("selector", F.lit("run_id"))
    )


def load_run_model(
    spark: SparkSession,
    registry_dir: str,
    experiment: str | None = None,
    strategy: str | None = None,
    run_id: str | None = None,
) -> ChurnModel | DummyModel:
    """Load the model of the run selected by :func:`find_run` for scoring."""
    registry = read_registry(spark, registry_dir)
    run = find_run(registry.runs, experiment, strategy, run_id).first()
    is_model_param = (F.col("run_id") == run.run_id) & F.col("param_name").isin(
        *_MODEL_PARAMS
    )
    params = dict(
        registry.params.filter(is_model_param)
        .select("param_name", "param_value")
        .collect()
    )
    if run.run_status == "FINISHED" and "model_path" in params:
        return load_model(spark, params["model_path"])
    if run.run_status == "FINISHED" and "churn_rate" in params:
        return DummyModel(
            params["strategy"], float(params["churn_rate"]), int(params["random_seed"])
        )
    raise MissingInputError(f"The run {run.run_id} ({run.run_status}) left no model.")
