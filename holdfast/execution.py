"""Helpers for controlling Spark execution: checkpointing, staging and concurrent jobs."""

import operator
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast import files
from holdfast.errors import DataError, HoldfastError
from holdfast.session import temporary_settings

Item = TypeVar("Item")
Result = TypeVar("Result")
Stage = Callable[..., DataFrame]

_MAX_CONCURRENT_JOBS = 6
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results, which survives executor loss.

    It is configured by ``spark.checkpoint.dir``. The setting is optional only in local mode,
    which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise HoldfastError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so later reads of wide tables can be pruned."""
    spark = rows.sparkSession
    return _stage_as_parquet(
        files.create_temp_dir(spark, get_checkpoint_dir(spark)), rows, partition_by
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a :func:`stage` function whose output is deleted when the context exits.

    Shuffle files are cleaned up right after each write. Data needed after the block must first be
    written or staged elsewhere.
    """

    def stage_temporarily(
        rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
            return _stage_as_parquet(staging_dir, rows, partition_by)

    with files.scratch_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        yield stage_temporarily


def _stage_as_parquet(
    staging_dir: str, rows: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    path = f"{staging_dir}/rows-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would
    parse the same text repeatedly. Wrapping the expressions in a generator prevents this.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    computed_df = rows.select(*passthrough_cols, F.inline_outer(F.array(values)))
    return computed_df.select(*dict.fromkeys([*rows.columns, *columns]))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``DataError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise DataError(f"There are more than {limit:,} {description}.")
    return collected


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model weights, via Arrow to avoid Python tasks on read."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, operator.call, steps)
