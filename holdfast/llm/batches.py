"""Helpers for running vectorised code over size-bounded Arrow batches.

Spark sizes Arrow batches mainly by row count, but text lengths vary by six orders of magnitude.
Re-splitting batches by bytes keeps a task's working memory at a small multiple of the batch size
or of the longest text, whichever is greater.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.corpus import text_or_empty

BATCH_BYTES = 512 * 1024

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 8 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]


def arrow_safe_text() -> Column:
    """Return text that is safe to pass to Python: null becomes empty, invalid UTF-8 U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its code, so Python workers do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    content: bytes

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self.content,)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of ``values`` between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose total size is at most ``max_size``; a larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_arrow_array(values: pa.Array, max_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices of up to ``max_size`` bytes for strings, or elements for lists."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slices_by_size(length_func(values).to_numpy(), max_size)


def with_batch_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    input_cols: Sequence[Column],
    schema: str,
    max_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing any existing columns of the same name.

    ``func`` takes one Arrow array per input column and returns one array per new column. Batches
    are split by the size of the first input column, which must not contain nulls.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batch(batch: pa.Array) -> pa.Array:
        results = zip(func(*batch.flatten()), fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in results]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            batch[s]
            for batch in batches
            for s in slice_arrow_array(batch.field(0), max_size)
        )
        yield from map(process_batch, chunks)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    temp_col = f"computed_{uuid.uuid4().hex}"
    df = df.withColumn(
        temp_col, F.arrow_udf(process_batches, output_schema)(F.struct(*input_cols))
    )
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, then release the memory left over from large batches."""

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held, in JVM off-heap memory and in the worker. The setting is
    not restored, because Spark reads it only at execution time.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory, since reused Python workers would retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
