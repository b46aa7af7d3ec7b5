"""Utilities for running streaming queries and upserting their results into keyed tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.execution import create_small_dataframe
from holdfast.operators.ordering import last_per_key
from holdfast.session import get_shuffle_partitions, temporary_settings
from holdfast.sources.versions import BatchStore

BATCHES_PER_SNAPSHOT = 32

# Use RocksDB so state can exceed memory. Changelog checkpointing uploads only each batch's
# changes, and row count tracking is disabled because it adds a read to every write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, location: str, interval: str | None
) -> None:
    """Run a streaming query until it terminates, checkpointing under ``location``.

    Session settings take precedence over the state store defaults.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_DEFAULTS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(get_shuffle_partitions(spark))
    with temporary_settings(spark, settings):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{location}/checkpoint"
        )
    query.awaitTermination()


@dataclass(frozen=True)
class ResultTable:
    """A streaming result table stored under ``output``, with one row per ``key``.

    Batches publish only changed rows, with periodic full snapshots, so readers never need a batch
    older than the latest snapshot. A replayed batch overwrites its earlier attempt.
    """

    spark: SparkSession
    output: str
    key: Sequence[str]

    def upsert(self, changes: DataFrame, batch_no: int) -> None:
        """Upsert the new and changed rows of one micro-batch."""
        df = changes.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
        if batch_no and batch_no % BATCHES_PER_SNAPSHOT == 0:
            existing_df = self.spark.read.parquet(*self._since_snapshot(batch_no - 1))
            df = last_per_key(df.unionByName(existing_df), self.key, ["batch_no"])
        with self._batches[batch_no].publish() as path:
            df.write.parquet(path)

    def read(self) -> DataFrame | None:
        """Return the current rows, or None if no batch has been published.

        Safe to call while the stream is running.
        """
        if (latest_batch_no := self._batches.newest()) is None:
            return None
        paths = self._since_snapshot(latest_batch_no)
        df = self.spark.read.parquet(*paths)
        if len(paths) > 1:
            df = last_per_key(df, self.key, ["batch_no"])
        return df.drop("batch_no")

    @property
    def _batches(self) -> BatchStore:
        return BatchStore(self.spark, f"{self.output}/result")

    def _since_snapshot(self, batch_no: int) -> list[str]:
        batch_nos = range(batch_no - batch_no % BATCHES_PER_SNAPSHOT, batch_no + 1)
        return [self._batches[n].folder() for n in batch_nos]


def upsert_stream_results(
    agg_df: DataFrame, key: Sequence[str], location: str, interval: str | None
) -> DataFrame:
    """Upsert a streaming aggregation into a :class:`ResultTable` and return its contents."""
    spark = agg_df.sparkSession
    table = ResultTable(spark, location, key)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_stream(spark, writer, location, interval)
    result = table.read()
    return (
        create_small_dataframe(spark, [], agg_df.schema.toDDL())
        if result is None
        else result
    )
