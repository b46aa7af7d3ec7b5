"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.session import get_shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 256

# Use several salts per partition to balance the load when salts hash to the same partition.
_SALTS_PER_PARTITION = 8
_MAX_SALTS = 1024
_MAX_HOT_KEYS = 4096


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan a materialized table to check whether it is small enough to broadcast."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it passes :func:`fits_broadcast`."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Column | str,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Left-join a materialized ``dimension`` to ``facts``.

    A small dimension is broadcast to avoid shuffling ``facts``; a larger one falls back to
    :func:`salted_left_join`.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, "left")
    return salted_left_join(facts, dimension, key, spread_by, hot_keys)


def salted_left_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Column | str,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Left-join ``dimension``, which must be unique on ``key``, to ``facts``, salting hot keys.

    Neither side needs to be small. Keys that would overload a shuffle partition are detected with
    a fixed-size sketch; their fact rows are salted by the ``spread_by`` column and their dimension
    rows are replicated once per salt. Adaptive query execution cannot split a skewed join when the
    dimension comes directly from an aggregation, although it still broadcasts a small one.
    Streaming DataFrames cannot be sketched, so streaming callers must pass ``hot_keys``.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    num_salts = min(_SALTS_PER_PARTITION * num_partitions, _MAX_SALTS)
    support = 1 / min(2 * num_partitions, _MAX_HOT_KEYS)
    if hot_keys is None:
        hot_keys = (
            facts.filter(F.isnotnull(key)).stat.freqItems([key], support).first()[0]
        )
    is_hot = F.col(key).isin(list(hot_keys))

    salt = F.when(
        F.isnull(key) | is_hot, F.pmod(F.hash(spread_by), F.lit(num_salts))
    ).otherwise(0)
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    replicated = dimension.withColumn("_salt", F.explode(salt_values))
    return (
        facts.withColumn("_salt", salt)
        .join(replicated, [key, "_salt"], "left")
        .drop("_salt")
    )
