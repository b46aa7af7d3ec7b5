"""A blocked Bloom filter built and probed with built-in Spark functions.

All bits of a key lie in one 64-bit block, so a lookup takes one memory read (Putze, Sanders and
Singler, 2007). The filter is distributed to tasks as a scalar subquery.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import materialize

# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 16
# Caps the filter at 32 MB. Exceeding its capacity only raises the false positive rate.
MAX_BLOCKS = 4 * 1024 * 1024

_BLOCK_BITS = 64
_NUM_PROBES = 6
_HASH_BITS_PER_PROBE = 6


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as an array of ``block_count`` 64-bit blocks."""

    blocks: Column
    block_count: int

    @classmethod
    def of(cls, keys: DataFrame, key_count: int) -> Self:
        """Build a filter from the ``key`` column, sized for about ``key_count`` distinct values."""
        block_count = min(
            max(math.ceil(key_count * BITS_PER_KEY / _BLOCK_BITS), 1), MAX_BLOCKS
        )
        block_idx, mask = _block_and_mask(F.col("key"), block_count)
        zero_blocks = keys.sparkSession.range(block_count).selectExpr(
            "id AS block", "0L AS bits"
        )
        blocks = zero_blocks.union(keys.select(block_idx, mask)).groupBy("block")
        blocks = blocks.agg(F.bit_or("bits").alias("bits"))
        sorted_blocks = blocks.agg(
            F.sort_array(F.collect_list(F.struct("block", "bits")))["bits"]
        )
        return cls(materialize(sorted_blocks.toDF("blocks")).scalar(), block_count)

    def might_contain(self, key: Column) -> Column:
        """Test ``key`` for membership, with rare false positives and no false negatives."""
        block_idx, mask = _block_and_mask(key, self.block_count)
        return F.get(self.blocks, block_idx.cast("int")).bitwiseAND(mask) == mask


def _block_and_mask(key: Column, block_count: int) -> tuple[Column, Column]:
    """Derive a key's block index and bit mask from separate bit ranges of one hash."""
    key_hash = F.xxhash64(key)

    def extract_hash_bits(index: int, modulus: int) -> Column:
        return F.pmod(
            F.shiftrightunsigned(key_hash, index * _HASH_BITS_PER_PROBE), F.lit(modulus)
        )

    one = F.lit(1).cast("long")
    positions = (
        extract_hash_bits(probe, _BLOCK_BITS).cast("int")
        for probe in range(_NUM_PROBES)
    )
    masks = (F.call_function("shiftleft", one, position) for position in positions)
    return extract_hash_bits(_NUM_PROBES, block_count), reduce(Column.bitwiseOR, masks)
